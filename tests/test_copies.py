"""Copies without personal data. All names, addresses and numbers are made up for the test."""

import hashlib
import uuid

import pytest
from pyspark.sql import Row

from piiveil.jobs import copies
from piiveil.operators.redaction import text_paths, write_redacted
from piiveil.sources import sinks

NESTED = ("id int, `odd.name` string, people array<struct<mail:string,tags:array<string>>>, "
          "links map<string,struct<note:string,n:int>>, plain array<int>, nothing array<string>")
MAIL, PHONE = "ann@example.com", "+999 555 123 4567"


def _nested(spark):
    return spark.createDataFrame([
        (1, f"call {PHONE} or {MAIL}", [(MAIL, [PHONE, None, "x"]), None, (None, None)],
         {MAIL: (MAIL, 1), "bo@example.com": (None, 2), "plain": None}, [1, None], None),
        (2, None, None, None, None, [None]), (3, "", [], {}, [], [])], NESTED)


def test_text_is_found_and_redacted_at_any_depth(spark, tmp_path):
    table = _nested(spark)
    assert set(text_paths(table)) == {"odd.name", "people[].mail", "people[].tags[]", "links{key}", "links{}.note", "nothing[]"}
    found = {p.path: tuple(p)[1:] for p in write_redacted(table, f"{tmp_path}/t")}
    assert found == {"odd.name": (2, 1, 1), "people[].mail": (1, 1, 0), "people[].tags[]": (2, 0, 1),
                     "links{key}": (3, 2, 0), "links{}.note": (1, 1, 0), "nothing[]": (0, 0, 0)}
    rows = {r.id: r for r in spark.read.schema(table.schema).parquet(f"{tmp_path}/t").collect()}
    assert rows[1]["odd.name"] == "call [phone] or [email]"
    assert rows[1].people == [Row(mail="[email]", tags=["[phone]", None, "x"]), None, Row(mail=None, tags=None)]
    assert {k: v and tuple(v) for k, v in rows[1].links.items()} == {
        "[email] 1": ("[email]", 1), "[email] 2": (None, 2), "plain": None}
    assert (rows[1].plain, rows[1].nothing) == ([1, None], None)
    assert [tuple(rows[i]) for i in (2, 3)] == [(2, None, None, None, None, [None]), (3, "", [], {}, [], [])]


def test_records_keep_named_columns_and_get_an_inventory(spark, tmp_path):
    written = copies.redacted_records(spark, _nested(spark), f"{tmp_path}/run", keep=("odd.name",))
    assert MAIL in written.where("id = 1").first()["odd.name"]
    paths = {r.path for r in spark.read.parquet(f"{tmp_path}/run/inventory").collect()}
    assert paths == {"people[].mail", "people[].tags[]", "links{key}", "links{}.note"}


def test_databases_keep_equal_names_apart_and_leave_views_out(spark, tmp_path):
    one, two = (f"{name}_{uuid.uuid4().hex[:8]}" for name in ("one", "two"))
    for database, text in ((one, f"{MAIL}, {MAIL}"), (two, "nobody")):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
        spark.createDataFrame([(1, text)] * 2, "id int, text string").write.saveAsTable(f"{database}.notes")
    spark.sql(f"CREATE VIEW {one}.seen AS SELECT * FROM {one}.notes")
    spark.range(3).write.saveAsTable(f"{two}.numbers")
    report = copies.redacted_database_copy(spark, [one, two], f"{tmp_path}/copy")
    assert {tuple(r) for r in report.collect()} == {(one, "notes", "text", 2, 2, 0), (two, "notes", "text", 2, 0, 0)}
    assert {r.text for r in spark.read.parquet(f"{tmp_path}/copy/{one}/notes").collect()} == {"[email], [email]"}
    assert spark.read.parquet(f"{tmp_path}/copy/{two}/numbers").count() == 3
    assert {r.text for r in spark.table(f"{one}.notes").collect()} == {f"{MAIL}, {MAIL}"}


def test_tokens_join_whatever_the_case_and_unlabelled_columns_are_empty(spark):
    table = spark.createDataFrame([(" Ann@Example.com ", 1, "a", "b"), ("ann@example.com", 2, "a", "b"), (" ", 3, "a", "b"),
                                   (None, 4, "a", "b")], "mail string, id int, kept string, unknown string")
    rows = copies.tokenised(table, {"mail": {0, 1}, "id": {2}, "kept": {0}}).collect()
    token = hashlib.sha256(b"ann@example.com").hexdigest()
    assert [r.mail for r in rows] == [token, token, None, None]
    assert rows[0].id == hashlib.sha256(b"1").hexdigest()
    assert {(r.kept, r.unknown) for r in rows} == {("a", None)}


def test_the_analyst_copy_appears_only_when_all_tables_are_written(spark, sf001, monkeypatch):
    run, written = uuid.uuid4().hex, []

    def stop(df, path, fmt="parquet"):
        written.append(path)
        if len(written) == 4:
            raise KeyboardInterrupt
        df.write.parquet(path)
    monkeypatch.setattr(sinks, "write_new", stop)
    with pytest.raises(KeyboardInterrupt):
        copies.masked_copy_from_inventory(spark, sf001, run)
    assert sinks.read_manifest(spark, written[0].rsplit("/", 2)[0]) is None
    monkeypatch.undo()
    copies.masked_copy_from_inventory(spark, sf001, run)
    published = sinks.read_manifest(spark, written[0].rsplit("/", 2)[0]).collect()
    assert len(published) == 6
    for r in published:
        assert spark.read.parquet(r.new_location).count() == spark.read.parquet(r.old_location).count()
