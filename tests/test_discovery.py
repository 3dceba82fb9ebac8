"""Discovery: answers, inventory round trips, resumable runs, typed reads and
appends, samples against brute force."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from piiveil.jobs import discovery
from piiveil.operators import profiling as P
from piiveil.operators.inventory import flatten_inventory, merge_inventory, nest_labels
from piiveil.operators.labeling import deciding_answers, validate_answers
from piiveil.sources.database import SchemaMismatchError, read_table
from piiveil.sources.inventory_file import read_inventory, write_inventory
from piiveil.sources.schemas import INVENTORY, REVIEW_ANSWERS
from piiveil.sources.sinks import append_batch, create_typed_table

T0 = dt.datetime(2026, 1, 1)


def answers_df(spark, rows):
    """Reviewer answers made up for the test."""
    return spark.createDataFrame(
        [(i + 1, t, c, a, "rev", T0 + dt.timedelta(minutes=m)) for i, (t, c, a, m) in enumerate(rows)],
        REVIEW_ANSWERS)


@pytest.mark.parametrize("answer, code", [
    ("0", 0), ("1", 1), ("2", 2), (" 1", 1), ("2 ", 2), ("\t0", 0),
    ("1.0", None), ("0x1", None), ("3", None), ("-1", None), ("", None), (" ", None),
    ("２", None), ("1 2", None), ("abc", None), (None, None)])
def test_answer_validity(spark, answer, code):
    r = validate_answers(answers_df(spark, [("t", "c", answer, 0)])).first()
    assert r.pii_code == code and r.is_valid == (code is not None) and r.answer == answer


def test_deciding_answer_latest_valid_wins_ties_to_larger_id(spark):
    rows = [("t", "a", "1", 0), ("t", "a", "abc", 5),          # later invalid keeps 1
            ("t", "b", "1", 3), ("t", "b", "2", 3),            # tie: larger id wins
            ("t", "c", "2", 1), ("t", "c", "0", 9)]            # change of mind
    got = {(r.column_name, r.pii_code) for r in deciding_answers(answers_df(spark, rows)).collect()}
    assert got == {("a", 1), ("b", 2), ("c", 0)}


def test_inventory_round_trip_keeps_everything(spark, tmp_path):
    inv = spark.createDataFrame([
        ("t1", [("a", []), ("b", [1]), ("c", [2, 2, 1])]),
        ("t2", []), ("t3", None), ("t1", [("x", None)]), (None, [("y", [1])])], INVENTORY)
    path = write_inventory(inv, str(tmp_path / "inv"))
    back = read_inventory(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, inv.collect()))
    with pytest.raises(Exception):
        write_inventory(inv, path)


def test_malformed_inventory_fails(spark, tmp_path):
    p = tmp_path / "bad"
    p.mkdir()
    # Deliberately corrupted inventory, made up for the test.
    (p / "part.json").write_text('{"name": "t", "columns": [{"name": "a", "pii": [1]}]}\n'
                                 '{"name": "u", "columns": [{"name": "b", "pii": "one"}]}\n')
    with pytest.raises(Exception):
        read_inventory(spark, str(p)).collect()


def test_nest_and_merge(spark):
    labels = spark.createDataFrame(
        [("t", "b", 2, 1), ("t", "a", 1, 0), ("u", "x", 1, None), ("v", "p", 1, 2)],
        "table_name string, column_name string, ordinal int, pii_code int")
    nested = {r.name: [(c.name, c.pii) for c in r.columns] for r in nest_labels(labels).collect()}
    assert nested == {"t": [("a", []), ("b", [1])], "v": [("p", [2])]}
    prev = spark.createDataFrame([("v", [("old", [1])]), ("w", None)], INVENTORY)
    merged = {r.name: r.columns for r in merge_inventory(prev, nest_labels(labels)).collect()}
    assert set(merged) == {"t", "v", "w"} and merged["v"][0].name == "old" and merged["w"] is None
    flat = flatten_inventory(prev).collect()
    assert [(r.table_name, r.column_name, r.ordinal, r.pii) for r in flat] == [("v", "old", 1, [1])]


def test_discovery_resumes_and_equals_uninterrupted(spark, sf001):
    rid = uuid.uuid4().hex
    first = discovery.pii_discovery_run(spark, sf001, run_id=rid)
    again = discovery.pii_discovery_run(spark, sf001, run_id=rid)
    fresh = discovery.pii_discovery_run(spark, sf001)
    key = lambda df: sorted(map(repr, df.collect()))
    assert key(first) == key(again) == key(fresh)
    saved = {r.name for r in read_table(spark, sf001, "column_inventory").collect()}
    assert saved <= {r.name for r in first.collect()}


def test_schema_mismatch_fails_the_read(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "event_id int, login_name string").write.parquet(
        str(tmp_path / "login_events.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "login_events")


def test_append_rejects_a_batch_whole(spark, tmp_path):
    name = f"answers_{uuid.uuid4().hex[:8]}"
    create_typed_table(spark, name, REVIEW_ANSWERS, str(tmp_path / "t"),
                       char_limits={"answer": 3})
    ok = answers_df(spark, [("t", "a", "1", 0), ("t", "b", " 2\t", 1)])
    append_batch(spark, name, ok)
    too_long = answers_df(spark, [("t", "c", "0", 2), ("t", "d", "much too long", 3)])
    with pytest.raises(Exception):
        append_batch(spark, name, too_long)
    assert sorted(r.answer for r in spark.table(name).collect()) == [" 2\t", "1"]


def test_review_answers_append_keeps_rows(spark, sf001):
    got = discovery.review_answers_append(spark, sf001)
    src = read_table(spark, sf001, "review_answers")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, src.collect()))


def test_smallest_samples_match_brute_force(spark):
    rows = [(None, "b"), ("a", "b"), ("a", None), ("B", "a "), ("é", "a"), ("c", "a"),
            ("d", "z"), ("b", "a")]
    df = spark.createDataFrame(rows, "x string, y string")
    got = P.smallest_samples(P.long_form({"t": df})).collect()
    for col, idx in (("x", 0), ("y", 1)):
        vals = sorted({r[idx] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
        want = [(i + 1, v) for i, v in enumerate(vals[:5])]
        assert sorted((r.sample_rank, r.sample_value) for r in got if r.column_name == col) == want


def test_typed_samples_order_numbers_and_times(spark):
    df = spark.createDataFrame(
        [(10, T0), (2, None), (None, T0 + dt.timedelta(days=1)), (1, T0), (10, T0)],
        "n int, ts timestamp_ntz")
    got = {(r.column_name, r.sample_rank): r.sample_value
           for r in P.smallest_typed_samples(df).collect()}
    assert [got[("n", i)] for i in (1, 2, 3, 4)] == [None, "1", "2", "10"]
    assert [got[("ts", i)] for i in (1, 2, 3)] == [None, "2026-01-01 00:00:00",
                                                   "2026-01-02 00:00:00"]


def test_preview_lines(spark):
    df = spark.createDataFrame([(None, 1), ("b", 2), ("a", 3)], "x string, y int")
    empty = spark.createDataFrame([], "z string")
    from piiveil.operators.catalog import catalog_columns
    tables = {"t": df, "e": empty}
    samples = P.smallest_samples(P.long_form({"t": df}))
    got = {r.column_name: r.preview for r in
           P.sample_preview(samples, catalog_columns(spark, tables)).collect()}
    assert got == {"x": ", a, b", "y": "1, 2, 3", "z": ""}


def test_odd_column_names_are_quoted(spark):
    from piiveil.operators.catalog import catalog_columns, pending_tables, catalog_tables
    df = spark.createDataFrame([(1, "a@b.cc", None), (2, "x", "y"), (2, None, "y")],
                               "`a.b` int, `sp ace` string, `c``d` string")
    tables = {"t": df}
    samples = {(r.column_name, r.sample_rank): r.sample_value
               for r in P.smallest_samples(P.long_form(tables)).collect()}
    assert samples[("a.b", 1)] == "1" and samples[("sp ace", 1)] is None
    typed = {(r.column_name, r.sample_rank): r.sample_value
             for r in P.smallest_typed_samples(df).collect()}
    assert typed[("a.b", 2)] == "2" and typed[("c`d", 2)] == "y"
    est = {r.column_name: r.approx_distinct for r in P.distinct_estimate(tables).collect()}
    assert est == {"a.b": 2, "sp ace": 2, "c`d": 1}
    q = {r.column_name: r.p50 for r in P.length_quantiles(tables).collect()}
    assert set(q) == {"sp ace", "c`d"}
    top = {(r.column_name, r.value) for r in P.frequent_values(spark, tables).collect()}
    assert ("c`d", "y") in top
    shares = {r.column_name: r.est_share for r in P.email_share_sample(spark, tables).collect()}
    assert shares["sp ace"] == 0.5
    assert [r.value for r in P.column_samples(df, "a.b").collect()] == [1, 2]
    assert pending_tables(catalog_tables(spark, tables), None).count() == 1
    assert catalog_columns(spark, tables).count() == 3
