"""Masking rules: staging, update through a join, reports, validation and
publishing, on small tables built here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from piiveil.plans.engine import (
    dry_run_report, mask_update, rule_counts, run_rules, stage)
from piiveil.plans.rules import Join, Rule
from piiveil.plans.validate import InvalidRulesError, require_valid, rule_problems
from piiveil.sources.sinks import publish_tables


@pytest.fixture()
def f4(spark):
    # Made-up contacts and tickets for the test.
    requests = spark.createDataFrame(
        [(10, "T1"), (10, "T2"), (20, "T3")], "org_id int, ticket string")
    contacts = spark.createDataFrame(
        [(1, 10, "ann@example.com", "+1 (202) 555-0101"),
         (2, 10, "ANN@example.com", None),
         (3, 20, "bo@example.org", "+1 (202) 555-0103"),
         (3, 30, "cy@example.org", "+1 (202) 555-0104"),
         (None, 10, "di@example.net", "+1 (202) 555-0105"),
         (6, 30, None, None)],
        "contact_id int, org_id int, email string, phone string")
    rule = Rule(plan_name="p", rule_index=1, table="contacts", alias="c", name="stg",
                fields=("c.contact_id", "r.ticket"),
                where=("r.ticket IS NOT NULL",),
                assignments=("email = stg.ticket",),
                keys=(("contact_id", "contact_id"),),
                joins=(Join("requests", "r", ("c.org_id = r.org_id",)),))
    return {"requests": requests, "contacts": contacts}, rule


def test_update_through_join_fans_in_and_reaches_shared_keys(spark, f4):
    tables, rule = f4
    out = mask_update(tables["contacts"], stage(tables, rule), rule)
    got = sorted((((r.contact_id, r.org_id), r.email) for r in out.collect()), key=repr)
    assert got == sorted([((1, 10), "T1"), ((2, 10), "T1"), ((3, 20), "T3"), ((3, 30), "T3"),
                          ((None, 10), "di@example.net"), ((6, 30), None)], key=repr)
    assert out.count() == tables["contacts"].count()
    assert out.schema == tables["contacts"].schema


def test_report_counts(spark, f4):
    tables, rule = f4
    r = rule_counts(tables, rule).first()
    assert (r.n_staged, r.n_affected, r.n_null_key) == (7, 4, 2)


def test_or_inside_one_predicate_does_not_leak(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", -1), (3, "c", -1), (4, "a", -1)],
                               "id int, seg string, bal int")
    rule = Rule("p", 1, "t", "t", "s", ("t.id",), ("t.seg = 'a' OR t.seg = 'b'", "t.bal < 0"),
                ("seg = 'x'",), (("id", "id"),))
    assert sorted(r.id for r in stage({"t": df}, rule).collect()) == [2, 4]


def test_assignments_read_old_values(spark):
    df = spark.createDataFrame([(1, "x", "y")], "id int, a string, b string")
    rule = Rule("p", 1, "t", "t", "s", ("t.id",), ("true",),
                ("a = tbl.b", "b = tbl.a"), (("id", "id"),))
    r = mask_update(df, stage({"t": df}, rule), rule).first()
    assert (r.a, r.b) == ("y", "x")


def test_later_rules_see_earlier_changes_only_in_a_real_run(spark):
    df = spark.createDataFrame([(1, "n1"), (2, "n2")], "id int, name string")
    r1 = Rule("p", 1, "t", "t", "s1", ("t.id",), ("t.id = 1",), ("name = 'REDACTED'",),
              (("id", "id"),))
    r2 = Rule("p", 2, "t", "t", "s2", ("t.id",), ("t.name = 'REDACTED'",),
              ("name = NULL",), (("id", "id"),))
    dry = {(r.rule_index, r.n_staged) for r in dry_run_report(spark, {"t": df}, [r1, r2]).collect()}
    assert dry == {(1, 1)}
    real = run_rules(spark, {"t": df}, [r1, r2])
    assert {(r.rule_index, r.n_staged) for r in real.report.collect()} == {(1, 1), (2, 1)}
    assert sorted((r.id, r.name) for r in real.tables["t"].collect()) == [(1, None), (2, "n2")]
    assert real.changed == ["t"]


def test_values_that_do_not_fit_fail_the_run(spark):
    df = spark.createDataFrame([(1, 5)], "id int, n int")
    rule = Rule("p", 1, "t", "t", "s", ("t.id",), ("true",), ("n = 3000000000",),
                (("id", "id"),))
    with pytest.raises(Exception):
        mask_update(df, stage({"t": df}, rule), rule).collect()


def test_rerun_on_masked_output_changes_nothing(spark, f4):
    tables, _ = f4
    rule = Rule("p", 1, "contacts", "c", "s", ("c.contact_id",), ("c.email LIKE '%@%'",),
                ("email = NULL", "phone = NULL"), (("contact_id", "contact_id"),))
    once = mask_update(tables["contacts"], stage(tables, rule), rule)
    twice = mask_update(once, stage({**tables, "contacts": once}, rule), rule)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()),
                                                                  key=repr)


@pytest.mark.parametrize("change, needle", [
    ({"fields": ()}, "fields is empty"),
    ({"where": ()}, "conditions is empty"),
    ({"assignments": ()}, "assignments is empty"),
    ({"keys": ()}, "key_pairs is empty"),
    ({"table": "nope"}, "unknown tables"),
    ({"joins": (Join("requests", "c", ("c.org_id = c.org_id",)),)}, "aliases"),
    ({"where": ("x.ticket IS NOT NULL",)}, "condition"),
    ({"where": ("r.ticket IS NOT",)}, "condition"),
    ({"fields": ("c.contact_id", "r.nothing")}, "fields"),
    ({"assignments": ("nothing = 'x'",)}, "not a column"),
    ({"assignments": ("email = r.ticket",)}, "assignment"),
    ({"keys": (("contact_id", "ticket_id"),)}, "staged key"),
    ({"keys": (("nothing", "contact_id"),)}, "not a column"),
])
def test_validation_flags(spark, f4, change, needle):
    tables, rule = f4
    bad = Rule(**{**rule.__dict__, **change})
    problems = rule_problems(tables, bad)
    assert any(needle in p for p in problems), problems
    with pytest.raises(InvalidRulesError):
        require_valid(tables, [bad])


def test_valid_rule_has_no_problems(spark, f4):
    tables, rule = f4
    assert rule_problems(tables, rule) == []
    with pytest.raises(InvalidRulesError):
        require_valid(tables, [rule, rule])


def _files(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs)


def test_dry_run_writes_nothing(spark, f4, tmp_path):
    tables, rule = f4
    work = spark.conf.get("piiveil.work.dir")
    before = _files(work)
    dry_run_report(spark, tables, [rule]).collect()
    assert _files(work) == before


def test_publish_writes_all_before_switching(spark, tmp_path):
    good = spark.createDataFrame([(1, "a")], "id int, v string")
    bad = spark.range(3).select(F.assert_true(F.col("id") < 1).alias("x"))
    out = str(tmp_path / "out")
    with pytest.raises(Exception):
        publish_tables(spark, {"a": good, "b": bad}, {"a": "/old/a", "b": "/old/b"}, out)
    assert not os.path.exists(os.path.join(out, "_published"))
    res = publish_tables(spark, {"a": good}, {"a": "/old/a"}, out)
    row = res.first()
    assert row.old_location == "/old/a" and row.new_location != row.old_location
    assert spark.read.parquet(row.new_location).collect() == good.collect()
    with pytest.raises(ValueError):
        publish_tables(spark, {"a": good}, {"a": out}, out)


def test_batch_restart_returns_the_saved_run(spark, sf001):
    import uuid
    from piiveil.jobs import masking
    from piiveil.sources.database import load_database
    rid = uuid.uuid4().hex
    first = sorted(map(tuple, masking.masking_batch(spark, sf001, dry_run=False,
                                                    run_id=rid).collect()))
    work = spark.conf.get("piiveil.work.dir")
    before = _files(work)
    again = sorted(map(tuple, masking.masking_batch(spark, sf001, dry_run=False,
                                                    run_id=rid).collect()))
    assert first == again and _files(work) == before
    published = masking.masked_tables_publish(spark, sf001, run_id=rid).collect()
    originals = load_database(spark, sf001)
    assert {r.table_name for r in published} == {
        "property_contacts", "guest_reviews", "login_events", "payout_accounts"}
    for r in published:
        assert not r.new_location.startswith(sf001) and r.old_location.startswith(sf001)
        masked = spark.read.parquet(r.new_location)
        assert masked.schema.simpleString() == originals[r.table_name].schema.simpleString()
        assert masked.count() == originals[r.table_name].count()


def test_dry_run_is_the_default(spark, sf001):
    import inspect
    from piiveil.jobs import masking
    assert inspect.signature(masking.masking_batch).parameters["dry_run"].default is True


def test_exposure_change_keeps_rows_and_never_adds_hits(spark, sf001):
    from piiveil.jobs import masking
    rows = masking.masking_exposure_change(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.n_rows_before == r.n_rows_after
        assert r.n_hits_after <= r.n_hits_before
    texts = [r for r in rows if (r.table_name, r.column_name) == ("guest_reviews", "review_text")]
    assert texts and texts[0].n_hits_after == 0


def test_three_table_rule_on_customers(spark, sf001):
    """Mask the name and balance of European customers in the building segment."""
    from piiveil.sources.database import read_table
    from pyspark.sql import types as T
    names = {"customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                         "c_mktsegment string",
             "nation": "n_nationkey int, n_name string, n_regionkey int",
             "region": "r_regionkey int, r_name string"}
    tables = {n: read_table(spark, sf001, n, T._parse_datatype_string(s)) for n, s in names.items()}
    rule = Rule("eu", 1, "customer", "c", "european_builders",
                ("c.c_custkey", "c.c_name", "n.n_name"),
                ("r.r_name = 'EUROPE'", "c.c_mktsegment = 'BUILDING'"),
                ("c_name = 'REDACTED'", "c_acctbal = 0.0"), (("c_custkey", "c_custkey"),),
                (Join("nation", "n", ("c.c_nationkey = n.n_nationkey",)),
                 Join("region", "r", ("n.n_regionkey = r.r_regionkey",))))
    r = rule_counts(tables, rule).first()
    assert (r.n_staged, r.n_affected, r.n_null_key) == (55, 55, 0)
    out = mask_update(tables["customer"], stage(tables, rule), rule)
    assert out.count() == 1500
    assert out.where("c_name = 'REDACTED' AND c_acctbal = 0.0").count() == 55


def test_real_batch_switches_catalog_tables(spark, sf001):
    import uuid
    from piiveil.jobs import masking
    db = f"masked_{uuid.uuid4().hex[:8]}"
    spark.conf.set(masking.CATALOG_CONF, db)
    try:
        first = masking.masked_tables_publish(spark, sf001).collect()
        published = masking.masked_tables_publish(spark, sf001).collect()
    finally:
        spark.conf.unset(masking.CATALOG_CONF)
    assert {r.new_location for r in first}.isdisjoint({r.new_location for r in published})
    for r in published:
        t = spark.table(f"{db}.{r.table_name}")
        assert t.count() == spark.read.parquet(r.new_location).count()
        loc = [x for x in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.{r.table_name}").collect()
               if x.col_name == "Location"][0].data_type
        assert loc.rstrip("/").endswith(r.new_location.rsplit("/", 1)[-1])
