"""Range joins and nearness in time against comparing all rows."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from piiveil.operators.ranges import find_range, followers
from piiveil.plans.engine import stage
from piiveil.plans.rules import Join, Rule

START = datetime(2026, 3, 29)
MAKERS = {
    "timestamp_ntz": lambda n: START + timedelta(seconds=n / 4),
    "timestamp": lambda n: START + timedelta(seconds=n / 4),
    "date": lambda n: date(2026, 1, 1) + timedelta(days=int(n)),
    "double": lambda n: n / 8 - 20,
    "bigint": lambda n: int(n) - 200,
    "decimal(10,2)": lambda n: Decimal(int(n)) / 4,
}


def _rule(*conditions):
    return Rule("p", 1, "events", "e", "s", ("e.id", "w.name"), ("e.id >= 0",), (), (("id", "id"),),
                joins=(Join("windows", "w", conditions),))


@pytest.mark.parametrize("kind", MAKERS)
@pytest.mark.parametrize("conditions,fits", [
    (("e.at BETWEEN w.low AND w.high",), lambda p, a, b: a <= p <= b),
    (("e.at >= w.low", "w.high > e.at", "e.id != w.name"), lambda p, a, b: a <= p < b)])
def test_range_join_matches_all_pairs(spark, kind, conditions, fits):
    dice, make = random.Random(kind), MAKERS[kind]
    events = [(i, make(dice.randint(0, 500))) for i in range(150)] + [(150, None)]
    lengths = [0, 0, 1, 3, 4, 7, 8, 63, 64, 65, 400, -5]
    windows = [(-i - 1, make(low), make(low + dice.choice(lengths))) for i, low in enumerate(dice.choices(range(450), k=80))]
    windows += [(-99, None, make(5)), (-98, make(5), None)]
    tables = {"events": spark.createDataFrame(events, f"id int, at {kind}"),
              "windows": spark.createDataFrame(windows, f"name int, low {kind}, high {kind}")}
    staged = stage(tables, _rule(*conditions))
    expected = sorted((i, n) for i, p in events for n, a, b in windows if None not in (p, a, b) and fits(p, a, b))
    assert sorted(map(tuple, staged.collect())) == expected


def test_range_join_of_large_tables_never_compares_all_rows(spark):
    spark.range(1000).selectExpr("id", "cast(id as double) at").createOrReplaceTempView("points")
    tables = {"events": spark.table("points"), "windows": spark.table("points").selectExpr("id name", "at low", "at + 2 high")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stage(tables, _rule("e.at BETWEEN w.low AND w.high"))._jdf.queryExecution().optimizedPlan().toString()
        joined = stage(tables, _rule("e.at BETWEEN w.low AND w.high"))
        assert joined.count() == 2997
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join Inner, (" in plan and "__range0_at" in plan


def test_only_plain_ranges_without_an_equality_are_binned(spark):
    left = spark.createDataFrame([], "id int, at double, text string").alias("e")
    right = spark.createDataFrame([], "id int, low double, high double, word string").alias("w")
    assert find_range(left, right, "w", ("e.at between w.low and w.high",)) is not None
    assert find_range(left, right, "w", ("w.low + 1 <= e.at", "e.at < w.high * 2")) is not None
    for conditions in (("e.at between w.low and w.high", "e.id = w.id"), ("e.at >= w.low",), ("e.id <> w.id",),
                       ("e.at >= w.low or e.at <= w.high",), ("e.text between w.word and w.word",),
                       ("e.at between 1 and 2",), ("5 between e.id and e.at",), ("e.text < 'a > b'",)):
        assert find_range(left, right, "w", conditions) is None


def test_followers_match_all_pairs(spark):
    dice = random.Random(4)
    rows = [(i, dice.choice("aaaab"), START + timedelta(seconds=dice.randint(0, 40_000), microseconds=dice.choice([0, 0, 1])))
            for i in range(1500)]
    rows += [(2000, "a", START + timedelta(seconds=120)), (2001, "a", START), (2002, "a", START), (2003, None, START), (2004, "a", None)]
    found = followers(spark.createDataFrame(rows, "id int, ref string, at timestamp_ntz"), "ref", "at", 120)
    expected = {i for i, ref, at in rows if at and ref and any(
        r == ref and t and timedelta(0) < at - t <= timedelta(seconds=120) for _, r, t in rows)}
    assert found.count() == len(rows) and found.columns == ["id", "ref", "at", "follows"]
    assert {r.id for r in found.where("follows").collect()} == expected
