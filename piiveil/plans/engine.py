"""Running masking rules.

A rule *stages* the rows of its target joined through its inner joins and kept
by every predicate, projected to its fields. An update *reaches* every target
row whose key columns equal those of some staged row (NULL never equal; a
shared key also reaches rows that did not match) and sets the assigned columns
from the row's values before the rule, all assignments reading the old values.

Plan shape. The update is ``target LEFT JOIN staged_keys``, where the staged
side is reduced to one row per key before the join, so the target is never
multiplied. AQE broadcasts the staged side when its measured size is small,
which leaves the big target unshuffled; otherwise both sides shuffle on the
key and AQE's skew handling splits hot target partitions. Reached-row counts
read only the target's key columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.functions.pii import column
from piiveil.operators.ranges import find_range, with_bins
from piiveil.plans.rules import Plan, Rule, group_plans
from piiveil.plans.validate import require_valid

REPORT_SCHEMA = T.StructType([
    T.StructField("plan_name", T.StringType(), True),
    T.StructField("rule_index", T.IntegerType(), True),
    T.StructField("table_name", T.StringType(), True),
    T.StructField("n_staged", T.LongType(), False),
    T.StructField("n_affected", T.LongType(), False),
    T.StructField("n_null_key", T.LongType(), False),
])

_HIT = "__reached"


def stage(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """The rows a rule stages, one per joined match, under the fields' names.

    A join whose conditions hold a range but no equality runs on bins of the range."""
    df = tables[rule.table].alias(rule.alias)
    for at, j in enumerate(rule.joins):
        cond = reduce(and_, [F.expr(c) for c in j.conditions])
        other = tables[j.table].alias(j.alias)
        found = find_range(df, other, j.alias, j.conditions)
        if found:
            df, other, same_bin = with_bins(df, other, found, f"__range{at}")
            cond = same_bin & cond
        df = df.join(other, cond, "inner")
    for pred in rule.where:
        df = df.where(F.expr(pred))
    return df.select([F.expr(f) for f in rule.fields])


def _staged_keys(rule: Rule) -> list[str]:
    return [s for _, s in rule.keys]


def _any_null(cols: list[str]) -> Column:
    return reduce(or_, [column(c).isNull() for c in cols])


def _uses_staged(rule: Rule) -> bool:
    return any(re.search(r"\bstg\s*\.", e) for _, e in rule.assign())


_ROWS = "__staged_rows"


def reduce_staged(staged: DataFrame, rule: Rule) -> DataFrame:
    """The staged rows reduced to one row per key value, NULL keys included:
    the key columns, how many staged rows carry that key, and, when the
    assignments read ``stg``, the other staged columns of the key's first row
    (ascending by those columns, NULL last).

    One aggregation that combines map-side, so a key shared by a third of the
    staged rows costs one row per task; everything a rule needs afterwards,
    the update and its report, reads this reduction.
    """
    keys = _staged_keys(rule)
    key_cols = [column(k) for k in keys]
    count = F.count("*").alias(_ROWS)
    others = [c for c in staged.columns if c not in keys]
    if not (_uses_staged(rule) and others):
        return staged.groupBy(*key_cols).agg(count)
    order = []
    for c in others:
        order += [column(c).isNull(), column(c)]
    best = F.min(F.struct(*order, F.struct(*[column(c) for c in others]).alias("row")))
    return (staged.groupBy(*key_cols).agg(count, best.alias("best"))
            .select(*key_cols, _ROWS, "best.row.*"))


def staged_per_key(staged: DataFrame, rule: Rule) -> DataFrame:
    """The staged side of the update: one row per non-NULL key with a hit flag."""
    return _present(reduce_staged(staged, rule), rule)


def _present(reduced: DataFrame, rule: Rule) -> DataFrame:
    return (reduced.where(~_any_null(_staged_keys(rule))).drop(_ROWS)
            .withColumn(_HIT, F.lit(True)))


def _key_condition(rule: Rule) -> Column:
    return reduce(and_, [F.col(f"tbl.`{t}`") == F.col(f"stg.`{s}`") for t, s in rule.keys])


def reached_rows(target: DataFrame, staged: DataFrame, rule: Rule) -> DataFrame:
    """Target rows whose key equals a staged key, each as often as it occurs."""
    keys = staged_per_key(staged.select(*[column(k) for k in _staged_keys(rule)]), rule)
    return target.alias("tbl").join(keys.alias("stg"), _key_condition(rule), "left_semi")


def _apply(target: DataFrame, reduced: DataFrame, rule: Rule) -> DataFrame:
    assigned = dict(rule.assign())
    joined = target.alias("tbl").join(_present(reduced, rule).alias("stg"),
                                      _key_condition(rule), "left")
    hit = F.col(f"stg.`{_HIT}`").isNotNull()
    out = []
    for f in target.schema.fields:
        old = F.col(f"tbl.`{f.name}`")
        if f.name in assigned:
            out.append(F.when(hit, F.expr(assigned[f.name]).cast(f.dataType))
                       .otherwise(old).alias(f.name))
        else:
            out.append(old.alias(f.name))
    return joined.select(out)


def mask_update(target: DataFrame, staged: DataFrame, rule: Rule) -> DataFrame:
    """The whole target with the assignments applied to reached rows.

    Keeps every row, the row count, the column order and the column types;
    assigned values are cast to the column type with ANSI casts, so a value
    that does not fit fails the run.
    """
    return _apply(target, reduce_staged(staged, rule), rule)


def _reach(target: DataFrame, reduced: DataFrame, rule: Rule) -> DataFrame:
    present = _present(reduced, rule).select(*[column(k) for k in _staged_keys(rule)])
    return target.alias("tbl").join(present.alias("stg"), _key_condition(rule), "left_semi")


def _counts(target: DataFrame, reduced: DataFrame, rule: Rule) -> DataFrame:
    keys = _staged_keys(rule)
    s = reduced.agg(
        F.coalesce(F.sum(_ROWS), F.lit(0)).alias("n_staged"),
        F.coalesce(F.sum(F.when(_any_null(keys), F.col(_ROWS)).otherwise(0)), F.lit(0))
        .alias("n_null_key"))
    a = _reach(target, reduced, rule).agg(F.count("*").alias("n_affected"))
    zero = F.lit(0).cast("bigint")
    both = (s.select("n_staged", zero.alias("n_affected"), "n_null_key")
            .unionByName(a.select(zero.alias("n_staged"), "n_affected",
                                  zero.alias("n_null_key"))))
    return both.agg(*[F.sum(c).cast("bigint").alias(c)
                      for c in ("n_staged", "n_affected", "n_null_key")]).select(
        F.lit(rule.plan_name).alias("plan_name"),
        F.lit(rule.rule_index).cast("int").alias("rule_index"),
        F.lit(rule.table).alias("table_name"), "n_staged", "n_affected", "n_null_key")


def rule_counts(tables: Mapping[str, DataFrame], rule: Rule,
                staged: DataFrame | None = None) -> DataFrame:
    """One report row: n_staged, n_affected and n_null_key of a rule against
    ``tables``.

    The staged rows are reduced per key once; the staged and NULL-key totals
    and the semi join that counts reached target rows all read that
    reduction, whose shuffle Spark reuses, so the staging is computed once.
    """
    staged = stage(tables, rule) if staged is None else staged
    keys_only = staged.select(*[column(k) for k in _staged_keys(rule)])
    return _counts(tables[rule.table], reduce_staged(keys_only, rule), rule)


def has_matches(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """One row: whether the rule stages at least one row. ``limit(1)`` lets the
    scan stop at the first match."""
    n = stage(tables, rule).limit(1).agg(F.count("*").alias("n"))
    return n.select(F.lit(rule.plan_name).alias("plan_name"),
                    F.lit(rule.rule_index).cast("int").alias("rule_index"),
                    (F.col("n") > 0).alias("has_matches"))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def dry_run_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                   rules: list[Rule]) -> DataFrame:
    """Per rule with staged rows, its counts against the unchanged tables.

    Nothing is written or cached: every rule is evaluated on the tables as
    given, so later rules do not see earlier ones.
    """
    require_valid(tables, rules)
    if not rules:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return _union([rule_counts(tables, r) for r in rules]).where(F.col("n_staged") > 0)


@dataclass
class RunResult:
    tables: dict[str, DataFrame]
    changed: list[str]
    report: DataFrame
    reached: dict[str, list[DataFrame]]


Snapshot = Callable[[DataFrame], DataFrame]


def reliable_snapshot(df: DataFrame) -> DataFrame:
    """Materialise the reduced staged rows in the session's checkpoint
    folder; the copy survives executor loss and cuts the lineage between
    rules."""
    return df.checkpoint(eager=True)


def run_rules(spark: SparkSession, tables: Mapping[str, DataFrame], rules: list[Rule],
              snapshot: Snapshot = reliable_snapshot) -> RunResult:
    """Apply rules in order; each sees the tables as changed by earlier ones.

    Every rule's staged rows, reduced to one row per key, are snapshotted
    before its update (the snapshot keeps the plan of long rule chains
    linear and is all the update and the report read). A rule without staged rows
    changes nothing. Returns the new table mapping, the tables some rule
    reached at least one row of, the per-rule report (rules with staged
    rows only) and, per table, the rows that each rule reached.
    """
    require_valid(tables, rules)
    from piiveil.session import checkpoint_dir
    checkpoint_dir(spark)
    current = dict(tables)
    changed: list[str] = []
    assigned: set[tuple[str, str]] = set()
    reached: dict[str, list[DataFrame]] = {}
    rows = []
    for rule in rules:
        reduced = snapshot(reduce_staged(stage(current, rule), rule))
        # Reached rows are counted by key alone. Until a rule assigns a key column, the
        # original table has the same keys, and no earlier update has to run again.
        keys = {(rule.table, t.lower()) for t, _ in rule.keys}
        counted = tables if keys.isdisjoint(assigned) else current
        counts = _counts(counted[rule.table], reduced, rule).first()
        if counts["n_staged"] == 0:
            continue
        rows.append(tuple(counts))
        reached.setdefault(rule.table, []).append(_reach(counted[rule.table], reduced, rule))
        current[rule.table] = _apply(current[rule.table], reduced, rule)
        assigned |= {(rule.table, c.lower()) for c, _ in rule.assign()}
        if counts["n_affected"] > 0 and rule.table not in changed:
            changed.append(rule.table)
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    return RunResult(current, changed, report, reached)


def run_plans(spark: SparkSession, tables: Mapping[str, DataFrame], rules: list[Rule],
              snapshot: Snapshot = reliable_snapshot) -> RunResult:
    """All plans in plan order, rules in rule_index order."""
    ordered = [r for p in group_plans(rules) for r in p.rules]
    return run_rules(spark, tables, ordered, snapshot)
