"""Mask a partitioned catalog table in place, partition by partition."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.plans.engine import run_rules
from piiveil.plans.rules import Rule
from piiveil.sources import switching
from piiveil.sources.markers import first_record, put_record

_PARTS = "partition string, n_reached bigint, new_location string, old_location string"
_SWITCH = f"parts array<struct<{_PARTS.replace(' ', ':').replace(',:', ',')}>>"


def mask_partitioned_table(spark: SparkSession, catalog_table: str, rules: list[Rule], out: str,
                           others: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run rules on a catalog table so that its readers find only masked rows.

    All rules target one table, which stands for ``catalog_table``; ``others`` holds the
    tables they join. Only partitions with reached rows are rewritten, below ``out``.
    Each is switched once all of them are written. A table or partition that can't be
    switched raises before anything is written, as does a rule that assigns a partition
    column.

    Returns one row per switched partition: ``partition``, ``n_reached`` (a row that two
    rules reach counts twice), ``new_location`` and ``old_location``, where the unmasked
    rows stay for their owner to remove. With the same ``out``, a run that was stopped
    while switching goes on there, and a finished one returns its report again.
    """
    plan = first_record(spark, f"{out}/_switch", _SWITCH)
    if plan is None:
        put_record(spark, f"{out}/_switch", (_write_changed(spark, catalog_table, rules, out, others or {}),), _SWITCH)
        plan = first_record(spark, f"{out}/_switch", _SWITCH)
    for part in plan.parts:
        switching.point(spark, catalog_table, part.new_location, part.partition)
    spark.catalog.refreshTable(catalog_table)
    return spark.createDataFrame(plan.parts, _PARTS)


def _write_changed(spark: SparkSession, catalog_table: str, rules: list[Rule], out: str,
                   others: Mapping[str, DataFrame]) -> list[tuple]:
    columns = switching.partition_columns(spark, catalog_table)
    assigned = {c.lower() for rule in rules for c, _ in rule.assign()}
    if not columns or assigned & {c.lower() for c in columns}:
        raise switching.NotSwitchableError(f"{catalog_table} has no partitions, or a rule changes their columns")
    name, = {rule.table for rule in rules}
    switching.require_switchable(spark, catalog_table)
    result = run_rules(spark, {**others, name: spark.table(catalog_table)}, rules)
    key = switching.partition_key(columns)
    counted = [rows.groupBy(key.alias("key")).agg(F.count("*").alias("n")) for rows in result.reached.get(name, [])]
    if not counted:
        return []
    # One row per partition comes back.
    reached = {r.key: r.n for r in reduce(DataFrame.unionByName, counted).groupBy("key").agg(
        F.sum("n").alias("n")).collect()}
    keys = switching.key_of(spark, switching.partitions(spark, catalog_table))
    changed = {part: reached[k] for part, k in keys.items() if k in reached}
    if len(changed) < len(reached):
        raise switching.NotSwitchableError(f"{catalog_table}: the catalog doesn't list all partitions with reached rows")
    if not changed:
        return []
    switching.require_switchable(spark, catalog_table, changed)
    rows = result.tables[name].where(key.isin([keys[part] for part in changed]))
    new = switching.write_partitions(rows, columns, f"{out}/v-{uuid.uuid4().hex}")
    return [(part, n, f"{new}/{part}", switching.location(spark, catalog_table, part)) for part, n in changed.items()]
