"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from piiveil.plans.rules import Rule, load_rules
from piiveil.sources.database import load_database, read_table


def database(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_database(spark, root)


def inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "column_inventory")


def answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_answers")


def rules(spark: SparkSession, root: str, plan_name: str | None = None) -> list[Rule]:
    return load_rules(read_table(spark, root, "masking_rules"), plan_name)
