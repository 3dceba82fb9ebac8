"""Point catalog tables and their partitions at other folders.

Partitions have locations of their own: moving only the table leaves them where they
were. So every function here names each partition by its path below the table, such as
``month=2026-01``, which is how Spark lists it and how it names the folder it writes.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.functions.pii import column
from piiveil.sources.markers import folder_exists

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NotSwitchableError(ValueError):
    """A table or partition can't be pointed at new data."""


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def partitions(spark: SparkSession, table: str) -> list[str]:
    return [r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def partition_values(partition: str) -> tuple[str | None, ...]:
    """The values of a partition's columns as text, in order."""
    found = [unquote(part.split("=", 1)[1]) for part in partition.split("/")]
    return tuple(None if v == NULL_PARTITION else v for v in found)


def _clause(partition: str | None) -> str:
    if partition is None:
        return ""
    names = [unquote(part.split("=", 1)[0]) for part in partition.split("/")]
    texts = ["null" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
             for v in partition_values(partition)]
    return "PARTITION (" + ", ".join(f"`{n}` = {t}" for n, t in zip(names, texts)) + ")"


def location(spark: SparkSession, table: str, partition: str | None = None) -> str:
    """Where the table, or one of its partitions, lies now."""
    details = spark.sql(f"DESCRIBE FORMATTED {table} {_clause(partition)}").collect()
    start = next(i for i, r in enumerate(details) if r.col_name.startswith("# Detailed"))
    return next(r.data_type for r in details[start:] if r.col_name == "Location")


def point(spark: SparkSession, table: str, folder: str, partition: str | None = None) -> None:
    spark.sql(f"ALTER TABLE {table} {_clause(partition)} SET LOCATION '{folder}'")


def require_switchable(spark: SparkSession, table: str, parts: Iterable[str] = ()) -> None:
    """Raise unless the table holds Parquet and each of ``parts`` can be moved. To find
    out, every partition is pointed at the folder where it already lies."""
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect()}
    if details.get("Type") == "VIEW" or (details.get("Provider") or "").lower() != "parquet":
        raise NotSwitchableError(f"{table} is not a Parquet table")
    for part in parts:
        try:
            point(spark, table, location(spark, table, part), part)
        except Exception as error:
            raise NotSwitchableError(f"{table}: partition {part} can't be moved") from error


def partition_key(columns: Iterable[str]):
    """The partition of a row as one text, in the form of :func:`key_of`."""
    return F.to_json(F.array(*[column(c).cast("string") for c in columns]))


def key_of(spark: SparkSession, parts: Iterable[str]) -> dict[str, str]:
    """Each partition's text as :func:`partition_key` gives it for its rows."""
    rows = spark.createDataFrame([(p, list(partition_values(p))) for p in parts], "part string, parts array<string>")
    return {r.part: r.key for r in rows.select("part", F.to_json("parts").alias("key")).collect()}


def write_partitions(rows: DataFrame, columns: list[str], folder: str) -> str:
    """Write ``rows`` to a folder that must not exist yet, one folder per partition."""
    rows.write.mode("errorifexists").partitionBy(*columns).parquet(folder)
    return folder


def move_whole_table(spark: SparkSession, table: str, folder: str, spare: str, olds: dict[str, str] | None = None) -> None:
    """Point a table with all its partitions at ``folder``.

    With ``olds`` each partition goes to the folder given there instead. New partitions
    are added, and those that have no folder any more share ``spare``, without rows."""
    columns = partition_columns(spark, table)
    if columns:
        for part in partitions(spark, table):
            target = (olds or {}).get(part, f"{folder.rstrip('/')}/{part}")
            if not folder_exists(spark, target):
                target = spare
                if not folder_exists(spark, target):
                    spark.table(table).limit(0).drop(*columns).write.parquet(target)
            point(spark, table, target, part)
    point(spark, table, folder)
    if columns:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
