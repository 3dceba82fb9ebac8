"""Typed reads of the database tables and job inputs.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads use the
declared schema; before reading, the file's own schema (from the Parquet
footers, no data scan) is compared with it and a mismatch fails the read, so a
changed file never turns into silently NULL columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.sources.schemas import ALL_SCHEMAS, DATABASE_TABLES


class SchemaMismatchError(ValueError):
    """A table file does not have its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # Names, order and types; Parquet files do not carry reliable nullability.
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    if _shape(actual) != _shape(declared):
        raise SchemaMismatchError(
            f"{what}: found {actual.simpleString()}, declared {declared.simpleString()}")


def _columns_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for uri in batch["file"].to_pylist():
            system, path = fs.FileSystem.from_uri(uri)
            schema = pq.read_schema(path, filesystem=system)
            found.append(str([(f.name, str(f.type)) for f in schema]))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["columns"])


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail unless every file of the table has the declared columns.

    The footers of a table with several files are read in tasks. On storage that only
    Spark itself can open, Spark merges the schemas of all files instead, which finds
    renamed, added and retyped columns."""
    table = spark.read.parquet(path)
    check_schema(table.schema, declared, path)
    files = table.inputFiles()
    if len(files) < 2:
        return
    try:
        fs.FileSystem.from_uri(files[0])
    except pa.ArrowInvalid:
        check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, declared, path)
        return
    tasks = min(len(files), spark.sparkContext.defaultParallelism)
    shapes = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks).mapInArrow(
        _columns_of_files, "columns string").distinct().limit(2).collect()
    if len(shapes) > 1:
        raise SchemaMismatchError(f"{path}: files differ: {shapes[0].columns} and {shapes[1].columns}")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None, strict: bool = True) -> DataFrame:
    """Read ``name`` below ``root`` with its declared schema.

    ``strict`` compares the file schema first and raises
    :class:`SchemaMismatchError` on any difference in names, order or types.
    """
    declared = schema if schema is not None else ALL_SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_files(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def load_database(spark: SparkSession, root: str,
                  names: Iterable[str] = DATABASE_TABLES) -> dict[str, DataFrame]:
    """The database as a name-to-DataFrame mapping, in catalog order."""
    return {n: read_table(spark, root, n) for n in names}


def folder_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table ``<name>.parquet`` below ``root``, whatever its name and columns.

    All files of a table must have the same columns. Spark lists the folder, so any
    storage that it can read will do; file contents aren't opened for that."""
    below = F.split_part("path", F.lit(urlparse(root).path.rstrip("/") + "/"), F.lit(2))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    found = files.select(F.regexp_extract(below, r"^([^/]+)\.parquet(/|$)", 1).alias("name")).distinct()
    names = sorted(r.name for r in found.where("name != ''").collect())
    tables = {name: spark.read.parquet(table_path(root, name)) for name in names}
    for name, table in tables.items():
        check_files(spark, table_path(root, name), table.schema)
    return tables


def catalog_database_tables(spark: SparkSession, databases: Iterable[str]) -> dict[str, DataFrame]:
    """The base tables of catalog databases, without views, as ``<database>.<table>``,
    so tables of the same name in two databases stay apart."""
    return {f"{database}.{t.name}": spark.table(f"`{database}`.`{t.name}`")
            for database in databases for t in spark.catalog.listTables(database)
            if t.tableType in ("MANAGED", "EXTERNAL")}


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table of a relational database through Spark's JDBC source.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel; filters and column
    selections on the result are pushed into the database's queries.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=dict(properties))
    return spark.read.jdbc(url, table, properties=dict(properties))


def jdbc_base_tables(spark: SparkSession, url: str, catalog: str,
                     properties: Mapping[str, str]) -> DataFrame:
    """``(table_schema, table_name)`` of the base tables (no views) of a
    database, from its information schema."""
    catalog = catalog.replace("'", "''")
    q = ("(SELECT TABLE_SCHEMA, TABLE_NAME FROM information_schema.tables "
         f"WHERE TABLE_CATALOG = '{catalog}' AND TABLE_TYPE = 'BASE TABLE') t")
    return (spark.read.jdbc(url, q, properties=dict(properties))
            .selectExpr("TABLE_SCHEMA AS table_schema", "TABLE_NAME AS table_name"))
