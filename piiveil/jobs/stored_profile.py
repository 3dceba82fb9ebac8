"""Column profiles that are brought up to date from new files only.

Each run scans the files that no earlier run has covered and stores one row per column
with counts and sketches that can be merged. A profile merges the rows of all runs, so
its cost grows with what was added, not with the tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.functions.pii import column
from piiveil.session import work_dir
from piiveil.sources.database import read_table, table_path
from piiveil.sources.markers import folder_exists
from piiveil.sources.schemas import DATABASE_TABLES

FILES = "run string, table_name string, path string, modified timestamp, size bigint"
SKETCHES = ("run string, table_name string, column_name string, ordinal int, n_rows bigint, n_nulls bigint, "
            "min_length int, max_length int, has_empty boolean, distinct_values binary, lengths binary")
FILE_KEY = ["table_name", "path", "modified", "size"]
DISTINCT_LG_K = 14
LENGTH_K = 400


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _files(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The data files of a table. Spark only lists them, as their content isn't selected."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.lit(name).alias("table_name"), "path", F.col("modificationTime").alias("modified"),
                        F.col("length").alias("size"))


def column_sketches(table: DataFrame) -> DataFrame:
    """One row per column with counts and sketches of all its values, in one scan."""
    def described(field: T.StructField):
        # An empty string isn't counted by the sketch, so it is noted apart.
        text = column(field.name).cast("string")
        return F.struct(
            F.count_if(text.isNull()).alias("n_nulls"), F.min(F.length(text)).alias("min_length"),
            F.max(F.length(text)).alias("max_length"), F.coalesce(F.max(text == ""), F.lit(False)).alias("has_empty"),
            F.hll_sketch_agg(text, DISTINCT_LG_K).alias("distinct_values"),
            F.kll_sketch_agg_bigint(F.length(text).cast("bigint"), LENGTH_K).alias("lengths"))

    fields = table.schema.fields
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(k + 1).alias("ordinal"), described(f).alias("found"))
               for k, f in enumerate(fields)]
    wide = table.agg(F.count("*").alias("n_rows"), F.array(*columns).alias("columns"))
    return wide.select("n_rows", F.explode("columns").alias("c")).select(
        "c.column_name", "c.ordinal", "n_rows", "c.found.*")


def update_profile(spark: SparkSession, paths: Mapping[str, str], schemas: Mapping[str, T.StructType],
                   store: str) -> dict[str, int]:
    """Profile the files below ``paths`` that ``store`` doesn't cover, and return how
    many were read per table.

    If a covered file has changed or vanished, what its run stored is dropped and the
    other files of that run are read again. A run counts once its list of files is
    written, which comes last; one that was stopped earlier is repeated by the next call.
    Two calls must not update one store at the same time.
    """
    read = {}
    for name, path in paths.items():
        current = _files(spark, name, path)
        added = current.join(_valid_files(spark, current, store), FILE_KEY, "left_anti").collect()
        read[name] = len(added)
        if not added:
            continue
        run = uuid.uuid4().hex
        reader = spark.read.schema(schemas[name])
        if not added[0].path.endswith(path.rstrip("/").rsplit("/", 1)[-1]):
            reader = reader.option("basePath", path)
        sketches = column_sketches(reader.parquet(*(f.path for f in added)))
        kept = [c.split()[0] for c in SKETCHES.split(", ")]
        sketches.withColumns({"run": F.lit(run), "table_name": F.lit(name)}).select(kept).write.mode(
            "append").parquet(f"{store}/sketches")
        spark.createDataFrame([(run, *f) for f in added], FILES).coalesce(1).write.mode("append").parquet(f"{store}/files")
    return read


def _valid_files(spark: SparkSession, current: DataFrame, store: str) -> DataFrame:
    """Covered files of the runs whose files all still stand as they were read."""
    covered = _stored(spark, f"{store}/files", FILES)
    changed = covered.join(current, FILE_KEY, "left_anti").select("run").distinct()
    return covered.join(changed, "run", "left_anti")


def merged_profile(spark: SparkSession, paths: Mapping[str, str], store: str) -> DataFrame:
    """Per column: rows, NULLs, about how many distinct values (standard error 0.8%),
    and the text lengths: range, median and 99th percentile (rank error below 1%)."""
    runs = None
    for name, path in paths.items():
        found = _valid_files(spark, _files(spark, name, path), store).where(F.col("table_name") == name).select("run")
        runs = found if runs is None else runs.unionByName(found)
    if runs is None:
        raise ValueError("no tables to profile")
    merged = _stored(spark, f"{store}/sketches", SKETCHES).join(runs.distinct(), "run", "left_semi").groupBy(
        "table_name", "column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"),
        (F.hll_sketch_estimate(F.hll_union_agg("distinct_values")) + F.max("has_empty").cast("int")).alias("approx_distinct"),
        F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"),
        F.kll_merge_agg_bigint("lengths").alias("lengths"))
    filled = F.col("n_nulls") < F.col("n_rows")
    return merged.select(
        "table_name", "column_name", "n_rows", "n_nulls", "approx_distinct", "min_length", "max_length",
        *(F.when(filled, F.kll_sketch_get_quantile_bigint("lengths", F.lit(share))).cast("int").alias(name)
          for name, share in (("p50_length", 0.5), ("p99_length", 0.99))))


def database_profile_update(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored profile of all database tables up to date and return it.

    The store lies in the shared work folder, one for each database folder."""
    store = f"{work_dir(spark)}/column-profiles/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    paths = {name: table_path(root, name) for name in DATABASE_TABLES}
    update_profile(spark, paths, {name: read_table(spark, root, name).schema for name in DATABASE_TABLES}, store)
    return merged_profile(spark, paths, store)
