"""Stored column profiles against counts over all rows."""

from __future__ import annotations

from piiveil.jobs.stored_profile import database_profile_update, merged_profile, update_profile
from pyspark.sql import functions as F


def made_up_rows(spark, first: int, last: int):
    return spark.range(first, last, 1, 1).select(
        "id", F.when(F.col("id") % 4 != 0, F.repeat(F.lit("x"), (F.col("id") % 100).cast("int"))).alias("odd `name`"),
        F.lit(None).cast("date").alias("never"))


def profile(spark, paths, store):
    return {r.column_name: r for r in merged_profile(spark, paths, store).collect()}


def test_only_new_files_are_read_and_the_profile_covers_all(spark, tmp_path):
    table, store = str(tmp_path / "t.parquet"), str(tmp_path / "store")
    made_up_rows(spark, 0, 3000).write.parquet(table)
    paths, schemas = {"t": table}, {"t": spark.read.parquet(table).schema}
    assert update_profile(spark, paths, schemas, store) == {"t": 1}
    made_up_rows(spark, 2000, 5000).write.mode("append").parquet(table)
    assert update_profile(spark, paths, schemas, store) == {"t": 1}
    assert update_profile(spark, paths, schemas, store) == {"t": 0}

    found = profile(spark, paths, store)
    assert {r.n_rows for r in found.values()} == {6000}
    assert abs(found["id"].approx_distinct - 5000) <= 150
    text = found["odd `name`"]
    assert (text.n_nulls, text.min_length, text.max_length, text.approx_distinct) == (1500, 1, 99, 75)
    assert abs(text.p50_length - 50) <= 2 and text.p99_length >= 97
    assert (found["never"].n_nulls, found["never"].approx_distinct, found["never"].p50_length) == (6000, 0, None)

    made_up_rows(spark, 0, 10).write.mode("overwrite").parquet(table)
    assert update_profile(spark, paths, schemas, store) == {"t": 1}
    assert {r.n_rows for r in profile(spark, paths, store).values()} == {10}


def test_database_profile_counts_every_row(spark, sf001):
    found = database_profile_update(spark, sf001).collect()
    rows = {r.n_rows for r in found if r.table_name == "login_events"}
    assert rows == {spark.read.parquet(f"{sf001}/login_events.parquet").count()}
    assert sorted(found) == sorted(database_profile_update(spark, sf001).collect())
