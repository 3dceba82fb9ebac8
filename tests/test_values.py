"""Odd values and files, in small made-up tables."""

import pytest
from pyspark.sql import functions as F

from piiveil.jobs import masking
from piiveil.operators.profiling import distinct_estimate, email_share_sample, smallest_samples, task_samples
from piiveil.sources.database import SchemaMismatchError, check_files


def test_empty_strings_count_as_a_distinct_value(spark):
    df = spark.createDataFrame([("", 1), ("a", 1), ("b", 1), (None, 1)], "v string, n int")
    found = {r.column_name: r.approx_distinct for r in distinct_estimate({"t": df}).collect()}
    assert found == {"v": 3, "n": 1}


def test_sparse_columns_are_sampled_well(spark):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 200 == 0, F.when(F.col("id") % 400 == 0, "a@b.com").otherwise("x")).alias("sparse"),
        F.when(F.col("id") % 4 == 0, "a@b.com").otherwise("x").alias("full"))
    found = {r.column_name: r for r in email_share_sample(spark, {"t": df}).collect()}
    assert found["sparse"].sampled == 1000 and found["sparse"].est_share == 0.5
    assert found["full"].sampled >= 12000 and abs(found["full"].est_share - 0.25) < 0.02


def test_samples_of_tasks_hold_the_smallest_values(spark):
    df = spark.range(5000).select((F.col("id") % 997).alias("a"), F.when(F.col("id") > 9, F.lit("é")).alias("b"))
    parts = task_samples({"t": df.repartition(7)})
    assert parts.count() <= 7 * 2 * 5
    found = {(r.column_name, r.sample_rank): r.sample_value for r in smallest_samples(parts).collect()}
    assert [found["a", k] for k in range(1, 6)] == ["0", "1", "10", "100", "101"]
    assert (found["b", 1], found["b", 2]) == (None, "é")


@pytest.mark.parametrize("odd", ["a string, c int", "a string", "a string, b int, c int", "a string, b long"])
@pytest.mark.parametrize("first", [True, False])
def test_one_file_with_other_columns_fails_the_read(spark, tmp_path, odd, first):
    path, good = str(tmp_path / "t.parquet"), "a string, b int"
    for schema in (odd, good, good) if first else (good, good, odd):
        spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        check_files(spark, path, spark.createDataFrame([], good).schema)


def test_a_plan_over_three_tables_returns_them_all(spark, sf001):
    found = masking.masking_plan_offboarding(spark, sf001)
    gone = {r.property_id for r in spark.read.parquet(f"{sf001}/properties.parquet").where("is_active = false").collect()}
    for table, key, person in (("properties", "property_id", "owner_name"), ("payout_accounts", "account_id", "holder_name"),
                               ("property_contacts", "contact_id", "full_name")):
        old = {r[key]: r for r in spark.read.parquet(f"{sf001}/{table}.parquet").collect()}
        new = {r.row_id: r for r in found.where(F.col("table_name") == table).collect()}
        assert new.keys() == old.keys()
        assert all(new[k].person == ("REDACTED" if r.property_id in gone else r[person]) for k, r in old.items())
        assert all(new[k].email is None and new[k].notes is None for k, r in old.items() if r.property_id in gone)
