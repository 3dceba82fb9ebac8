"""Discovery and masking on tables outside the declared ones."""

import uuid

import pytest

from piiveil.jobs import discovery, masking
from piiveil.plans.engine import stage
from piiveil.plans.rules import Join, Rule
from piiveil.sources.database import SchemaMismatchError, catalog_database_tables, folder_tables


@pytest.fixture
def databases(spark):
    """Two databases that both have a table named people, made up for the test."""
    names = [f"{n}_{uuid.uuid4().hex[:8]}" for n in ("sales", "staff")]
    for name, rows in zip(names, ([(1, "ann@example.com"), (2, None)], [(7, "bo@example.com")])):
        spark.sql(f"CREATE DATABASE {name}")
        spark.createDataFrame(rows, "id int, email string").write.saveAsTable(f"{name}.people")
        spark.sql(f"CREATE VIEW {name}.people_view AS SELECT * FROM {name}.people")
    yield names
    for name in names:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_catalog_databases_keep_equal_names_apart_and_leave_out_views(spark, databases):
    sales, staff = databases
    tables = catalog_database_tables(spark, databases)
    assert set(tables) == {f"{sales}.people", f"{staff}.people"}
    sheet = {(r.table_name, r.column_name, r.sample_rank, r.sample_value)
             for r in discovery.review_sheet(spark, tables).collect()}
    assert sheet == {(f"{sales}.people", "id", 1, "1"), (f"{sales}.people", "id", 2, "2"),
                     (f"{sales}.people", "email", 1, None), (f"{sales}.people", "email", 2, "ann@example.com"),
                     (f"{staff}.people", "id", 1, "7"), (f"{staff}.people", "email", 1, "bo@example.com")}


def test_masking_changes_one_of_two_tables_with_equal_names(spark, databases, tmp_path):
    sales, _ = databases
    tables = catalog_database_tables(spark, databases)
    rule = Rule("p", 1, f"{sales}.people", "t", "s", ("t.id",), ("t.email is not null",),
                ("email = 'REDACTED'",), (("id", "id"),))
    written = masking.run_plan_tables(spark, tables, [rule], str(tmp_path / "out"))
    assert {t: sorted(map(tuple, df.collect())) for t, df in written.items()} == {
        f"{sales}.people": [(1, "REDACTED"), (2, None)]}


def test_folder_of_any_tables(spark, tmp_path):
    root = str(tmp_path / "in.parquet" / "data")
    spark.createDataFrame([(1, ["a", "b"])], "n int, tags array<string>").write.parquet(f"{root}/notes.parquet")
    spark.createDataFrame([("x",)], "v string").write.parquet(f"{root}/other.parquet")
    assert set(folder_tables(spark, root)) == {"notes", "other"}
    sheet = {tuple(r) for r in discovery.folder_review_sheet(spark, root).collect()}
    assert sheet == {("notes", "n", 1, "1"), ("notes", "tags", 1, "[a, b]"), ("other", "v", 1, "x")}
    covered = spark.createDataFrame([("notes", []), ("other", [])], "name string, columns array<string>")
    assert discovery.review_sheet(spark, folder_tables(spark, root), covered).collect() == []
    spark.createDataFrame([("x",)], "w string").write.mode("append").parquet(f"{root}/other.parquet")
    with pytest.raises(SchemaMismatchError):
        folder_tables(spark, root)


def test_range_join_stages_the_rows_inside_each_range(spark):
    tables = {"accounts": spark.createDataFrame([(1, 5), (2, 10), (3, 25), (4, None)], "id int, balance int"),
              "tiers": spark.createDataFrame([("low", 0, 10), ("high", 10, 20)], "tier string, floor int, top int")}
    rule = Rule("p", 1, "accounts", "a", "s", ("a.id", "t.tier"), ("true",), ("balance = NULL",), (("id", "id"),),
                (Join("tiers", "t", ("a.balance >= t.floor", "a.balance < t.top")),))
    assert sorted(map(tuple, stage(tables, rule).collect())) == [(1, "low"), (2, "high")]
