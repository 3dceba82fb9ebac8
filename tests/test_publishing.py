"""Publishing over catalog tables: partitions, stops between switches, and undoing it.
All rows are made up for the test."""

import os
import uuid

import pytest

from piiveil.jobs import masking
from piiveil.jobs.partitions import mask_partitioned_table
from piiveil.plans.rules import Rule
from piiveil.sources import sinks, switching
from piiveil.sources.database import read_table

ROWS = [(1, "ann@example.com", "a b", 1), (2, "bo@example.com", "a b", 2), (3, "cy@example.com", "é/'=%", 1),
        (3, "cy@example.com", None, 1), (4, None, "quiet", None), (5, "di@example.com", "quiet", 1)]


@pytest.fixture
def table(spark, tmp_path):
    database = "shop_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    spark.createDataFrame(ROWS, "id int, mail string, month string, day int").repartition(3).write.partitionBy(
        "month", "day").saveAsTable(f"{database}.logins")
    yield f"{database}.logins"


def _rows(spark, table):
    return sorted(map(tuple, spark.table(table).select("id", "mail", "month", "day").collect()), key=str)


def _masked(*ids):
    return sorted(((i, None if i in ids else m, *rest) for i, m, *rest in ROWS), key=str)


RULES = [Rule("p", 1, "logins", "t", "s", ("t.id",), ("t.id in (1, 3)",), ("mail = NULL",), (("id", "id"),))]


def test_only_partitions_with_reached_rows_move(spark, table, tmp_path):
    before = {p: switching.location(spark, table, p) for p in switching.partitions(spark, table)}
    report = mask_partitioned_table(spark, table, RULES, f"{tmp_path}/run").collect()
    assert _rows(spark, table) == _masked(1, 3)
    assert sorted(switching.partition_values(r.partition) for r in report if r.partition.count("HIVE") == 0) == [
        ("a b", "1"), ("é/'=%", "1")]
    assert {r.partition: r.old_location for r in report} == {r.partition: before[r.partition] for r in report}
    for part, folder in before.items():
        moved = part in {r.partition for r in report}
        assert (switching.location(spark, table, part) != folder) == moved
    assert [r.n_reached for r in report] == [1, 1, 1]
    again = mask_partitioned_table(spark, table, RULES, f"{tmp_path}/run").collect()
    assert sorted(again) == sorted(report)


def test_a_stop_between_two_partitions_is_made_good(spark, table, tmp_path, monkeypatch):
    real, moved = switching.point, []

    def stop(session, name, folder, part=None):
        if "/run/" in folder:
            moved.append(part)
            if len(moved) == 2:
                raise KeyboardInterrupt
        real(session, name, folder, part)
    monkeypatch.setattr(switching, "point", stop)
    with pytest.raises(KeyboardInterrupt):
        mask_partitioned_table(spark, table, RULES, f"{tmp_path}/run")
    monkeypatch.undo()
    assert _rows(spark, table) != _masked(1, 3)
    assert mask_partitioned_table(spark, table, RULES, f"{tmp_path}/run").count() == 3
    assert _rows(spark, table) == _masked(1, 3)


def test_layouts_that_cannot_be_switched_raise_before_any_write(spark, table, tmp_path):
    moving = [Rule("p", 1, "logins", "t", "s", ("t.id",), ("t.id = 1",), ("month = 'x'",), (("id", "id"),))]
    with pytest.raises(switching.NotSwitchableError):
        mask_partitioned_table(spark, table, moving, f"{tmp_path}/run")
    database = table.split(".")[0]
    new = {"logins": spark.table(table).drop("month")}
    with pytest.raises(switching.NotSwitchableError):
        sinks.publish_tables(spark, new, {}, f"{tmp_path}/run", catalog_database=database)
    spark.sql(f"CREATE TABLE {database}.lines (mail string) USING csv LOCATION '{tmp_path}/lines'")
    with pytest.raises(switching.NotSwitchableError):
        sinks.publish_tables(spark, {"lines": spark.table(table)}, {}, f"{tmp_path}/run", catalog_database=database)
    assert not os.path.exists(f"{tmp_path}/run")


def test_a_partitioned_table_is_published_whole_and_rolled_back(spark, table, tmp_path):
    before = _rows(spark, table)
    database = table.split(".")[0]
    new = spark.table(table).selectExpr("id", "'REDACTED' as mail", "month", "if(id = 5, 7, day) as day").where("id != 2")
    sinks.publish_tables(spark, {"logins": new}, {}, f"{tmp_path}/run", catalog_database=database)
    assert {r.mail for r in spark.table(table).collect()} == {"REDACTED"}
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 3, 3, 4, 5]
    report = sinks.roll_back(spark, f"{tmp_path}/run", database).collect()
    assert _rows(spark, table) == before and [r.n_rows for r in report] == [6]
    assert {r.mail for r in spark.read.parquet(report[0].withdrawn_location).collect()} == {"REDACTED"}


def test_rollback_restores_every_changed_table_after_a_stop(spark, sf001, monkeypatch):
    run, count = uuid.uuid4().hex, {"n": 0}
    real = sinks.put_record

    def stop(session, folder, values, schema):
        count["n"] += folder.endswith("_rolled_back")
        if count["n"] == 2:
            raise KeyboardInterrupt
        real(session, folder, values, schema)
    monkeypatch.setattr(sinks, "put_record", stop)
    with pytest.raises(KeyboardInterrupt):
        masking.masking_plan_rollback(spark, sf001, run)
    monkeypatch.undo()
    report = {r.table_name: r for r in masking.masking_plan_rollback(spark, sf001, run).collect()}
    published = {r.table_name: r for r in masking.masked_tables_publish(spark, sf001, run).collect()}
    assert report.keys() == published.keys() and len(report) > 2
    for name, r in report.items():
        original, now = read_table(spark, sf001, name), spark.table(f"masked_{run}.{name}")
        assert (r.restored_location, r.withdrawn_location) == (published[name].old_location, published[name].new_location)
        assert now.schema == original.schema and r.n_rows == original.count()
        assert now.exceptAll(original).isEmpty() and original.exceptAll(now).isEmpty()


def test_no_table_is_rolled_back_to_a_location_that_cannot_be_read(spark, tmp_path):
    database = "gone_" + uuid.uuid4().hex[:8]
    for name in ("a", "b"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}")
    olds = {"a": f"{tmp_path}/a", "b": f"{tmp_path}/lost"}
    sinks.publish_tables(spark, {n: spark.range(9) for n in olds}, olds, f"{tmp_path}/run", catalog_database=database)
    with pytest.raises(Exception, match="lost"):
        sinks.roll_back(spark, f"{tmp_path}/run", database)
    assert spark.table(f"{database}.a").count() == 9
