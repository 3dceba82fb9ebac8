"""Sinks: typed tables with all-or-nothing appends, quarantine tables, and
publishing masked tables to new locations.

Nothing here writes over a location it did not create in the same call; every
output goes to a folder that did not exist before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.sources import switching
from piiveil.sources.markers import first_record, put_record, records


def _ddl(schema: T.StructType, char_limits: Mapping[str, int] | None = None) -> str:
    cols = []
    for f in schema.fields:
        typ = f.dataType.simpleString()
        if char_limits and f.name in char_limits:
            typ = f"varchar({char_limits[f.name]})"
        cols.append(f"`{f.name}` {typ}")
    return ", ".join(cols)


def create_typed_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                       char_limits: Mapping[str, int] | None = None) -> str:
    """Create an empty Parquet table ``name`` at the new folder ``location``.

    ``char_limits`` declares ``VARCHAR(n)`` columns; Spark checks their length
    on every insert.
    """
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema, char_limits)}) USING parquet "
              f"LOCATION '{location}'")
    return name


def append_batch(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Append ``batch`` to ``table`` all or nothing.

    ``insertInto`` casts by position with store assignment rules (ANSI): a value
    that does not fit its column (too long for a ``VARCHAR(n)``, out of range)
    fails the job, and Spark's commit protocol then leaves no file of the
    batch behind. Rows already in the table are never rewritten.
    """
    cols = spark.table(table).columns
    batch.select(*cols).write.insertInto(table, overwrite=False)


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a folder that must not exist yet."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def _overlaps(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def publish_tables(spark: SparkSession, changed: Mapping[str, DataFrame],
                   old_locations: Mapping[str, str], out_root: str,
                   inputs: Iterable[str] = (), catalog_database: str | None = None
                   ) -> DataFrame:
    """Make every changed table visible whole, all switched only after all
    are written.

    1. With ``catalog_database``, tables that exist there are checked first. One that
       can't be switched raises before anything is written.
    2. Each table is written once to ``<out_root>/<table>/v-<id>``, a folder no
       one has used, that overlaps no input location. Partitioned tables keep their
       partitions.
    3. Only when every write has committed, one record below ``_published`` in
       ``out_root`` states the whole switch. Then each ``<db>.<table>``
       is pointed at its new folder with all its partitions (created as an external
       table when missing). :func:`finish_switch` repeats this after a stop.

    A failure before step 3 leaves every old table readable and unchanged.
    Returns ``(table_name, new_location, old_location)``; the old locations
    hold the superseded, unmasked data for their owner to remove, or for
    :func:`roll_back` to make current again.
    """
    inputs = list(inputs) + list(old_locations.values())
    plan = []
    for name, df in changed.items():
        new = f"{out_root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
        for i in inputs:
            if _overlaps(new, i):
                raise ValueError(f"new location {new} overlaps input {i}")
        columns, old, parts = [], old_locations.get(name), []
        full = f"{catalog_database}.{name}"
        if catalog_database and spark.catalog.tableExists(full):
            columns, old = switching.partition_columns(spark, full), switching.location(spark, full)
            missing = set(columns) - set(df.columns)
            if missing:
                raise switching.NotSwitchableError(f"{full} is partitioned by {sorted(missing)}, which the new rows lack")
            names = switching.partitions(spark, full) if columns else []
            switching.require_switchable(spark, full, names)
            parts = [(p, switching.location(spark, full, p)) for p in names]
        plan.append((name, df, new, old, columns, parts))
    for _, df, new, _, columns, _ in plan:
        if columns:
            switching.write_partitions(df, columns, new)
        else:
            write_new(df, new)
    rows = [(name, new, old, parts) for name, _, new, old, _, parts in plan]
    # One record holds the whole switch, so it is known whole or not at all.
    put_record(spark, f"{out_root.rstrip('/')}/_published", (rows,), _MANIFEST)
    finish_switch(spark, out_root, catalog_database)
    return read_manifest(spark, out_root)


MANIFEST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True)
                               for c in ("table_name", "new_location", "old_location")])


_MANIFEST = ("tables array<struct<table_name:string,new_location:string,old_location:string,"
             "old_partitions:array<struct<name:string,location:string>>>>")


def _published(spark: SparkSession, out_root: str):
    found = first_record(spark, f"{out_root.rstrip('/')}/_published", _MANIFEST)
    return None if found is None else found.tables


def read_manifest(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The switch recorded by :func:`publish_tables`, or None before it."""
    found = _published(spark, out_root)
    return None if found is None else spark.createDataFrame([tuple(r)[:3] for r in found], MANIFEST_SCHEMA)


def _point_or_create(spark: SparkSession, table: str, folder: str, out_root: str, parts: Iterable = ()) -> None:
    if spark.catalog.tableExists(table):
        spare = f"{out_root.rstrip('/')}/no-rows/{table}"
        switching.move_whole_table(spark, table, folder, spare, {p.name: p.location for p in parts or ()})
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def finish_switch(spark: SparkSession, out_root: str, catalog_database: str | None) -> None:
    """Point every published table at its new folder; again does no harm."""
    if not catalog_database:
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog_database}")
    for r in _published(spark, out_root):
        _point_or_create(spark, f"{catalog_database}.{r.table_name}", r.new_location, out_root)


_RESTORED = "table_name string, restored_location string, withdrawn_location string, n_rows bigint"


def roll_back(spark: SparkSession, out_root: str, catalog_database: str) -> DataFrame:
    """Undo a publication: point each table at its superseded location again.

    Locations come from the record of the publication. All superseded locations
    are read before the first table is switched, and one that can't be read raises. Tables are
    switched one by one, each with a record of its own, so a restart after a stop goes
    on with the rest and returns the same report: ``table_name``,
    ``restored_location``, ``withdrawn_location`` (the masked version, which stays) and
    ``n_rows`` after the switch. Tables that had no earlier version stay as they are.
    """
    found = _published(spark, out_root)
    if found is None:
        raise ValueError(f"nothing was published below {out_root}")
    journal = f"{out_root.rstrip('/')}/_rolled_back"
    done = {r.table_name for r in records(spark, journal, _RESTORED).select("table_name").distinct().collect()}
    waiting = [r for r in found if r.old_location and r.table_name not in done]
    for r in waiting:
        for folder in [p.location for p in r.old_partitions or []] or [r.old_location]:
            spark.read.parquet(folder).limit(1).count()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog_database}")
    for r in waiting:
        full = f"{catalog_database}.{r.table_name}"
        _point_or_create(spark, full, r.old_location, out_root, r.old_partitions)
        put_record(spark, journal, (r.table_name, r.old_location, r.new_location, spark.table(full).count()), _RESTORED)
    return records(spark, journal, _RESTORED).distinct()
