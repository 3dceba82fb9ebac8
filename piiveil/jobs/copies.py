"""Copies of whole databases without personal data."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.functions.pii import column, identity
from piiveil.jobs import common
from piiveil.operators.catalog import catalog_columns
from piiveil.operators.inventory import current_labels
from piiveil.operators.redaction import write_redacted
from piiveil.session import new_run_dir
from piiveil.sources.database import catalog_database_tables, table_path
from piiveil.sources.sinks import publish_tables, read_manifest


def value_token(name: str) -> Column:
    """A token that is the same wherever a value occurs, whatever its case and outer
    spaces; NULL for NULL and for nothing but spaces."""
    return F.sha2(identity(column(name).cast("string")), 256)


def tokenised(table: DataFrame, codes: dict[str, set[int]]) -> DataFrame:
    """Personal data as tokens, columns without a label as NULL, the rest unchanged."""
    out = []
    for f in table.schema.fields:
        found = codes.get(f.name)
        value = F.lit(None).cast(f.dataType) if found is None else column(f.name)
        out.append((value_token(f.name) if found and found != {0} else value).alias(f.name))
    return table.select(out)


def masked_copy_from_inventory(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Publish a copy of the database for analysts, with tokens in place of personal data.

    Labels come from the saved inventory, or from reviewers' answers for tables that it
    lacks. Tokens still join across tables. They hide values from readers, but who knows a
    value can compute its token. A column that nobody has labelled is NULL throughout.
    All tables are written before one record makes them visible together. Returns how
    many rows hold each token, per column.
    """
    tables = common.database(spark, root)
    labels = current_labels(catalog_columns(spark, tables), common.inventory(spark, root), common.answers(spark, root))
    codes: dict[str, dict[str, set[int]]] = {name: {} for name in tables}
    # One row per column and code.
    for r in labels.where("pii_code is not null").collect():
        codes.get(r.table_name, {}).setdefault(r.column_name, set()).add(r.pii_code)
    out = f"{new_run_dir(spark, 'analyst-copy', run_id)}/tables"
    published = read_manifest(spark, out)
    if published is None:
        copy = {name: tokenised(table, codes[name]) for name, table in tables.items()}
        published = publish_tables(spark, copy, {name: table_path(root, name) for name in tables}, out, inputs=[root])
    places = {r.table_name: r.new_location for r in published.collect()}
    parts = [spark.createDataFrame([], "table_name string, column_name string, token string, n_rows bigint")]
    for name, table in tables.items():
        held = [c for c in table.columns if codes[name].get(c, {0}) != {0}]
        if held:
            cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), column(c).alias("token")) for c in held]))
            parts.append(spark.read.parquet(places[name]).select(cells.alias("cell")).select("cell.*").where(
                "token is not null").groupBy("column_name", "token").agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "column_name", "token", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def redacted_database_copy(spark: SparkSession, databases: Iterable[str], out: str) -> DataFrame:
    """Copy catalog databases that nobody has described, without the e-mail addresses and
    telephone numbers in their texts.

    Tables and columns are found in the catalog; views are left out. Each table is
    written to ``<out>/<database>/<table>``, which must not exist yet. Returns for every path to a text
    how many values it held and in how many an address or a number was replaced."""
    rows = []
    for name, table in catalog_database_tables(spark, databases).items():
        schema, short = name.split(".", 1)
        rows += [(schema, short, *found) for found in write_redacted(table, f"{out}/{schema}/{short}")]
    return spark.createDataFrame(rows, "table_schema string, table_name string, column_name string, "
                                       "n_values bigint, n_email bigint, n_phone bigint")


def redacted_records(spark: SparkSession, table: DataFrame, out: str, keep: Collection[str] = ()) -> DataFrame:
    """Redact a table with nested records and return it as written to ``<out>/table``.

    ``<out>/inventory`` lists the paths that held e-mail addresses or telephone numbers."""
    found = [p for p in write_redacted(table, f"{out}/table", keep) if p.n_email or p.n_phone]
    spark.createDataFrame(found, "path string, n_values bigint, n_email bigint, n_phone bigint").coalesce(1).write.parquet(
        f"{out}/inventory")
    return spark.read.schema(table.schema).parquet(f"{out}/table")
