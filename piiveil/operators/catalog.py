"""The catalog of the inspected database: its tables and their columns.

Only names and types reach the driver; they come from the tables' schemas, so
listing the catalog reads no data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_COLUMNS = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("data_type", T.StringType(), False),
])


def catalog_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per base table: ``table_name``."""
    schema = T.StructType([T.StructField("table_name", T.StringType(), False)])
    return spark.createDataFrame([(n,) for n in tables], schema)


def column_rows(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, int, str]]:
    return [(t, f.name, i + 1, f.dataType.simpleString())
            for t, df in tables.items() for i, f in enumerate(df.schema.fields)]


def catalog_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: table_name, column_name, 1-based ordinal and the
    lower-case SQL type name."""
    return spark.createDataFrame(column_rows(tables), CATALOG_COLUMNS)


def pending_tables(catalog: DataFrame, inventory: DataFrame | None) -> DataFrame:
    """Catalog rows whose table has no inventory entry of exactly its name.

    An entry with an empty or NULL column list still marks its table finished;
    without an inventory (``None``) every table is pending.
    """
    if inventory is None:
        return catalog
    done = inventory.select(F.col("name").alias("table_name")).where(
        F.col("table_name").isNotNull())
    return catalog.join(done, "table_name", "left_anti")
