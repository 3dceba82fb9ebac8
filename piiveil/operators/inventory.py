"""The column inventory: one entry per finished table listing a label per
column, ``name string, columns array<struct<name string, pii array<int>>>``.

Operators flatten and nest it, merge newly answered tables into a saved one
(earlier entries win), report drift against the current catalog and list the
columns currently known to hold personal data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piiveil.operators.labeling import deciding_answers


def flatten_inventory(inventory: DataFrame) -> DataFrame:
    """One row per element of each entry's column list: table_name,
    column_name, 1-based ordinal and pii exactly as stored. Empty or NULL lists
    give no rows; repeated entries all contribute."""
    return (inventory.select(F.col("name").alias("table_name"),
                             F.posexplode("columns").alias("pos", "label"))
            .select("table_name", F.col("label.name").alias("column_name"),
                    (F.col("pos") + 1).cast("int").alias("ordinal"),
                    F.col("label.pii").alias("pii")))


def code_to_pii(code: str = "pii_code"):
    """Code 0 becomes [], 1 becomes [1], 2 becomes [2]."""
    c = F.col(code)
    return F.when(c == 0, F.array().cast("array<int>")).otherwise(F.array(c))


def nest_labels(labels: DataFrame) -> DataFrame:
    """Inventory entries for every table whose columns all carry a code.

    ``labels`` has table_name, column_name, ordinal and pii_code (NULL when
    unanswered). The per-table list is bounded by the table's width.
    """
    per_table = (labels.groupBy("table_name")
                 .agg(F.count("*").alias("n"), F.count("pii_code").alias("n_coded"),
                      F.sort_array(F.collect_list(F.struct(
                          "ordinal", F.struct(F.col("column_name").alias("name"),
                                              code_to_pii().alias("pii")).alias("label"))))
                      .alias("cols")))
    return (per_table.where(F.col("n") == F.col("n_coded"))
            .select(F.col("table_name").alias("name"),
                    F.transform("cols", lambda x: x["label"]).alias("columns")))


def merge_inventory(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Every saved entry unchanged, plus new entries whose name equals no saved
    name exactly."""
    saved = previous.select("name").where(F.col("name").isNotNull()).distinct()
    return previous.unionByName(new.join(saved, "name", "left_anti"))


def inventory_drift(columns: DataFrame, inventory: DataFrame) -> DataFrame:
    """Findings of new_table, dropped_table, new_column and dropped_column.

    ``columns`` is the catalog (table_name, column_name). Names compare
    exactly; repeated entries or names give one row.
    """
    db_tables = columns.select("table_name").distinct()
    entry_names = (inventory.select(F.col("name").alias("table_name"))
                   .where(F.col("table_name").isNotNull()).distinct())
    listed = (flatten_inventory(inventory).select("table_name", "column_name")
              .where(F.col("column_name").isNotNull()).distinct())
    null_col = F.lit(None).cast("string").alias("column_name")

    new_table = (db_tables.join(entry_names, "table_name", "left_anti")
                 .select("table_name", null_col, F.lit("new_table").alias("drift")))
    dropped_table = (entry_names.join(db_tables, "table_name", "left_anti")
                     .select("table_name", null_col, F.lit("dropped_table").alias("drift")))
    inventoried_cols = columns.select("table_name", "column_name").join(
        entry_names, "table_name", "left_semi")
    new_column = (inventoried_cols.join(listed, ["table_name", "column_name"], "left_anti")
                  .select("table_name", "column_name", F.lit("new_column").alias("drift")))
    dropped_column = (listed.join(db_tables, "table_name", "left_semi")
                      .join(columns.select("table_name", "column_name"),
                            ["table_name", "column_name"], "left_anti")
                      .select("table_name", "column_name",
                              F.lit("dropped_column").alias("drift")))
    return new_table.unionByName(dropped_table).unionByName(new_column).unionByName(
        dropped_column)


def current_labels(columns: DataFrame, inventory: DataFrame, answers: DataFrame) -> DataFrame:
    """Every label in force: table_name, column_name, pii_code (one row per
    distinct code, zero included).

    Tables with an inventory entry take the entry's codes (vanished tables
    included); other database tables take each column's deciding answer.
    """
    codes = F.when(F.size("pii") == 0, F.array(F.lit(0))).otherwise(F.col("pii"))
    from_inventory = (flatten_inventory(inventory)
                      .select("table_name", "column_name", F.explode(codes).alias("pii_code"))
                      .where(F.col("table_name").isNotNull()))
    entry_names = (inventory.select(F.col("name").alias("table_name"))
                   .where(F.col("table_name").isNotNull()).distinct())
    from_answers = (columns.select("table_name", "column_name")
                    .join(entry_names, "table_name", "left_anti")
                    .join(deciding_answers(answers), ["table_name", "column_name"])
                    .select("table_name", "column_name", "pii_code"))
    return from_inventory.unionByName(from_answers).distinct()


def pii_columns(columns: DataFrame, inventory: DataFrame, answers: DataFrame) -> DataFrame:
    """Columns currently labelled e-mail (1) or telephone (2)."""
    return current_labels(columns, inventory, answers).where(F.col("pii_code") != 0)
