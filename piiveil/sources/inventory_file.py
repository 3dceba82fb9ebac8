"""The saved inventory as JSON lines, one entry per line.

Reads use the declared nested schema in FAILFAST mode, so malformed input
fails instead of yielding partial rows. Writes go to a new folder only; a
folder that already exists is refused, so no saved inventory is ever
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from piiveil.sources.schemas import INVENTORY


def read_inventory(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Inventory entries from JSON lines (or one JSON array with ``multiline``)."""
    return (spark.read.schema(INVENTORY).option("mode", "FAILFAST")
            .option("multiLine", multiline).json(path))


def write_inventory(inventory: DataFrame, path: str) -> str:
    """Write one JSON line per entry into the new folder ``path``.

    ``ignoreNullFields`` is off so a NULL column list is saved as ``null`` and
    reads back as NULL, distinct from an empty list.
    """
    (inventory.select("name", "columns").write.mode("errorifexists")
     .option("ignoreNullFields", "false").json(path))
    return path
