"""Turn raw documents into packed training sequences.

Each stage takes all rows that the one before it kept. Between stages the rows are
written as Parquet below the shared checkpoint folder and read again, so a lost
executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from piiveil.llm.groups import stored
from piiveil.llm.line_dedup import drop_repeated_lines
from piiveil.llm.mixing import repeat_to_targets
from piiveil.llm.packing import pack_documents
from piiveil.llm.shingle_dedup import keep_one_of_each_group
from piiveil.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", repeat_to_targets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
