"""Training rows for the text classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
LABEL_PARTS = 512
T = TypeVar("T")


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0


def fit_on_sample(texts: DataFrame, labels: DataFrame, per_label: int, fit: Callable[[pa.Table], T]) -> T:
    """Fit a model on at most ``per_label`` rows of each label, in one task.

    ``texts`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``. The
    rows are chosen and ordered by a hash of the id, so reruns agree; a label is cut
    into parts first, so that no task sorts a whole label. ``fit`` gets
    them as ``text`` and ``label``; only the model comes back to the driver.
    """
    def smallest(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)

    parts = labels.where("label is not null").withColumn("part", F.pmod(F.hash("doc_id"), F.lit(LABEL_PARTS)))
    chosen = smallest(smallest(parts, "label", "part"), "label").drop("part")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "label", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        table = pa.Table.from_batches(found) if found else _NOTHING
        ordered = table.sort_by([("place", "ascending"), ("label", "ascending")])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(ordered))], pa.binary())], names=["model"])

    model = rows.repartition(1).mapInArrow(run, "model binary").first()
    return fit(_NOTHING) if model is None else pickle.loads(model.model)


_NOTHING = pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string()), "place": pa.array([], pa.int32())})
