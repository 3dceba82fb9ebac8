"""Whitening of embeddings: projection on their leading components, each scaled to
variance 1.

Three passes read the vectors: exact sums per dimension, the covariance of the
centred vectors, and the projection. Every task adds up its own vectors, and only
sums leave it. The covariance matrix, whose size depends on the length of the vectors
alone, is decomposed in one place; its few components go to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.llm.eigen import leading_eigenvectors
from piiveil.llm.groups import stored, whole_groups

COMPONENTS = 8
STEPS_PER_UNIT = 1024
OFFSET = 100_000
LARGEST_ENTRY = float(1 << 40)
BLOCK_ROWS = 4096


class Fit(NamedTuple):
    """What the vectors of one length have in common."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float


def _grid_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of vectors of one length as whole numbers: length, positions, entries."""
    sizes = batch["vector"].value_lengths().to_numpy()
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        for block in np.split(at, range(BLOCK_ROWS, len(at), BLOCK_ROWS)):
            flat = batch["vector"].take(pa.array(block)).flatten().to_numpy(zero_copy_only=False)
            grid = np.floor(flat.astype(np.float64) * STEPS_PER_UNIT).astype(np.int64) + OFFSET
            yield size, block, grid.reshape(-1, size)


def _centred(grid: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    # rows * x - sums is a whole number, so nothing is lost before the division.
    return (rows * grid - sums) / rows


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, sums = {}, {}
    for batch in batches:
        for size, _, grid in _grid_rows(batch):
            rows[size] = rows.get(size, 0) + len(grid)
            sums[size] = sums.get(size, 0) + grid.sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(rows), pa.int32()), pa.array(list(rows.values()), pa.int64()),
         pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], names=["size", "rows", "sums"])


def _products(counted: dict[int, tuple[int, np.ndarray]]):
    """Sums of products of centred entries, one row per line of the matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for size, _, grid in _grid_rows(batch):
                centred = _centred(grid, *counted[size])
                found[size] = found.get(size, 0) + centred.T @ centred
        for size, matrix in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([(size << 32) + line for line in range(size)], pa.int64()),
                 pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * size, pa.array(matrix.reshape(-1)))],
                names=["line", "products"])
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "line"):
        total = group["products"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([group["line"][0].as_py()], pa.int64()), pa.array([total.tolist()], pa.list_(pa.float64()))],
            names=["line", "products"])


def _fits(vectors: DataFrame, components: int) -> dict[int, Fit]:
    """The fit of every vector length. Only sums per dimension and one matrix per
    length come back from the tasks."""
    parts = vectors.mapInArrow(_sums, "size int, rows long, sums array<long>")
    # A total beyond the range of long fails the job instead of turning negative.
    each = parts.select("size", "rows", F.posexplode("sums").alias("place", "part")).groupBy("size", "place").agg(
        F.sum("rows").alias("rows"), F.sum("part").alias("total")).orderBy("size", "place").collect()
    counted: dict[int, tuple[int, np.ndarray]] = {}
    for size in {r["size"] for r in each}:
        mine = [r for r in each if r["size"] == size]
        counted[size] = mine[0].rows, np.array([r.total for r in mine], np.int64)
    lines = vectors.mapInArrow(_products(counted), "line long, products array<double>").repartition(
        "line").sortWithinPartitions("line").mapInArrow(_added, "line long, products array<double>").collect()
    lines.sort(key=lambda r: r.line)
    fits = {}
    for size, (rows, sums) in counted.items():
        matrix = np.array([r.products for r in lines if r.line >> 32 == size]) / rows
        matrix = (matrix + matrix.T) / 2
        fits[size] = Fit(rows, sums, *leading_eigenvectors(matrix, components), float(np.trace(matrix)))
    return fits


def _deviations(grid: np.ndarray, fit: Fit) -> pa.Array:
    """Exact sums of (rows * x - sums) squared; NULL where a long can't hold them."""
    apart = fit.rows * grid - fit.sums
    rough = (apart.astype(np.float64) ** 2).sum(axis=1)
    return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=rough > 9.2e18)


def _projected(fits: dict[int, Fit]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, grid in _grid_rows(batch):
                fit = fits[size]
                white = _centred(grid, fit.rows, fit.sums) @ (fit.vectors / np.sqrt(fit.values)[:, None]).T
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(at)), pa.array(np.full(len(at), size), pa.int32()),
                     _deviations(grid, fit),
                     pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(fit.values),
                                              pa.array(white.reshape(-1)))],
                    names=["vec_id", "size", "deviation", "white"])
    return run


def whiten_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading components of all of them.

    Entries are taken on a grid of whole numbers ``x``, 1024 steps to a unit. The
    result has one row per vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors in the fit), ``deviation`` (exact sum of
    ``(n * x - sum of x) ** 2`` over the dimensions; NULL beyond the range of long),
    ``whitened`` (the projection with variance 1), ``explained`` (the component's share
    of the whole variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity at most, measured over all rows).

    Vectors that are NULL or empty, or hold an entry that is NULL, not finite or beyond
    2^40, are left out. Vectors of different lengths are fitted each among their own
    length. Components without variance are left out, so equal vectors or a single one
    give no rows. Repeated rows count as often as they occur, ids may repeat or be NULL,
    an empty table gives an empty result, and further columns are ignored.
    """
    v = F.col(vector_column)
    inside = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST_ENTRY))
    rows = vectors.where(F.coalesce(inside & (F.size(v) > 0), F.lit(False))).select(
        F.col(id_column).cast("long").alias("vec_id"), v.alias("vector"))
    fits = _fits(rows.select("vector"), components)
    white = stored(rows.mapInArrow(_projected(fits), "vec_id long, size int, deviation long, white array<double>"))

    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    apart = [F.abs(F.covar_pop(F.get("white", F.lit(i)), F.get("white", F.lit(j))) - float(i == j)) for i, j in pairs]
    errors = {r["size"]: r.error for r in white.groupBy("size").agg(
        F.array_max(F.array(*apart)).alias("error")).collect()}
    shares = [(size, fit.rows, (fit.values / fit.variance).tolist() if fit.variance else [], errors.get(size))
              for size, fit in fits.items()]
    shared = vectors.sparkSession.createDataFrame(
        shares, "size int, n long, shares array<double>, identity_error double")
    return white.join(F.broadcast(shared), "size").select(
        "vec_id", "n", "deviation", "identity_error", "shares", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("shares", "place").alias("explained"), "identity_error")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading components of all rows of ``embeddings``, whitened."""
    return whiten_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
