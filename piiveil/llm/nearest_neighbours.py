"""Nearest neighbours of a query set by a block matrix join.

Vectors are packed into blocks with an 8-bit form of each component. The product
of two blocks bounds every cosine from both sides, because the rounding error of
each vector is known. Only pairs whose upper bound reaches the results so far are
computed again from the original vectors, and a heap per query keeps the best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from piiveil.llm.groups import stored
from piiveil.llm.vectors import unit_rows, usable

NEAREST = 5
QUERY_EVERY = 50
BLOCK_ROWS = 2048
PAIR_ROWS = 1 << 16
PACKED = "size int, ids binary, units binary, codes binary, scales binary, errors binary"


def _pack(ids: np.ndarray, rows: np.ndarray) -> dict:
    scales = np.abs(rows).max(axis=1) / 127
    codes = np.rint(rows / scales[:, None]).astype(np.int8)
    errors = np.sqrt(((rows - codes * scales[:, None]) ** 2).sum(axis=1))
    return {"size": rows.shape[1], "ids": ids.tobytes(), "units": rows.tobytes(),
            "codes": codes.tobytes(), "scales": scales.tobytes(), "errors": errors.tobytes()}


def _blocks(keep: int | None):
    """Pack rows into blocks. With ``keep``, of equal vectors in a block only the
    ``keep`` smallest different ids stay: they win every tie against the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                order = np.argsort(part["vec_id"].to_numpy(), kind="stable")
                ids, rows = part["vec_id"].to_numpy()[order], unit_rows(part["vector"], int(size))[order]
                if keep is not None:
                    _, same = np.unique(rows.view(f"V{rows.itemsize * size}").ravel(), return_inverse=True)
                    by_same = np.argsort(same, kind="stable")
                    again = (np.diff(same[by_same]) == 0) & (np.diff(ids[by_same]) == 0)
                    by_same = by_same[np.concatenate(([True], ~again))]
                    first = np.searchsorted(same[by_same], same[by_same])
                    chosen = np.sort(by_same[np.arange(len(by_same)) - first < keep])
                    ids, rows = ids[chosen], rows[chosen]
                packed = [_pack(ids[a:a + BLOCK_ROWS], rows[a:a + BLOCK_ROWS])
                          for a in range(0, len(ids), BLOCK_ROWS)]
                yield pa.RecordBatch.from_pylist(packed, schema=_PACKED_ARROW)
    return run


_PACKED_ARROW = pa.schema([("size", pa.int32()), *((name, pa.binary()) for name in (
    "ids", "units", "codes", "scales", "errors"))])


class _Block:
    def __init__(self, row: dict, prefix: str, size: int):
        self.ids = np.frombuffer(row[prefix + "ids"], np.int64)
        self.units = np.frombuffer(row[prefix + "units"], np.float64).reshape(-1, size)
        self.codes = np.frombuffer(row[prefix + "codes"], np.int8).reshape(-1, size).astype(np.float32)
        self.scales = np.frombuffer(row[prefix + "scales"], np.float64)
        self.errors = np.frombuffer(row[prefix + "errors"], np.float64)


def _offer(heap: list, k: int, entry: tuple[float, int]) -> None:
    """Keep the ``k`` best entries, each id once with its largest score."""
    if len(heap) == k and entry <= heap[0]:
        return
    for at, (score, other) in enumerate(heap):
        if other == entry[1]:
            if entry[0] > score:
                heap[at] = entry
                heapq.heapify(heap)
            return
    if len(heap) < k:
        heapq.heappush(heap, entry)
    else:
        heapq.heapreplace(heap, entry)


def _tile(queries: _Block, others: _Block, best: dict[int, list], k: int) -> None:
    """Push every pair of the tile that can still be among a query's k nearest."""
    near = (queries.codes @ others.codes.T) * queries.scales[:, None] * others.scales[None, :]
    slack = queries.errors[:, None] + (1 + queries.errors[:, None]) * others.errors[None, :] + 1e-9
    low = np.where(queries.ids[:, None] == others.ids[None, :], -np.inf, near - slack)
    floor = np.full(len(queries.ids), -np.inf)
    different = low[:, np.concatenate(([True], np.diff(others.ids) != 0))]
    if different.shape[1] > k:
        floor = np.partition(different, -k, axis=1)[:, -k]
    for i, query in enumerate(queries.ids.tolist()):
        heap = best.setdefault(query, [])
        if len(heap) == k:
            floor[i] = max(floor[i], heap[0][0])
    a, b = np.nonzero((near + slack >= floor[:, None]) & (low > -np.inf))
    for at in range(0, len(a), PAIR_ROWS):
        i, j = a[at:at + PAIR_ROWS], b[at:at + PAIR_ROWS]
        scores = (queries.units[i] * others.units[j]).sum(axis=1)
        for query, other, score in zip(queries.ids[i].tolist(), others.ids[j].tolist(), scores.tolist()):
            _offer(best[query], k, (score, -other))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["q_size"] == row["size"]:
                    _tile(_Block(row, "q_", row["size"]), _Block(row, "", row["size"]), best, k)
        found = [(query, -other, score) for query, heap in best.items() for score, other in heap]
        for at in range(0, len(found), PAIR_ROWS):
            part = found[at:at + PAIR_ROWS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[c] for x in part], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["query_id", "vec_id", "score"])
    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEAREST,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine for each query, except the row
    with the query's own id. The result is exact.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine
    in double precision), ties going to the smaller id. Vectors that are NULL,
    empty, zero or hold a NULL or non-finite component take no part, and vectors
    are compared only with those of equal length. Rows without an id can't be named in
    a result and take no part. Rows that share an id count as one: each query lists an
    id once, with the largest cosine. Empty tables give an empty result; other columns
    are ignored.
    """
    def packed(rows: DataFrame, keep: int | None) -> DataFrame:
        return rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).where(
            usable("vector") & F.col("vec_id").isNotNull()).mapInArrow(_blocks(keep), PACKED)

    asked = stored(packed(queries.repartition(F.xxhash64(id_column)), None)).select(
        *(F.col(c).alias(f"q_{c}") for c in ("size", "ids", "units", "codes", "scales", "errors")))
    # Every block of vectors meets every block of queries; the rows inside never pair up in Spark.
    found = packed(vectors, k + 1).crossJoin(asked).mapInArrow(_search(k), "query_id long, vec_id long, score double").groupBy(
        "query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest of all embeddings for every row whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
