"""Near-duplicate embeddings by random-hyperplane sign hashing.

Every vector gets one sign code per hash table: which side of some random
hyperplanes it lies on. Vectors that share a code in any table are compared by
their exact cosine, inside tiles of bounded size. A tile counts links and reports
a spanning forest of them, so pairs are never written out, and a pair that meets
in several tables is counted in the first of them. Equal vectors are folded into
one before hashing and counted with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.llm.groups import by_tile, local_components, stored, tiled, whole_groups
from piiveil.llm.vectors import unit_rows, usable
from piiveil.operators.components import connected_components

MIN_COSINE = 0.95
TABLES = 24
BITS = 12
TILE_ROWS = 2048
CHUNK_PAIRS = 1 << 18


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sign codes of every vector, one short integer per table."""
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            planes = np.random.default_rng([7, int(size)]).standard_normal((int(size), TABLES * BITS))
            signs = (unit_rows(part["vector"], int(size)) @ planes > 0).reshape(-1, TABLES, BITS)
            codes = (signs * (1 << np.arange(BITS))).sum(axis=2).astype(np.int16)
            yield pa.RecordBatch.from_arrays(
                [part["class_id"], part["same"], part["lowest"], part["copies"], part["vector"],
                 pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * TABLES,
                                          pa.array(codes.reshape(-1)))],
                names=["class_id", "same", "lowest", "copies", "vector", "codes"])


def _tile_links(tile: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs that this tile's hash table is the first to show."""
    vectors = unit_rows(tile["vector"], len(tile["vector"][0]))
    codes = tile["codes"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
    table, side = tile["table"][0].as_py(), tile["side"].to_numpy()
    across = tile["pair"][0].as_py()
    found = []
    step = max(1, CHUNK_PAIRS // len(vectors))
    for at in range(0, len(vectors), step):
        a, b = np.nonzero(vectors[at:at + step] @ vectors.T >= min_cosine)
        a += at
        keep = (side[a] < side[b]) if across else (a < b)
        a, b = a[keep], b[keep]
        new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
        found.append((a[new], b[new]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _links(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches, "tile"):
            if tile.num_rows < 2:
                continue
            a, b = _tile_links(tile, min_cosine)
            if not len(a):
                continue
            ids, copies = tile["class_id"].to_numpy(), tile["copies"].to_numpy()
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = local_components(len(ids), a, b)
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(links[some].astype(np.int64))],
                names=["class_id", "other", "links"])
    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id",
                           vector_column: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (true for that smallest id). Every reported link is exact; two vectors at the
    threshold share a code in one of the tables with a probability of 0.9996.
    Vectors that are NULL, empty, zero or hold a NULL or non-finite component, and
    vectors of different lengths, link with nothing. Every row counts on its own,
    whatever its id. A row without an id is kept only if no row of its group has one;
    then ``component_id`` is NULL. An empty table gives an empty result; columns
    besides the two named ones are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).alias("vector"))
    usable_rows = rows.where(usable("vector")).select(
        "vec_id", "vector", F.struct(F.xxhash64("vector"), F.hash("vector")).alias("same"))
    classes = usable_rows.groupBy("same").agg(
        F.min("vec_id").alias("lowest"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    element = usable_rows.schema["vector"].dataType.simpleString()
    same = usable_rows.schema["same"].dataType.simpleString()
    hashed = stored(classes.withColumn("class_id", F.monotonically_increasing_id()).mapInArrow(
        _codes, f"class_id long, same {same}, lowest long, copies long, vector {element}, codes array<smallint>"))
    met = hashed.select("class_id", F.posexplode("codes").alias("table", "code"), F.size("vector").alias("n"),
                        "copies", "vector", "codes").withColumn("bucket", F.xxhash64("table", "code", "n"))
    tiles = by_tile(tiled(met, "bucket", "class_id", TILE_ROWS).select(
        "tile", "side", "pair", "table", "class_id", "copies", "vector", "codes"))
    links = stored(tiles.mapInArrow(_links(min_cosine), "class_id long, other long, links long"))

    component = connected_components(links.select("class_id", "other"), "class_id", "other").withColumnRenamed(
        "node", "class_id")
    smallest = component.join(hashed.select("class_id", "lowest"), "class_id").groupBy("component").agg(
        F.min("lowest").alias("smallest"))
    counted = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    known = hashed.select("class_id", "same", "lowest", "copies").join(counted, "class_id", "left").join(
        component.join(smallest, "component"), "class_id", "left")
    linked = usable_rows.select("vec_id", "same").join(known, "same").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("lowest")).otherwise(F.col("smallest")).alias("component_id"))
    alone = rows.where(~usable("vector")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
