"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its k smallest
hashes. Neighbouring values of the sketches form inverted lists, which gather
documents into loose clusters. Inside a cluster the sketch of each union
estimates the similarity, and the full shingle sets confirm every link. Documents
with equal sets are folded into one first, and large clusters are compared in
tiles, so a group of any size is spread over tasks and pairs are never written.
Tables with a row per document or group are joined by sorting and never broadcast, so
the driver holds none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.llm.groups import by_tile, local_components, marked, numbered, stored, tiled, whole_groups
from piiveil.llm.text_spans import mix, shingle_sets
from piiveil.operators.components import connected_components

MIN_SIMILARITY_PERCENT = 85
STAGE_SIMILARITY_PERCENT = 80
SKETCH_SIZE = 32
RUN = 3
ESTIMATE_MARGIN = 30
TILE_DOCUMENTS = 1000
COLUMN_BLOCK = 4096


def _runs(sketch: np.ndarray) -> np.ndarray:
    """Keys of the inverted lists: hashes of neighbouring sketch values. Two sets
    with at least 80% in common always share such runs unless the few values
    they don't share cut the whole sketch into pieces shorter than a run. One value
    can do that to a set of five and its part of four, so these have runs of two as well."""
    if len(sketch) < RUN:
        return mix(np.array([sketch.sum() + np.uint64(len(sketch))], dtype=np.uint64))
    found = []
    for length in (RUN, RUN - 1) if len(sketch) in (4, 5) else (RUN,):
        keys = np.zeros(len(sketch) - length + 1, np.uint64)
        for k in range(length):
            keys = mix(keys + sketch[k:k + len(keys)])
        found.append(keys)
    return np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and list keys of every document's shingle set."""
    for batch in batches:
        sizes, same, other, keys = [], [], [], []
        for found in shingle_sets(batch["text"]):
            sizes.append(len(found))
            same.append(found.sum() if len(found) else np.uint64(0))
            other.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum() if len(found) else np.uint64(0))
            keys.append(_runs(found[:SKETCH_SIZE]).view(np.int64) if len(found) else np.zeros(0, np.int64))
        bounds = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(same, np.uint64).view(np.int64)),
             pa.array(np.array(other, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))],
            names=["row", "doc_id", "n_shingles", "same", "same_too", "runs"])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    start = np.flatnonzero(new)
    column = np.cumsum(new) - 1
    several = np.diff(np.append(start, len(values))) > 1
    place = np.where(several, np.cumsum(several) - 1, -1)[column]
    owner, place = owner[place >= 0], place[place >= 0]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(several.sum()), COLUMN_BLOCK):
        a, b = np.searchsorted(place, (at, at + COLUMN_BLOCK))
        holds = np.zeros((len(sets), COLUMN_BLOCK), np.float32)
        holds[owner[a:b], place[a:b] - at] = 1
        common += holds @ holds.T
    return common


def _likely(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs whose similarity, estimated on the sketch of their union, comes near
    the threshold. The sketch of a union is what both sketches hold up to the
    smaller of their largest values; sets smaller than a sketch are known whole."""
    sketches = [s[:SKETCH_SIZE] for s in sets]
    last = np.array([s[-1] if len(s) == SKETCH_SIZE else np.iinfo(np.uint64).max for s in sketches])
    held = np.stack([np.searchsorted(s, last, side="right") for s in sketches])
    both = _common(sketches)
    return 100 * both >= (percent - ESTIMATE_MARGIN) * (held + held.T - both)


def linked_pairs(sets: list[np.ndarray], allowed: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions a < b of the allowed pairs whose exact similarity reaches the threshold."""
    allowed = np.triu(allowed & _likely(sets, percent), 1)
    some = np.flatnonzero(allowed.any(axis=0) | allowed.any(axis=1))
    if not len(some):
        return some, some
    sizes = np.array([len(sets[i]) for i in some], np.float64)
    common = _common([sets[i] for i in some]).astype(np.float64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    a, b = np.nonzero(linked & allowed[np.ix_(some, some)])
    return some[a], some[b]


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches, "tile"):
            if tile.num_rows < 2:
                continue
            ids, side = tile["row"].to_numpy(), tile["side"].to_numpy()
            allowed = np.ones((len(ids), len(ids)), bool)
            if tile["pair"][0].as_py():
                allowed = side[:, None] != side[None, :]
            sets = [s for chunk in tile["text"].chunks for s in shingle_sets(chunk)]
            a, b = linked_pairs(sets, allowed, percent)
            if len(a):
                root = local_components(len(ids), a, b)
                moved = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])],
                                                 names=["row", "other"])
    return run


def near_duplicate_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             min_similarity_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least
    ``min_similarity_percent`` alike (shared shingles against all shingles of both).

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable by links) and ``kept`` (true for that
    smallest id). A document with fewer than five words has its whole sequence as
    its one shingle. Documents without words, or NULL, link with nothing. Every row
    counts on its own, whatever its id. A row without an id is kept only if no row of
    its group has one; then ``component_id`` is NULL. An empty table gives an empty
    result; other columns are ignored.
    """
    texts = numbered(documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")), "row")
    described = stored(texts.mapInArrow(
        _describe, "row long, doc_id long, n_shingles long, same long, same_too long, runs array<long>"))
    filled = described.where("n_shingles > 0")
    equal = ["n_shingles", "same", "same_too"]
    classes = stored(filled.groupBy(*equal).agg(F.min("row").alias("class"), F.min("doc_id").alias("lowest")))
    first = filled.join(classes.select(F.col("class").alias("row")).hint("merge"), "row", "left_semi")

    listed = first.select("row", F.explode("runs").alias("run"))
    heads = listed.groupBy("run").agg(F.min("row").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = listed.join(heads.hint("merge"), "run").where("row != head").select("row", "head").distinct()
    clusters = stored(connected_components(near, "row", "head").withColumnRenamed("node", "row"))

    tiles = tiled(clusters, "component", "row", TILE_DOCUMENTS).select("row", "tile", "side", "pair")
    clustered = marked(texts.select("row", "text"), "row", clusters, "_near").where("_near").drop("_near")
    links = by_tile(clustered.join(tiles.hint("merge"), "row")).mapInArrow(
        _links(min_similarity_percent), "row long, other long")
    components = stored(connected_components(links, "row", "other").withColumnRenamed("node", "class"))

    smallest = components.join(classes.select("class", "lowest").hint("merge"), "class").groupBy("component").agg(
        F.min("lowest").alias("smallest"))
    grouped = classes.join(components.join(smallest.hint("merge"), "component").hint("merge"), "class", "left").select(
        *equal, F.when(F.col("component").isNull(), F.col("lowest")).otherwise(F.col("smallest")).alias("component_id"))
    linked = filled.join(grouped.hint("merge"), equal).select("doc_id", "n_shingles", "component_id")
    empty = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``documents``."""
    return near_duplicate_documents(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: of each group of near duplicates, keep one row, that with the
    smallest id. Rows may share an id or have none."""
    rows = numbered(docs, "_row_number")
    groups = stored(near_duplicate_documents(rows, "_row_number", min_similarity_percent=STAGE_SIMILARITY_PERCENT))
    members = groups.select(F.col("doc_id").alias("_row_number"), "component_id").join(
        rows.select("_row_number", F.col("doc_id").alias("id")).hint("merge"), "_row_number")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "_row_number")).alias("first")).select("first._row_number")
    return rows.join(first.hint("merge"), "_row_number", "left_semi").select(docs.columns)
