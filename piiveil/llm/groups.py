"""Helpers shared by the operators: stored intermediate tables, tiles of large
groups and whole groups from sorted Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piiveil.session import checkpoint_dir, release_finished


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it
    back: later steps read it, prune its columns and never repeat its work, even
    if executors are lost. The shuffles behind it are released."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    release_finished(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _straight_from_parquet(rows: DataFrame) -> bool:
    """Whether each row is one row of a Parquet file, at most filtered or projected."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation" and plan.relation().toString().lower() == "parquet"


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a number of its own for every row, the same each time it is read.

    It is the place of the row in its Parquet file, counted from a hash of the file's
    path. Rows that don't come straight from Parquet files are stored first, as a
    computed table may come in another order when it is read again.
    """
    kept = rows if _straight_from_parquet(rows) else stored(rows)
    return kept.withColumn(name, F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2) + F.col("_metadata.row_index"))


MARK_BITS = 1 << 26


def marked(rows: DataFrame, key: str, wanted: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false only for rows whose ``key`` surely isn't in ``wanted``.

    Rows with a false flag need not be shuffled to be joined with ``wanted``. The
    keys are hashed into a bit table of fixed size (8 MB), which is broadcast. With
    very many keys the table fills up and simply stops helping.
    """
    def bit(column: str):
        return F.pmod(F.xxhash64(column), F.lit(MARK_BITS))

    marks = wanted.select(F.bitmap_bucket_number(bit(key)).alias("_bucket"),
                          F.bitmap_bit_position(bit(key)).alias("_bit")).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_marks"))
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(bit(key)) == F.col("_bucket"), "left").withColumn(
        flag, F.coalesce(F.getbit(byte, F.pmod(place, 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_marks")


def tiled(rows: DataFrame, group: str, member: str, tile_rows: int) -> DataFrame:
    """Split large groups into square tiles so that no task holds a whole group.

    A group of at most ``tile_rows`` rows is one tile. A larger one is dealt into
    blocks by a hash of ``member``, and each pair of blocks is a tile of its own.
    Adds ``tile`` (the key to group by) and ``side`` (0 or 1: the block within
    the tile) and ``pair`` (true if only pairs across the sides are wanted).
    Groups of one row are left out: they have no pairs.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1").select(
        group, F.ceil(F.col("_n") / tile_rows).cast("int").alias("_blocks"))
    dealt = rows.join(sizes.hint("merge"), group).withColumn(
        "_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    spread = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return spread.withColumns({
        "tile": F.xxhash64(group, low, high),
        "side": (F.col("_own") > F.col("_other")).cast("int"),
        "pair": F.col("_own") != F.col("_other"),
    }).drop("_own", "_other", "_blocks")


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, in order of the tile key."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by an integer key into one table per key value. Only
    the current group is held."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[-1][key][0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``size`` positions over links a-b."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[root]
        if np.array_equal(new, root):
            return root
        root = new
