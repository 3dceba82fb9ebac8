"""Mix sources to target weights along a low-discrepancy schedule.

Every source is shuffled by a hash and read as one endless stream of words, cut
into blocks of equal size. Multiples of the golden ratio, mapped through the
cumulative shares of the sources, say which source each slot of the mix reads from,
so that every stretch of the mix has nearly the target shares. The n-th slot of a
source takes its n-th block. Running totals are built from totals of hash ranges,
so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from piiveil.llm.groups import numbered, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
CELLS = 1024
RANGE_SLOTS = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, group: str, part: str, order: list, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group before
    this one, by ``part`` and then ``order``. Only one part is sorted at a time."""
    parts = rows.groupBy(group, part).agg(F.sum(value).alias("_sum")).withColumn(
        "_before", F.sum("_sum").over(Window.partitionBy(group).orderBy(part)) - F.col("_sum"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(
        parts.drop("_sum"), [group, part]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def source_targets(sized: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Words that the mix takes from each source.

    Returns ``source``, ``number`` (from 1, by code point, NULL last),
    ``source_size``, ``target``, and the range ``low`` to ``high`` of its share.
    ``share`` of all words is split by the repeating ``weights``. No source gives
    more than ``most`` times its size; what it can't give is split among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.orderBy(F.asc_nulls_last("source"))
    listed = sources.withColumn("number", F.row_number().over(every)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, len(weights)) + 1)
    ).withColumn("most", F.lit(float(most)) * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    total = F.sum("source_size").over(Window.partitionBy()) * share
    spent = F.sum("most").over(filling) - F.col("most")
    open_weight = F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(filling) + F.col("weight")
    levelled = listed.withColumn("level", (total - spent) / open_weight).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                              F.struct(F.col("most") / F.col("weight"), "number", "level"))
                       ).over(Window.partitionBy())["level"])
    aimed = levelled.withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
    high = F.sum("target").over(every) / F.sum("target").over(Window.partitionBy())
    return aimed.withColumn("high", F.coalesce(high, F.lit(0.0))).withColumn(
        "low", F.lag("high", 1, 0.0).over(every)).select("source", "number", "source_size", "target", "low", "high")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Order of the blocks in the mix: ``number`` (source), ``block`` (from 0),
    ``until`` (word of the stream where it ends) and ``slot``.

    Slots that a source no longer needs are left out. Blocks for which the
    schedule has no slot follow at the end, with a NULL slot.
    """
    spark = targets.sparkSession
    words = F.round("target").cast("long")
    blocks = targets.where(words > 0).withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((words - 1) / block_words)))).select(
        "number", "block", F.least((F.col("block") + 1) * block_words, words).alias("until"))
    count = targets.agg(F.coalesce(F.sum(F.ceil(words / block_words)), F.lit(0))).first()[0]
    points = spark.range(1, int(count) + 1).select(
        F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1.0).alias("point")).withColumn(
        "cell", F.floor(F.col("point") * CELLS))
    reach = targets.where("high > low").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))).select("number", "low", "high", "cell")
    slots = points.join(reach, "cell").where("point >= low and point < high").select(
        "number", "slot", F.floor(F.col("slot") / RANGE_SLOTS).alias("part"), F.lit(1).alias("one"))
    ranked = running_total(slots, "number", "part", ["slot"], "one", "block").select("number", "block", "slot")
    return blocks.join(ranked, ["number", "block"], "left")


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, row_column: str | None = None) -> DataFrame:
    """What the mix takes of every document, and where.

    Returns one row per document and block that it lies in: ``doc_id``, ``size``
    (words of the whole text, NULL: 0), ``source``, ``source_size``, ``target``,
    ``slot`` (place of the block in the mix) and ``words`` taken there. A source
    whose target exceeds its size starts again from its first document. Documents
    of which nothing is taken have one row with NULL ``slot`` and 0 words. NULL is a
    source of its own; an empty table gives an empty result. Ids should be unique; if they
    aren't, ``row_column`` names a number of each row, which is returned as ``doc_id``.
    """
    known_by = F.col("doc_id").cast("long")
    sized = stored(documents.select(
        (F.col(row_column) if row_column else known_by).alias("doc_id"), "source",
        (F.xxhash64(known_by, "text") if row_column else F.xxhash64(known_by)).alias("shuffled"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = stored(source_targets(sized))
    known = targets.select(F.col("source").alias("_source"), "number", "source_size", "target")
    dealt = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "part", F.shiftrightunsigned("shuffled", 52))
    placed = running_total(dealt, "number", "part", ["shuffled", "doc_id", "size"], "size", "at")
    end = F.round("target").cast("long")
    passes = placed.withColumn("pass", F.explode(F.array(*(F.lit(k) for k in range(MOST_REPEATS))))).withColumn(
        "from", F.col("at") + F.col("pass") * F.col("source_size")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), end)).where("pass = 0 or to > from")
    spread = passes.withColumn("block", F.explode_outer(F.when(F.col("to") > F.col("from"), F.sequence(
        F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words)))))
    taken = F.least("to", "until") - F.greatest("from", F.col("block") * block_words)
    return spread.join(schedule(targets, block_words), ["number", "block"], "left").select(
        "doc_id", "size", "source", "source_size", "target", "slot", F.coalesce(taken, F.lit(0)).alias("words"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every row of ``documents``, repeats counted, and the
    first and last slot of the mix in which they stand."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))


def repeat_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: each document as often as the mix takes it, to the nearest
    whole time. Documents without words stay once. Rows may share an id or have none."""
    rows = numbered(docs, "_row_number")
    mixed = mix_sources(rows, row_column="_row_number").groupBy("doc_id", "size").agg(F.sum("words").alias("words"))
    times = mixed.select(F.col("doc_id").alias("_row_number"), F.when(F.col("size") == 0, 1).otherwise(
        F.round(F.col("words") / F.col("size"))).cast("int").alias("_times"))
    return rows.join(times, "_row_number", "left").withColumn("_times", F.coalesce("_times", F.lit(1))).where(
        "_times > 0").withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)
