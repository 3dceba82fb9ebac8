"""Remove passages that repeat anywhere in the corpus.

Texts are cut into short lines, and the hashes of the lines into chunks:

* A line ends at a line break where there is one within three words, and otherwise
  where the two words around the gap have the smallest hash. So texts without line
  breaks have lines too, and the same words give the same lines wherever they stand.
* A rolling hash covers every five lines in a row. The smallest in every window of ten
  sets a boundary, and the five lines that begin there are a chunk. Two texts that
  share 50 words in a row share a chunk there.
* Of chunks with equal hashes, the first one stays. Chunks that two texts share in the same
  order are compared as one piece, byte by byte, with the text around them. So a match
  grows in both directions as far as whole words agree.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from piiveil.llm.groups import marked, numbered, stored
from piiveil.llm.shingle_dedup import STAGE_SIMILARITY_PERCENT, near_duplicate_documents
from piiveil.llm.text_spans import SPACE, Texts, mix, run_hashes, runs, span_hashes, text_slices

MIN_WORDS = 15
LINE_WORDS = 3
CHUNK_LINES = 5
WINDOW_LINES = 10
# Two texts that agree further than this before or after the beginning of a chunk share another one there.
WORDS_BEFORE = LINE_WORDS * (WINDOW_LINES + 2)
WORDS_AFTER = LINE_WORDS * (WINDOW_LINES + CHUNK_LINES + 1)
# Chunks further apart than this many bytes are compared in pieces of their own.
PIECE_GAP = 500
# Long texts and their repeats pass through a task in small parts, to keep its memory low.
PIECES_AT_ONCE = 100
ROWS_AT_ONCE = 500
_LINE_BREAK = 0x0A
_PLACE_IN_LINE = mix(np.arange(1, LINE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _smallest(values: np.ndarray, owner: np.ndarray, first: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest value of every ``window`` neighbours in a text. Text i has
    ``count[i]`` values from place ``first[i]`` on; if they don't fill a window, the
    smallest of them counts. ``owner`` is the text of each place."""
    # The upper half orders the values, the lower half is the place; of equal values the last one wins.
    low = np.uint64(0xFFFFFFFF)
    least = (values & ~low) | (low - np.arange(len(values), dtype=np.uint64))
    short = np.flatnonzero((count > 0) & (count < window))
    bounds = np.stack([first[short], first[short] + count[short]], axis=1).ravel()
    chosen = [np.minimum.reduceat(np.append(least, low), bounds)[::2] if len(short) else least[:0]]
    width = 1
    while width < window and len(least) > 0:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    begin = np.arange(len(least))
    text = owner[begin]
    chosen.append(least[(begin >= first[text]) & (begin + window <= (first + count)[text])])
    return np.unique((low - (np.concatenate(chosen) & low)).astype(np.int64))


def _chunks_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and hash of every chunk. A text too short for a whole window
    has one chunk, and one of fewer than ``CHUNK_LINES`` lines has none."""
    start, end, owner = runs(texts, ~SPACE[texts.data])
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    words = span_hashes(texts.data, start, end, lower=False)
    first = np.searchsorted(owner, np.arange(len(texts.starts) + 1))
    count = np.diff(first)

    breaks = np.searchsorted(np.flatnonzero(texts.data == _LINE_BREAK), start)
    gaps = np.zeros(len(words), np.uint64)
    gaps[1:] = mix(words[:-1] * _PLACE_IN_LINE[0] + words[1:]) >> np.uint64(1)
    gaps[1:] |= (breaks[1:] == breaks[:-1]).astype(np.uint64) << np.uint64(63)
    cuts = _smallest(gaps, owner, first[:-1] + 1, count - 1, LINE_WORDS)
    begins = np.zeros(len(words), bool)
    begins[cuts] = True
    begins[first[:-1][count > 0]] = True
    line = np.flatnonzero(begins)
    place = np.arange(len(words)) - line[np.cumsum(begins) - 1]
    hashed = run_hashes(mix(np.add.reduceat(words * _PLACE_IN_LINE[place], line)), CHUNK_LINES)

    first_line = np.searchsorted(line, first)
    chunk = _smallest(hashed, owner[line], first_line[:-1], np.diff(first_line) - CHUNK_LINES + 1, WINDOW_LINES)
    text = owner[line[chunk]]
    return text, start[line[chunk]] - texts.starts[text], hashed[chunk]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["_text"]):
            owner, at, hashed = _chunks_of(texts)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(pa.array(owner + texts.first)), pa.array(at.astype(np.int32)),
                 pa.array(hashed.view(np.int64))], names=["_id", "at", "chunk"])


def _words(text: bytes) -> tuple[list[int], list[int]]:
    """First byte of every word, and the byte after it."""
    inside = np.concatenate(([False], ~SPACE[np.frombuffer(text, np.uint8)], [False]))
    return np.flatnonzero(inside[1:] & ~inside[:-1]).tolist(), np.flatnonzero(inside[:-1] & ~inside[1:]).tolist()


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted piece of a text: from its first to its last chunk, and
    as far around them as a match can grow before it meets another chunk."""
    for batch in batches:
        for row, text, wanted in zip(batch["_id"], batch["_text"].cast(pa.binary()), batch["wanted"]):
            row, text, wanted = row.as_py(), text.as_py(), wanted.as_py()
            begins = [*_words(text)[0], len(text)]
            for at in range(0, len(wanted), PIECES_AT_ONCE):
                found = wanted[at:at + PIECES_AT_ONCE]
                low, high = [w["low"] for w in found], [w["high"] for w in found]
                first = [begins[max(0, bisect_left(begins, k) - WORDS_BEFORE)] for k in low]
                last = [begins[min(len(begins) - 1, bisect_left(begins, k) + WORDS_AFTER)] for k in high]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(found), pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
                     pa.array(first, pa.int32()), pa.array([text[a:b] for a, b in zip(first, last)], pa.binary())],
                    names=["source", "low", "high", "begin", "content"])


def _matches(text: bytes, begins: list[int], ends: list[int], repeats: list[tuple]) -> Iterator[tuple[int, int]]:
    """First word and the word after each stretch of whole words that agrees byte by
    byte with an earlier one, whose ``content`` is laid over this text at each shift."""
    for at, content in ((begin + shift, content) for begin, shifts, content in repeats for shift in shifts):
        content, at = content[max(0, -at):], max(0, at)
        size = min(len(text) - at, len(content))
        differing = np.frombuffer(text, np.uint8, size, at) != np.frombuffer(content, np.uint8, size)
        bounds = np.concatenate(([-1], np.flatnonzero(differing), [size]))
        for k in np.flatnonzero(np.diff(bounds) >= 2 * MIN_WORDS).tolist():
            first, last = int(bounds[k]) + 1, int(bounds[k + 1])
            # Where the earlier text has a longer word at an end, that word differs.
            cut_first = first > 0 and not SPACE[content[first - 1]]
            cut_last = last < len(content) and not SPACE[content[last]]
            a, b = bisect_left(begins, at + first + cut_first), bisect_right(ends, at + last - cut_last)
            if b - a >= MIN_WORDS:
                yield a, b


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _repeated_spans(text: bytes, repeats: list[tuple]) -> list[tuple[int, int]]:
    """Byte spans of ``text`` whose words stand earlier, each up to the next word."""
    begins, ends = _words(text)
    start = [0, *begins[1:], len(text)]
    return [(start[a], start[b]) for a, b in _merged(list(_matches(text, begins, ends, repeats)))]


def _clean(text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            repeats = batch["_repeats"]
            changed = np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False))
            place = batch.schema.get_field_index(text_column)
            removed: list[list] = [[] for _ in range(batch.num_rows)]
            column = batch.column(place)
            if len(changed):
                texts = list(column.cast(pa.binary()))
                fields = list(zip(*(f.to_pylist() for f in repeats.flatten().flatten())))
                bounds = np.concatenate(([0], np.cumsum(repeats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
                for i in changed.tolist():
                    text = texts[i].as_py()
                    spans = _repeated_spans(text, fields[bounds[i]:bounds[i + 1]])
                    removed[i] = [{"start": a, "end": b} for a, b in spans]
                    for a, b in reversed(spans):
                        text = text[:a] + text[b:]
                    texts[i] = text
                column = pa.array(texts, pa.binary()).cast(pa.string())
            arrays = [column if k == place else batch.column(k) for k in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=[*batch.schema.names[:-1], "_removed"])
    return run


def remove_repeated_lines(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove every passage of at least 50 words that stands earlier in the corpus, in
    the order the table is read, byte for byte the same. Of shorter passages, those of
    15 words or more go where a whole chunk lies in them.

    A match grows along the first text that holds its chunk. Where only a later text
    agrees further, fewer than 50 words beside the outermost chunks can stay.

    Returns all rows and columns with the shortened text, and ``_removed``: the
    spans taken out, as byte offsets in the old UTF-8 text.
    NULL texts and those of fewer than 15 words stay as they are. A text may become
    empty. An empty table gives an empty result. Every row counts on its own, whatever
    its id.
    """
    nobody = documents.sparkSession.createDataFrame([], "_id long, group long")
    return _without_repeats(numbered(documents, "_row_number"), text_column, nobody)


def _without_repeats(rows: DataFrame, text_column: str, groups: DataFrame) -> DataFrame:
    """Remove repeats from ``rows``, which have a ``_row_number`` of their own.

    ``groups`` holds the ``group`` of rows that are copies of each other, by ``_id``. What
    stands first in a row's own group is no repeat there."""
    texts = rows.select(F.col("_row_number").alias("_id"), F.col(text_column).alias("_text"))
    chunks = stored(texts.mapInArrow(_chunks, "_id long, at int, chunk long").withColumn(
        "place", F.monotonically_increasing_id()))
    several = stored(chunks.groupBy("chunk").agg(F.min("place").alias("first"), F.count("*").alias("n")).where(
        "n > 1").drop("n"))
    repeated = stored(marked(chunks, "chunk", several, "_again").where("_again").drop("_again").join(several, "chunk"))

    firsts = repeated.where("place = first").join(groups, "_id", "left").select(
        "chunk", F.col("_id").alias("source"), F.col("at").alias("source_at"), F.col("group").alias("source_group"))
    later = repeated.where("place != first").join(groups, "_id", "left").join(firsts, "chunk")
    shifted = later.where("group is null or source_group is null or group != source_group").select(
        "_id", "source", "source_at", (F.col("at") - F.col("source_at")).alias("shift"))
    in_order = Window.partitionBy("_id", "source", "shift").orderBy("source_at")
    far = F.col("source_at") - F.lag("source_at").over(in_order) > PIECE_GAP
    pieces = stored(shifted.withColumn("far", F.coalesce(far.cast("int"), F.lit(0))).withColumn(
        "piece", F.sum("far").over(in_order)).groupBy("_id", "source", "shift", "piece").agg(
        F.min("source_at").alias("low"), F.max("source_at").alias("high")).groupBy("_id", "source", "low", "high").agg(
        F.collect_list("shift").alias("shifts")))

    wanted = pieces.select(F.col("source").alias("_id"), "low", "high").distinct().groupBy("_id").agg(
        F.collect_list(F.struct("low", "high")).alias("wanted"))
    sources = pieces.select(F.col("source").alias("_id"))
    contents = marked(texts, "_id", sources, "_holds").where("_holds").join(wanted, "_id").select(
        "_id", "_text", "wanted").mapInArrow(_contents, "source long, low int, high int, begin int, content binary")
    repeats = pieces.join(contents, ["source", "low", "high"]).groupBy(F.col("_id").alias("_repeated_in")).agg(
        F.collect_list(F.struct("begin", "shifts", "content")).alias("_repeats"))
    split = marked(rows, "_row_number", pieces.select(F.col("_id").alias("_row_number")), "_changes")
    joined = split.where("_changes").drop("_changes").join(
        repeats, F.col("_row_number") == F.col("_repeated_in"), "left").drop("_row_number", "_repeated_in")
    span = StructType().add("start", IntegerType()).add("end", IntegerType())
    kept = [f for f in rows.schema.fields if f.name != "_row_number"]
    schema = StructType(kept + [StructField("_removed", ArrayType(span))])
    untouched = split.where("not _changes").drop("_changes", "_row_number").withColumn("_removed", F.array().cast(schema["_removed"].dataType))
    return joined.mapInArrow(_clean(text_column), schema).unionByName(untouched)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``documents`` without the passages that stand earlier in the table."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents).withColumnRenamed("_removed", "removed")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: remove repeated passages.

    Near duplicates are found first, on the whole texts. They keep what they have in
    common and lose the same passages of other documents. So they still are near
    duplicates afterwards, and of each group one document stays whole."""
    rows = numbered(docs, "_row_number")
    found = near_duplicate_documents(rows, "_row_number", min_similarity_percent=STAGE_SIMILARITY_PERCENT)
    copies = stored(found.select(F.col("doc_id").alias("_id"), F.col("component_id").alias("group")))
    several = copies.where("_id != group").select("group").distinct()
    return _without_repeats(rows, "text", stored(copies.join(several, "group", "left_semi"))).select(docs.columns)
