"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces no longer than a sequence. The pieces
are dealt by hash into groups, and each group is packed on its own: longest piece
first, each into the open sequence with the tightest fit, which a segment tree over
the remaining capacities finds in logarithmic time. A group fills thousands of
sequences, so what it may leave open at its end hardly counts.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.llm.groups import stored, whole_groups
from piiveil.llm.text_spans import SPACE, Texts, runs, span_hashes, text_slices

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
GROUP_PIECES = 1 << 15
WORD_SLOTS = 1 << 20
REMEMBERED_IDS = 1 << 22
BETWEEN_WORDS = b" \0 "

ASCII_LETTER = np.zeros(256, dtype=bool)
ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
MARK = np.zeros(256, dtype=bool)
MARK[[ord(c) for c in string.punctuation if c not in "'|"]] = True


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Words:
    """A tokenizer that remembers the ids of words by their hash. Every hash has one
    slot in a table of fixed size, and a new word takes the place of the old one."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._read(BETWEEN_WORDS)
        self.word = np.zeros(WORD_SLOTS, np.uint64)
        self.begin = np.zeros(WORD_SLOTS, np.int64)
        self.size = np.zeros(WORD_SLOTS, np.int64)
        self.ids = np.zeros(REMEMBERED_IDS, np.uint32)
        self.used = 0

    def _read(self, text: bytes) -> np.ndarray:
        read = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(read[0].ids, np.uint32)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the number of ids of each. Reading them as one
        text is faster; the token between them shows where each ends. If a word holds
        that token too, each is read alone."""
        ids = self._read(BETWEEN_WORDS.join(words))
        ends = np.flatnonzero(np.isin(ids, self.between))
        if len(ends) != len(words) - 1:
            read = [self._read(word) for word in words]
            return np.concatenate(read), np.array([len(x) for x in read], np.int64)
        return np.delete(ids, ends), np.diff(np.concatenate(([-1], ends, [len(ids)]))) - 1

    def places(self, words: np.ndarray, spell: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin in ``ids``, and how many they are; ``spell``
        gives the bytes of the positions asked for."""
        slot = (words & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
        begin, size = self.begin[slot], self.size[slot]
        missing = np.flatnonzero(self.word[slot] != words)
        if not len(missing):
            return begin, size
        new, first, codes = np.unique(words[missing], return_index=True, return_inverse=True)
        ids, sizes = self._encode(spell(missing[first]))
        if self.used + len(ids) > len(self.ids):
            self.word[:], self.used = 0, 0
            if len(missing) < len(words):
                return self.places(words, spell)
            self.ids = np.zeros(max(REMEMBERED_IDS, len(ids)), np.uint32)
        begins = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        begin[missing], size[missing] = begins[codes], sizes[codes]
        slot = slot[missing]
        self.word[slot], self.begin[slot], self.size[slot] = words[missing], begin[missing], size[missing]
        return begin, size


@lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def _word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the texts that no token reaches across: words between ASCII white
    space, cut again where a punctuation mark follows an ASCII letter. Apostrophes join
    endings to words, and bars stand inside special tokens, so there is no cut before them."""
    start, end, _ = runs(texts, ~SPACE[texts.data])
    cut = np.flatnonzero(ASCII_LETTER[texts.data[:-1]] & MARK[texts.data[1:]]) + 1
    places = np.zeros((2, len(texts.data) + 1), bool)
    places[0, start], places[1, end], places[:, cut] = True, True, True
    start = np.flatnonzero(places[0])
    return start, np.flatnonzero(places[1]), np.searchsorted(texts.starts, start, side="right") - 1


def _token_ids(texts: Texts, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the number of ids of each text."""
    start, end, owner = _word_spans(texts)

    def spell(which: np.ndarray) -> list[bytes]:
        data = texts.data.tobytes()
        return [data[a:b] for a, b in zip(start[which].tolist(), end[which].tolist())]

    known = _words(path)
    begin, sizes = known.places(span_hashes(texts.data, start, end, lower=False), spell)
    before = np.cumsum(sizes) - sizes
    place = np.repeat(begin - before, sizes) + np.arange(sizes.sum())
    return known.ids[place], np.bincount(owner, sizes, len(texts.starts)).astype(np.int64)


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                ids, sizes = _token_ids(texts, path)
                ids = np.insert(ids, np.cumsum(sizes), END_OF_DOCUMENT)
                sizes = sizes + 1
                count = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(capacity, sizes[row] - piece * capacity)
                offsets = (np.concatenate(([0], np.cumsum(length))) * 4).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids.astype("<u4")))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(sizes)).take(pa.array(row)),
                     pa.array(piece.astype(np.int32)), pa.array(piece.astype(np.int64) * capacity),
                     pa.array(length.astype(np.int64)), binary],
                    names=["doc_id", "piece", "start", "length", "ids"])
    return run


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every whole text, end it with id 1 and cut it into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit). Only
    documents longer than ``capacity`` have several pieces. A NULL or empty text is
    the closing id alone. Other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree of their numbers."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``length``."""
        count, node = self.count, length + self.leaves
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            count[node] -= 1
            node >>= 1
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, number = tree.take(length) or (capacity, used)
        used += number == used
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            tree.put(room - length, number)
    return sequence, offset


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "pack_group"):
            sequence, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
            yield pa.RecordBatch.from_arrays(
                [group["piece_key"].combine_chunks(), pa.array(sequence + (group["pack_group"][0].as_py() << 32)),
                 pa.array(offset)], names=["piece_key", "sequence_id", "offset"])
    return run


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens (column ``length``, 1 or more)
    into sequences. Adds ``sequence_id`` and ``offset``; the pieces of a sequence
    follow each other without a gap from offset 0. All other columns are kept, and
    repeated rows are placed each. An empty table gives an empty result.
    """
    keyed = stored(pieces.withColumn("piece_key", F.monotonically_increasing_id()))
    groups = keyed.count() // GROUP_PIECES + 1
    dealt = keyed.select("piece_key", "length", F.pmod(F.xxhash64("piece_key"), F.lit(groups)).alias("pack_group"))
    placed = dealt.repartition("pack_group").sortWithinPartitions("pack_group", "piece_key").mapInArrow(
        _pack(capacity), "piece_key long, sequence_id long, offset long")
    return keyed.join(placed, "piece_key").drop("piece_key")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every row of ``documents``, with a checksum of its ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    pieces = tokenized_pieces(documents, default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: the packed sequences, one row per piece with its token ids."""
    return pack_pieces(tokenized_pieces(docs, default_tokenizer()))
