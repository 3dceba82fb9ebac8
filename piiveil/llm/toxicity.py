"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word as clean or toxic, by the word and by its first letters.
Its training words get their labels from labelled documents: a small set of words
and beginnings that explains the toxic documents and that clean documents lack
marks the toxic words in them. Scoring runs
forward-backward over whole texts, many texts at once, and turns the marginals
into one score per document and the places of the offending words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.llm.samples import fit_on_sample, held_out
from piiveil.llm.text_spans import LETTER, Texts, runs, span_hashes, text_slices

SAMPLE_PER_LABEL = 700
FIT_BYTES = 1 << 19
FREQUENT_FEATURES = 500
BEGINNINGS = (4, 5)
MIN_DOCUMENTS = 3
MAX_CLEAN_RATE = 0.01
COMMON_RATE = 0.1
STEPS = 25
STEP_SIZE = 0.5
SHRINK = 1e-4


class Field(NamedTuple):
    """Sorted feature hashes, the weight of each (the last is for any other
    feature), scores of the label pairs, and the weights that turn marginals into
    a document's score."""

    features: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    document: np.ndarray


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every word, and its features: one row of hashes for
    the words and one for each length of beginning."""
    start, end, owner = runs(texts, LETTER[texts.data])
    ends = np.stack([end, *(np.minimum(end, start + size) for size in BEGINNINGS)])
    hashed = span_hashes(texts.data, np.tile(start, len(ends)), ends.ravel()).reshape(ends.shape)
    return start, end, owner, hashed + np.arange(len(ends), dtype=np.uint64)[:, None]


def _places(features: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Position of each hash among the features, or one past the last."""
    maybe = np.zeros(1 << 16, bool)
    maybe[features >> np.uint64(48)] = True
    out = np.full(hashed.shape, len(features))
    some = np.nonzero(maybe[hashed >> np.uint64(48)])
    if len(some[0]):
        at = np.searchsorted(features, hashed[some])
        out[some] = np.where(features[np.minimum(at, len(features) - 1)] == hashed[some], at, len(features))
    return out


def marginals(scores: np.ndarray, pairs: np.ndarray, first: np.ndarray,
              with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward for two labels over many texts in one pass.

    ``scores`` is the advantage of the toxic label at each word, ``pairs`` the
    scores of neighbouring labels, ``first`` marks the first word of each text.
    Returns the probability of the toxic label at each word and, on request, of each
    label pair with the word before (zero at first words).

    The words form one chain of 2x2 steps; the step into a first word forgets what
    came before. The chain is cut into columns that advance together.
    """
    n = len(scores)
    rows = max(1, int(np.sqrt(n)))
    columns = -(-n // rows)
    odds = np.ones(rows * columns)
    odds[:n] = np.exp(np.clip(scores, -30, 30))
    fresh = np.ones(rows * columns, bool)
    fresh[:n] = first
    step = np.empty((2, 2, rows, columns))
    follow = np.exp(pairs)
    for i in range(2):
        for j in range(2):
            value = np.where(fresh, 1.0, follow[i, j]) * (odds if j else 1.0)
            step[i, j] = value.reshape(columns, rows).T
    through = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, columns)).copy()
    for r in range(rows):
        through = np.einsum("ijc,jkc->ikc", through, step[:, :, r])
        through /= through.sum(axis=(0, 1))
    ahead, behind = np.empty((2, columns)), np.empty((2, columns))
    state = np.array([0.5, 0.5])
    for c in range(columns):
        ahead[:, c] = state
        state = state @ through[:, :, c]
        state /= state.sum()
    state = np.array([0.5, 0.5])
    for c in range(columns - 1, -1, -1):
        behind[:, c] = state
        state = through[:, :, c] @ state
        state /= state.sum()
    before, forward, backward = (np.empty((rows, 2, columns)) for _ in range(3))
    for r in range(rows):
        before[r] = ahead
        ahead = ahead[0] * step[0, :, r] + ahead[1] * step[1, :, r]
        ahead /= ahead.sum(axis=0)
        forward[r] = ahead
    for r in range(rows - 1, -1, -1):
        backward[r] = behind
        behind = step[:, 0, r] * behind[0] + step[:, 1, r] * behind[1]
        behind /= behind.sum(axis=0)
    both = forward * backward
    toxic = (both[:, 1] / both.sum(axis=1)).T.reshape(-1)[:n]
    if not with_pairs:
        return toxic, None
    joint = before.transpose(1, 0, 2)[:, None] * step * backward.transpose(1, 0, 2)[None]
    joint = (joint / joint.sum(axis=(0, 1))).transpose(0, 1, 3, 2).reshape(2, 2, -1)[:, :, :n]
    return toxic, np.where(first, 0, joint)


def _explaining_features(hashed: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Choose features that clean documents lack: first all that a tenth of the
    toxic documents hold, then greedily the one that explains most of the toxic
    documents left. Words that merely come along with these are not chosen."""
    words, column = np.unique(hashed, return_inverse=True)
    once = np.unique(column.reshape(hashed.shape) * len(toxic) + owner)
    column, document = once // len(toxic), once % len(toxic)
    bad = toxic[document]
    clean_rate = np.bincount(column[~bad], minlength=len(words)) / max(1, (~toxic).sum())
    toxic_rate = np.bincount(column[bad], minlength=len(words)) / max(1, toxic.sum())
    able = (clean_rate <= MAX_CLEAN_RATE * toxic_rate)[column] & bad
    column, document = column[able], document[able]
    chosen = list(words[(toxic_rate >= COMMON_RATE) & (clean_rate <= MAX_CLEAN_RATE * toxic_rate)])
    left = ~np.isin(document, document[np.isin(words[column], chosen)])
    column, document = column[left], document[left]
    while len(column):
        counts = np.bincount(column)
        best = int(counts.argmax())
        if counts[best] < MIN_DOCUMENTS:
            break
        chosen.append(words[best])
        left = ~np.isin(document, document[column == best])
        column, document = column[left], document[left]
    return np.sort(np.array(chosen, np.uint64))


def _summary(toxic: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """What the document score sees: a constant, the most toxic word, and how
    many words are more likely toxic than not."""
    most = np.zeros(size)
    np.maximum.at(most, owner, toxic)
    return np.stack([np.ones(size), most, np.log1p(np.bincount(owner[toxic >= 0.5], minlength=size))])


def fit(sample: pa.Table) -> Field:
    """Fit the field on rows of ``text`` and ``label`` (1: toxic). Without any
    toxic row, or any clean one, every document gets the score of that label."""
    label = sample["label"].to_numpy().astype(bool) if sample.num_rows else np.zeros(0, bool)
    if not label.any() or label.all():
        return Field(np.zeros(0, np.uint64), np.array([-10.0]), np.zeros((2, 2)),
                     np.array([4.0 if len(label) and label.all() else -4.0, 0.0, 0.0]))
    hashed, owners, at = [], [], 0
    for chunk in sample["text"].chunks:
        for texts in text_slices(chunk, FIT_BYTES):
            _, _, owner, words = _words(texts)
            if len(owner):
                hashed.append(words)
                owners.append(owner + texts.first + at)
        at += len(chunk)
    lexicon = _explaining_features(np.concatenate(hashed, axis=1), np.concatenate(owners), label)
    features, counts = np.unique(np.concatenate(hashed, axis=1), return_counts=True)
    features = np.union1d(lexicon, features[np.argsort(-counts, kind="stable")[:FREQUENT_FEATURES]])
    size, words = len(features) + 1, sum(map(len, owners))
    count = lambda place, values: sum(np.bincount(row, values, size) for row in place)
    wanted, seen, parts = np.zeros(size), np.zeros((2, 2)), []
    for found, owner in zip(hashed, owners):
        tags = (_places(lexicon, found) < len(lexicon)).any(axis=0) & label[owner]
        place = _places(features, found).astype(np.int32)
        first = np.concatenate(([True], owner[1:] != owner[:-1]))
        wanted += count(place, tags)
        seen += [[(~first[1:] & (tags[:-1] == i) & (tags[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)]
        parts.append((place, first))
    del hashed

    weights, pairs = np.full(size, -1.0), np.zeros((2, 2))
    power, pair_power = np.full(size, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(STEPS):
        slope = wanted - SHRINK * words / size * weights
        pair_slope = seen - SHRINK * words * pairs
        for place, first in parts:
            toxic, joint = marginals(weights[place].sum(axis=0), pairs, first, with_pairs=True)
            slope -= count(place, toxic)
            pair_slope -= joint.sum(axis=2)
        power += slope ** 2
        pair_power += pair_slope ** 2
        weights += STEP_SIZE * slope / np.sqrt(power)
        pairs += STEP_SIZE * pair_slope / np.sqrt(pair_power)

    toxic = np.concatenate([marginals(weights[place].sum(axis=0), pairs, first)[0] for place, first in parts])
    seen_by = _summary(toxic, np.concatenate(owners), len(label))
    document = np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-document @ seen_by))
        curve = (seen_by * (chance * (1 - chance) + 1e-6)) @ seen_by.T + 1e-2 * np.eye(3)
        document += np.linalg.solve(curve, seen_by @ (label - chance) - 1e-2 * document)
    return Field(features, weights, pairs, document)


def _judge(column: pa.Array, field: Field) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each text, start and end of every toxic word, and how many each text has."""
    scores, spans, counts = [np.zeros(0)], [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
    for texts in text_slices(column):
        start, end, owner, hashed = _words(texts)
        toxic = np.zeros(0)
        if len(start):
            first = np.concatenate(([True], owner[1:] != owner[:-1]))
            scored = field.weights[_places(field.features, hashed)].sum(axis=0)
            toxic, _ = marginals(scored, field.pairs, first)
        size = len(texts.starts)
        scores.append(1 / (1 + np.exp(-field.document @ _summary(toxic, owner, size))))
        bad = np.flatnonzero(toxic >= 0.5)
        base = texts.starts[owner[bad]]
        spans.append(np.stack([start[bad] - base, end[bad] - base], axis=1))
        counts.append(np.bincount(owner[bad], minlength=size))
    return np.concatenate(scores), np.concatenate(spans), np.concatenate(counts)


def _tag(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans, counts = _judge(batch["text"], field)
            bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            place = spans.astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(place[:, 0]), pa.array(place[:, 1])], names=["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.ListArray.from_arrays(bounds, pairs)],
                names=["doc_id", "score", "spans"])
    return run


def toxicity(documents: DataFrame, field: Field) -> DataFrame:
    """Score every whole text and find its toxic words.

    Returns ``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and
    ``spans`` (byte offsets ``start`` and ``end`` of each word that is more likely
    toxic than not, in the UTF-8 text). NULL and empty texts are scored as texts
    without toxic words. Repeated rows are scored each; other columns are ignored.
    """
    return documents.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        _tag(field), "doc_id long, score double, spans array<struct<start:int,end:int>>")


def fit_from_labels(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Field:
    """Fit on at most ``per_label`` toxic and as many clean documents outside the
    held-out fifth."""
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return fit_on_sample(documents.select("doc_id", "text"), known, per_label, fit)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, decision and toxic spans of every row of ``documents``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    field = fit_from_labels(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity(documents, field).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def without_toxic(documents: DataFrame, field: Field) -> DataFrame:
    """The rows of ``documents`` whose text scores below 0.5, with all their columns.

    Each row is judged by its own text, so NULL and repeated ids don't matter, and
    the rows stay where they are: nothing is shuffled. NULL and empty texts are
    scored as texts without toxic words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch["text"], field)[0] < 0.5))

    return documents.mapInArrow(run, documents.schema)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: drop the documents that score 0.5 or more."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return without_toxic(docs, fit_from_labels(documents, spark.read.parquet(f"{root}/labels.parquet")))
