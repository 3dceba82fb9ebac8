"""Language identification with sparse multinomial logistic regression.

A text is the TF-IDF vector of its character n-grams: their share of the text times
the inverse document frequency, counted over all documents that may be learned from.
The weights are trained with follow-the-regularised-leader and both an absolute and
a squared penalty, so most stay zero, and one temperature fitted on rows kept apart
turns the outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.llm.samples import fit_on_sample, held_out
from piiveil.llm.text_spans import Texts, characters, text_slices

ORDERS = (1, 2, 3)
BITS = 16
SAMPLE_PER_LANGUAGE = 1500
PASSES = 2
RATE, SMOOTH, ABSOLUTE, SQUARED = 0.5, 1.0, 0.02, 0.01
SCALE = 10.0
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hashed n-grams of all texts and the text of each. An
    n-gram never reaches into the next text."""
    code, bounds = characters(texts)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for order in ORDERS:
        if len(code) < order:
            continue
        hashed = np.full(len(code) - order + 1, order, np.uint32)
        for k in range(order):
            hashed = (hashed ^ code[k:k + len(hashed)]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
        inside = owner[:len(hashed)] == owner[order - 1:]
        yield (hashed >> np.uint32(32 - BITS))[inside], owner[:len(hashed)][inside]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many texts hold each n-gram, and at place -1 how many texts."""
    total, count = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        count += batch.num_rows
        for texts in text_slices(batch["text"]):
            parts = [(hashed, np.searchsorted(owner, np.arange(len(texts.starts) + 1)))
                     for hashed, owner in _grams(texts)]
            for i in range(len(texts.starts)):
                seen = np.zeros(1 << BITS, bool)
                for hashed, at in parts:
                    seen[hashed[at[i]:at[i + 1]]] = True
                total += seen
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(held, -1).astype(np.int32)), pa.array(np.append(total[held], count))],
        names=["gram", "documents"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every hashed n-gram over all ``texts``."""
    counted = texts.select("text").mapInArrow(_document_counts, "gram int, documents long").groupBy("gram").agg(
        F.sum("documents").alias("documents")).toArrow()
    gram, documents = counted["gram"].to_numpy(), counted["documents"].to_numpy()
    total = documents[gram < 0].sum()
    held = np.zeros(1 << BITS)
    held[gram[gram >= 0]] = documents[gram >= 0]
    return np.log((1 + total) / (1 + held)) + 1


def _vectors(column: pa.ChunkedArray, inverse: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse TF-IDF vector (places, values) of every text."""
    out = []
    for chunk in column.chunks:
        for texts in text_slices(chunk):
            parts = list(_grams(texts))
            for i in range(len(texts.starts)):
                mine = [hashed[slice(*np.searchsorted(owner, (i, i + 1)))] for hashed, owner in parts]
                place, count = np.unique(np.concatenate([np.zeros(0, np.uint32), *mine]), return_counts=True)
                out.append((place, SCALE * count * inverse[place] / max(1, count.sum())))
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(sample: pa.Table, inverse: np.ndarray) -> Model:
    """Fit on rows of ``text`` and ``label``. Every fifth row only sets the temperature."""
    labels = np.array(sample["label"].to_pylist(), dtype=object)
    languages = sorted(set(labels))
    if not languages:
        return Model([UNKNOWN], np.zeros((1 << BITS, 1), np.float32), np.zeros(1), 1.0)
    wanted = np.searchsorted(np.array(languages, dtype=object), labels)
    vectors = _vectors(sample["text"], inverse)
    apart = np.arange(len(labels)) % 5 == 4
    lean, power = np.zeros(((1 << BITS) + 1, len(languages))), np.zeros(((1 << BITS) + 1, len(languages)))

    def weights(place: np.ndarray) -> np.ndarray:
        z = lean[place]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - ABSOLUTE, 0)
        return -shrunk / ((SMOOTH + np.sqrt(power[place])) / RATE + SQUARED)

    for _ in range(PASSES):
        for row in np.flatnonzero(~apart):
            place, value = np.append(vectors[row][0], 1 << BITS), np.append(vectors[row][1], 1.0)
            now = weights(place)
            error = _softmax(value @ now)
            error[wanted[row]] -= 1
            slope = value[:, None] * error
            lean[place] += slope - (np.sqrt(power[place] + slope ** 2) - np.sqrt(power[place])) / RATE * now
            power[place] += slope ** 2
    final = weights(np.arange((1 << BITS) + 1))

    temperature = 1.0
    if apart.any():
        logits = np.stack([value @ final[place] + final[-1] for place, value in
                           (vectors[row] for row in np.flatnonzero(apart))])
        right = wanted[apart]
        choices = np.geomspace(0.05, 20, 60)
        losses = [-np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean() for t in choices]
        temperature = float(choices[int(np.argmin(losses))])
    return Model(languages, (final[:-1] * SCALE * inverse[:, None]).astype(np.float32), final[-1], temperature)


def _predict(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for texts in text_slices(batch["text"]):
                size = len(texts.starts)
                total, count = np.zeros((size, len(model.languages))), np.zeros(size)
                for hashed, owner in _grams(texts):
                    if not len(owner):
                        continue
                    start = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
                    for k in range(len(model.languages)):
                        total[owner[start], k] += np.add.reduceat(model.weights[:, k][hashed], start)
                    count[owner[start]] += np.diff(np.append(start, len(owner)))
                chance = _softmax((total / np.maximum(count, 1)[:, None] + model.offsets) / model.temperature)
                languages.append(chance.argmax(axis=1))
                scores.append(chance.max(axis=1))
            names = pa.array(model.languages, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], names.take(pa.array(np.concatenate(languages))), pa.array(np.concatenate(scores))],
                names=["doc_id", "lang_pred", "score"])
    return run


def identify_language(documents: DataFrame, model: Model) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (probability of that language).
    A NULL text, or one without a letter, is ``und`` with a score of 0. Repeated
    rows are predicted each; other columns are ignored.
    """
    predicted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double")
    unknown = documents.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return predicted.unionByName(unknown)


def fit_from_documents(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit on at most ``per_language`` documents of each language outside the
    held-out fifth; document frequencies cover all documents outside it."""
    open_rows = documents.where(~held_out())
    inverse = inverse_frequencies(open_rows)
    return fit_on_sample(documents.select("doc_id", "text"),
                         open_rows.select("doc_id", F.col("lang").alias("label")), per_language,
                         lambda sample: fit(sample, inverse))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return identify_language(documents, fit_from_documents(documents)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
