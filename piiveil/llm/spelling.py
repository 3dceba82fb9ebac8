"""Group spelling variants: words that differ by one character.

Words are cut into grams of variable length. A dictionary holds the frequent grams; a
gram of a word grows until it isn't frequent or has the greatest length, so every gram
says much about its word. One edit touches only some of a word's grams, and how many at
most is known for each word. Two words one edit apart therefore share one of their
rarest grams, taken in one order and one more than an edit can touch. Only lists of
those grams are merged, and every pair found is compared in full.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piiveil.llm.groups import stored
from piiveil.llm.text_spans import mix

SHORTEST_GRAM = 2
LONGEST_GRAM = 5
DICTIONARY_GRAMS = 1 << 18
LETTERS = "([A-Za-zÀ-ÿ]+)"
_START, _END = 1, 2


def text_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``word``: one row for every run of Latin letters, with A-Z in lower case.

    Texts that are NULL or have no letters give no rows."""
    run = documents.withColumn("word", F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), 0)))
    plain = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return run.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(plain))


def _grams(words: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """The characters of all words in a row, each word between two marks.

    Returns where each word starts, with the end at the last, how many characters are
    left in the word at each place, and for each length the hash of the gram there."""
    texts = words.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    joined = (chr(_END) + chr(_START)).join(["", *texts, ""])[1:-1]
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    left = np.repeat(bounds[1:], sizes) - np.arange(len(codes))
    hashed, grams = codes, {}
    for length in range(2, longest + 1):
        longer = np.zeros(len(codes), np.uint64)
        longer[:len(codes) - length + 1] = mix(hashed[:len(codes) - length + 1] * np.uint64(31)
                                              + codes[length - 1:])
        hashed = grams[length] = longer
    return bounds, left, grams


def _gram_counts(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, left, grams = _grams(batch["word"], longest)
            for length, hashed in grams.items():
                gram, count = np.unique(hashed[left >= length], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(count)], names=["gram", "n"])
    return run


def _frequent_grams(words: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the frequent grams, sorted by hash.

    Of each length, a gram is frequent if it stands at more than one in
    ``DICTIONARY_GRAMS`` places. So there are never more than that of each length."""
    counts = words.mapInArrow(_gram_counts(longest), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    found = counts.where(F.col("n") > max(1, places // DICTIONARY_GRAMS)).toArrow()
    gram, n = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(gram)
    return gram[order], n[order]


def _frequency(hashed: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each gram occurs; 0 for grams outside the dictionary."""
    if not len(frequent):
        return np.zeros(len(hashed), np.int64)
    at = np.minimum(np.searchsorted(frequent, hashed), len(frequent) - 1)
    return np.where(frequent[at] == hashed, counts[at], 0)


def _rarest_grams(frequent: np.ndarray, counts: np.ndarray, longest: int):
    """For each word, its rarest grams: one more than a single edit can touch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bounds, left, grams = _grams(batch["word"], longest)
            place = np.flatnonzero(left >= SHORTEST_GRAM)
            size = np.full(len(place), SHORTEST_GRAM)
            gram = grams[SHORTEST_GRAM][place]
            often = _frequency(gram, frequent, counts)
            for length in range(SHORTEST_GRAM + 1, longest + 1):
                grow = np.flatnonzero((size == length - 1) & (often > 0) & (left[place] >= length))
                size[grow], gram[grow] = length, grams[length][place[grow]]
                often[grow] = _frequency(gram[grow], frequent, counts)
            edges = np.bincount(place, minlength=len(left) + 1) - np.bincount(place + size, minlength=len(left) + 1)
            touched = np.cumsum(edges)[:-1]
            touched[bounds[:-1]] = touched[bounds[1:] - 1] = 0
            most = np.maximum.reduceat(touched, bounds[:-1])

            word = np.searchsorted(bounds, place, side="right") - 1
            order = np.lexsort((place, gram, often, word))
            first = np.searchsorted(word, np.arange(batch.num_rows))
            chosen = order[np.arange(len(order)) - first[word[order]] <= most[word[order]]]
            rows = pa.array(word[chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[chosen].view(np.int64)), batch["word"].take(rows), batch["n"].take(rows),
                 pa.array((place - bounds[word])[chosen], pa.int32()), pa.array(left[place][chosen], pa.int32())],
                names=["gram", "word", "n", "before", "after"])
    return run


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``(word, near, near_n)`` for all words one inserted, deleted or replaced
    character apart, each pair in both directions. No word is shorter than ``shortest``."""
    longest = min(LONGEST_GRAM, shortest)
    frequent, counts = _frequent_grams(words, longest)
    lists = stored(words.mapInArrow(_rarest_grams(frequent, counts, longest),
                                    "gram long, word string, n long, before int, after int"))
    other = lists.select("gram", *[F.col(c).alias(f"near_{c}") for c in ("word", "n", "before", "after")])
    # A gram that the edit leaves alone keeps its distance from the start or from the end.
    same_place = (F.col("before") == F.col("near_before")) | (F.col("after") == F.col("near_after"))
    sizes = F.abs(F.col("before") + F.col("after") - F.col("near_before") - F.col("near_after")) <= 1
    pairs = lists.join(other, "gram").where((F.col("word") < F.col("near_word")) & same_place & sizes).where(
        F.levenshtein("word", "near_word", 1) == 1)
    both = F.explode(F.array(F.struct("word", F.col("near_word").alias("near"), F.col("near_n").alias("near_n")),
                             F.struct(F.col("near_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").repartition("word").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word on the way from each word to its form, that
    form's form and so on. Every round doubles the distance covered."""
    ways = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not jumped.where("moved").take(1):
            return ways
        ways = jumped.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Find for every word the spelling it is a variant of.

    ``words`` has one row per ``word`` with its number of occurrences ``n``. Of these,
    words of at least ``shortest`` characters (2 or more) and ``least`` occurrences take
    part. Two words are near if they differ by exactly one inserted, deleted or replaced
    character. The form of a word is its most frequent near word (of several, the first
    in code-point order), if that occurs at least twice as often as the word itself.

    Returns ``word``, ``form`` (or NULL), ``root`` (where following forms ends; the word
    itself without a form), ``n``, ``n_near`` (number of near words) and ``form_n`` (the
    form's occurrences, or NULL). Repeated rows of a word are added up, a NULL word or
    number is left out, an empty table gives an empty result, and further columns are
    ignored.
    """
    if shortest < SHORTEST_GRAM:
        raise ValueError(f"words need at least {SHORTEST_GRAM} characters")
    known = stored(words.where((F.length("word") >= shortest) & F.col("n").isNotNull()).groupBy("word").agg(
        F.sum("n").cast("long").alias("n")).where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(known, shortest).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    judged = stored(known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
