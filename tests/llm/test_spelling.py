"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from piiveil.llm.spelling import spelling_variants, text_words

SCHEMA = "word string, n long, form string, gram long"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def _brute_force(counts: dict[str, int], shortest: int, least: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return out


def _found(rows) -> set[tuple]:
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


# Few letters and repeated syllables give every word many near words and equal grams.
@pytest.mark.parametrize("letters,shortest,lengths", [
    (["an", "a", "n"], 5, (2, 7)), (list("abcdefgh"), 5, (4, 7)), (["ß", "é", "😀", "a"], 5, (4, 7)),
    (list("ab"), 2, (1, 6)), (list("abc"), 3, (2, 6))])
def test_variants_match_brute_force(spark, letters, shortest, lengths):
    dice = random.Random(len(letters) + shortest)
    counts = Counter()
    for _ in range(900):
        counts["".join(dice.choices(letters, k=dice.randint(*lengths)))] += int(1 / (dice.random() + 0.001)) + 1
    rows = spark.createDataFrame([(w, n, "clash", 1) for w, n in counts.items()], SCHEMA).repartition(3)
    found = spelling_variants(rows, shortest)
    assert found.count() == len(_found(found))
    assert _found(found) == _brute_force(counts, shortest, 3)


def test_long_chain_of_forms_and_very_long_words(spark):
    chain = {"a" * (5 + i): 3 * 2 ** i for i in range(20)}
    long = {"x" * 50_000: 9, "x" * 49_999 + "y": 3, "x" * 49_998 + "yy": 3}
    rows = spark.createDataFrame([(w, n, None, None) for w, n in {**chain, **long}.items()], SCHEMA)
    assert _found(spelling_variants(rows)) == _brute_force({**chain, **long}, 5, 3)


def test_repeated_and_missing_words(spark):
    rows = [("words", 2, None, 1), ("words", 2, None, 1), (None, 9, None, 1), ("wards", None, None, 1), ("word", 9, None, 1)]
    assert _found(spelling_variants(spark.createDataFrame(rows, SCHEMA))) == {("words", None, "words", 4, 0, None)}
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_of_texts(spark):
    texts = [(1, "Été d'ÉTÉ, x2Y ÷ naïve", "w"), (2, None, "w"), (3, "", "w"), (4, "12 - 34", "w"), (5, "Ab " * 100_000, "w")]
    words = text_words(spark.createDataFrame(texts, "doc_id long, text string, word string"))
    found = Counter((r.doc_id, r.word) for r in words.select("doc_id", "word").collect())
    assert found == {(1, "Été"): 1, (1, "d"): 1, (1, "ÉtÉ"): 1, (1, "x"): 1, (1, "y"): 1, (1, "÷"): 1, (1, "naïve"): 1,
                     (5, "ab"): 100_000}
