"""Languages made up from different letters."""

import random

from piiveil.llm.language_id import fit_from_documents, identify_language

SCHEMA = "doc_id long, text string, lang string, score int"
LETTERS = {"xa": "abcdei", "xb": "aeiouß", "xc": "дежзик"}


def made_up(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(size):
        lang = sorted(LETTERS)[i % 3]
        words = ["".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join(words), lang if i % 11 else None, 0))
    return rows


def test_fresh_documents_and_odd_texts(spark):
    model = fit_from_documents(spark.createDataFrame(made_up(1, 400), SCHEMA))
    assert model.languages == sorted(LETTERS)
    fresh = made_up(2, 300)
    odd = [(1000, None, "xa", 0), (1001, "", "xa", 0), (1002, "12 !?\n", "xa", 0), (1003, "д", None, 0)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(fresh + odd, SCHEMA), model).collect()}
    right = [found[i].lang_pred == sorted(LETTERS)[i % 3] for i, *_ in fresh]
    assert sum(right) >= 0.98 * len(right) and len(found) == len(fresh) + len(odd)
    assert [found[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "xc"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert identify_language(empty, fit_from_documents(empty)).count() == 0
