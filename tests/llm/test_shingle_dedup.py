"""Near-duplicate documents against all pairs of full shingle sets."""

import random
import re

from piiveil.llm import shingle_dedup
from piiveil.llm.shingle_dedup import keep_one_of_each_group, near_duplicate_documents

SCHEMA = "doc_id long, text string, component_id int"


def made_up_documents(seed: int) -> list[tuple]:
    """Texts of invented words: copies with few and many changes, a passage that
    many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(word() for _ in range(60)) for _ in range(40)]
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t"), None, "", " \n ", "one", "One", "one two", "a b c d e"]
    rng.shuffle(texts)
    return [(i, t, 0) for i, t in enumerate(texts)]


def brute_force(rows: list[tuple]) -> dict[int, tuple]:
    sets = {}
    for i, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    lowest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    low = min(lowest[i], lowest[j])
                    changed = changed or lowest[i] != lowest[j]
                    lowest[i] = lowest[j] = low
    return {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in sets}


def found(spark, rows):
    result = near_duplicate_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result}


def test_groups_match_all_pairs(spark):
    rows = made_up_documents(1)
    assert found(spark, rows) == brute_force(rows)


def test_clusters_split_into_tiles_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(shingle_dedup, "TILE_DOCUMENTS", 4)
    rows = made_up_documents(2)
    assert found(spark, rows) == brute_force(rows)


def test_stage_drops_copies_from_four_fifths_on(spark):
    rows = []
    for i in range(60):
        words = [f"w{i}x{k}" for k in range(9)]
        rows += [(2 * i, " ".join(words), 0), (2 * i + 1, " ".join(words[:8]), 0)]
    long = [f"long{k}" for k in range(104)]
    rows += [(500, " ".join(long), 0), (501, " ".join(long[:86]), 0), (502, " ".join(long[:80]), 0)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 120, 2), 500]


def test_stage_keeps_one_row_of_copies_with_one_id_or_none(spark):
    a, b = ("%s one two three four five six" % w for w in "ab")
    rows = [(1, a, 0), (1, a, 0), (None, a, 0), (None, b, 0), (None, b, 0)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, b), (1, a)]


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_rows_with_one_id_or_none_count_on_their_own(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven", "a b c d e f g")
    rows = [(7, a, 0), (None, a, 0), (3, b, 0), (3, c, 0), (5, c, 0), (None, "x y z", 0), (None, "x y z", 0)]
    found = near_duplicate_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0, r.component_id or 0, r.kept) for r in found)) == [
        (0, 0, True), (0, 0, True), (0, 7, False), (3, 3, True), (3, 3, True), (5, 3, False), (7, 7, True)]


def test_no_table_of_documents_is_broadcast(spark):
    rows = [(k, f"these six words stand in {k // 2}") for k in range(20)]
    found = near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_last_step_does_not_search_again(spark):
    docs = spark.createDataFrame([(i, f"one two three four five six seven {i // 2}") for i in range(6)], "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
