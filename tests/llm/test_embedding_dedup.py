"""Near-duplicate embeddings against all pairs compared directly."""

import numpy as np

from piiveil.llm import embedding_dedup
from piiveil.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def made_up_vectors(seed: int = 3) -> list[tuple]:
    """Groups of close vectors, exact copies and vectors that link with nothing."""
    rng = np.random.default_rng(seed)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        for _ in range(12):
            rows.append((centre + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.4])).astype("float32"))
    rows += [rows[5]] * 40
    rows = [[float(x) for x in v] for v in rows]
    rows += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    order = rng.permutation(len(rows))
    return [(int(i), rows[k], 1, "other") for i, k in enumerate(order)]


def brute_force(rows: list[tuple], threshold: float) -> dict[int, tuple]:
    def direction(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, dtype=np.float64) / np.linalg.norm(np.array(v, dtype=np.float64))
    units = {r[0]: direction(r[1]) for r in rows}
    near = {i: [j for j in units if j != i and units[i] is not None and units[j] is not None
                and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold] for i in units}
    lowest = {i: i for i in near}
    changed = True
    while changed:
        changed = False
        for i, js in near.items():
            low = min([lowest[i], *(lowest[j] for j in js)])
            changed, lowest[i] = changed or low != lowest[i], low
    return {i: (len(near[i]), lowest[i], i == lowest[i]) for i in near}


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 2048)
    rows = made_up_vectors()
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute_force(rows, 0.95)


def test_large_buckets_split_into_tiles_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 7)
    rows = made_up_vectors(4)
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute_force(rows, 0.95)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_with_one_id_or_none_count_on_their_own(spark):
    a, near, b, c = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(7, a), (None, near), (None, near), (3, a), (3, b), (5, b), (None, c), (None, c)]
    found = near_duplicate_vectors(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 1, 0, True), (0, 1, 0, True), (0, 3, 3, False), (0, 3, 3, False),
        (3, 1, 3, True), (3, 3, 3, True), (5, 1, 3, False), (7, 3, 3, False)]


def test_long_vectors(spark):
    long = [float(k % 7 - 3) for k in range(20000)]
    found = near_duplicate_vectors(spark.createDataFrame([(1, long, 1, ""), (2, long[:-1] + [9.0], 1, "")], SCHEMA))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [(1, 1, 1), (2, 1, 1)]
