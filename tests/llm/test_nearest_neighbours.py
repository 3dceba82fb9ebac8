"""Nearest neighbours against sorting all cosines."""

import numpy as np

from piiveil.llm.nearest_neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.standard_normal((300, 8)).astype("float32")]
    vectors[100:160] = [vectors[3]] * 60
    vectors += [None, [0.0] * 8, [float("inf")] * 8, [None] * 8, []]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_vectors(table.where("vec_id % 10 = 0"), table, 5).collect()

    units = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:300])}
    for query in range(0, 300, 10):
        expected = sorted((-round(float(units[query] @ units[j]), 12), j) for j in units if j != query)[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[1] for r in got] == [j for _, j in expected]
        assert np.allclose([r[2] for r in got], [-s for s, _ in expected], atol=1e-12)
    assert {r.query_id for r in found} == set(range(0, 300, 10))


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [1.0, 0.0, 0.0], "")], SCHEMA)
    found = nearest_vectors(table, table, 5).collect()
    assert sorted((r.query_id, r.vec_id, r.rank) for r in found) == [(0, 1, 1), (1, 0, 1)]
    assert nearest_vectors(table.limit(0), table, 5).count() == 0


def test_repeated_ids_are_listed_once_and_missing_ids_never(spark):
    rows = [(0, [1.0, 0.0])] * 9 + [(None, [1.0, 0.0])] + [(1, [1.0, 0.1])] * 9 + [(2, [1.0, 0.3]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, "") for r in rows], SCHEMA).repartition(3)
    found = nearest_vectors(table.where("vec_id = 0"), table, 2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2)]
    assert abs(max(r.score for r in found if r.vec_id == 2) - 1 / 1.09 ** 0.5) < 1e-7
