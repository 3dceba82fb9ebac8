"""Toxic words in made-up texts; the two toxic words are invented."""

import itertools
import random

import numpy as np
import pyarrow as pa

from piiveil.llm.toxicity import fit, fit_from_labels, marginals, toxicity, without_toxic

SCHEMA = "doc_id long, text string, score string"


def made_up(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(200)]
    rows = []
    for i in range(size):
        text = [rng.choice(words) for _ in range(rng.randint(3, 80))]
        if i % 4 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["Grumbol", "zorkify"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    pairs = rng.normal(size=(2, 2))
    texts = [rng.normal(size=n) for n in (1, 4, 7, 2)]
    first = np.concatenate([[True] + [False] * (len(t) - 1) for t in texts])
    toxic, joint = marginals(np.concatenate(texts), pairs, first, with_pairs=True)
    expected = []
    for scores in texts:
        total, ones = 0.0, np.zeros(len(scores))
        for tags in itertools.product((0, 1), repeat=len(scores)):
            weight = np.exp(np.dot(tags, scores) + sum(pairs[a, b] for a, b in zip(tags, tags[1:])))
            total, ones = total + weight, ones + weight * np.array(tags)
        expected.extend(ones / total)
    assert np.allclose(toxic, expected)
    assert np.allclose(joint.sum(axis=(0, 1)), ~first) and np.allclose(joint[:, 1].sum(axis=0)[~first], toxic[~first])


def test_held_out_documents_and_spans(spark):
    rows = made_up(1, 600)
    documents = spark.createDataFrame([(i, t, "") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    field = fit_from_labels(documents, labels)
    odd = [(10_000, None, ""), (10_001, "", ""), (10_002, "! 7 \n", ""), (10_003, "é " * 50_000 + "GRUMBOL", "")]
    fresh = made_up(2, 300)
    found = {r.doc_id: r for r in toxicity(spark.createDataFrame([(i, t, "") for i, t, _ in fresh] + odd, SCHEMA), field).collect()}
    assert all((found[i].score >= 0.5) == bool(toxic) for i, _, toxic in fresh)
    for i, text, toxic in fresh:
        assert [text.encode()[s.start:s.end].decode().lower() in ("grumbol", "zorkify") for s in found[i].spans] == [True] * toxic
    assert [found[i].score >= 0.5 for i in range(10_000, 10_004)] == [False, False, False, True]

    repeated = [(None, "zorkify now", "a"), (7, "zorkify", "b"), (7, "calm", None), (7, "calm", None), (None, None, "c")]
    kept = without_toxic(spark.createDataFrame(repeated, SCHEMA), field).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(repeated[2:], key=repr)


def test_without_labels_nothing_is_toxic(spark):
    empty = spark.createDataFrame([], SCHEMA)
    field = fit_from_labels(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity(spark.createDataFrame([(1, "a b", "")], SCHEMA), field).first().score < 0.5
    assert toxicity(empty, field).count() == 0 and without_toxic(empty, field).count() == 0
    assert fit(pa.table({"text": ["a"], "label": [1]})).document[0] > 0
