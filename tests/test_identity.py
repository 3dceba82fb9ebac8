"""Person clusters against a brute-force union-find."""

from __future__ import annotations

import random

import pytest

from piiveil.jobs import erasure
from piiveil.operators import identity_graph
from piiveil.operators.components import connected_components
from piiveil.operators.identity_graph import pairs_in_clusters
from piiveil.sources.database import load_database


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("n", [75, 400])
def test_long_chain_with_small_nodes_at_both_ends_settles(spark, n):
    order = [0, *range(2, n), 1]
    edges = spark.createDataFrame([*zip(order, order[1:]), (n, n)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(n), 0), n: n}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges = spark.createDataFrame([*pairs, (None, 4), (5, None)], "src long, dst long")
    nodes = {x for pair in pairs for x in pair}
    assert {r.node: r.component for r in connected_components(edges).collect()} == union_find(pairs, nodes)


def _norm_email(v):
    if v is None:
        return None
    v = v.strip(" ").lower()
    return v if v and "@" in v else None


def _norm_phone(v):
    if v is None:
        return None
    d = "".join(ch for ch in v if "0" <= ch <= "9")
    return d or None


def test_clusters_match_union_find(spark, sf001):
    t = load_database(spark, sf001)
    pairs, nodes = [], set()
    for name, e, p in (("properties", "owner_email", "owner_phone"),
                       ("property_contacts", "email", "phone"),
                       ("erasure_requests", "subject_email", "subject_phone")):
        for r in t[name].select(e, p).collect():
            a = _norm_email(r[0])
            b = _norm_phone(r[1])
            a = f"email:{a}" if a else None
            b = f"phone:{b}" if b else None
            nodes.update(x for x in (a, b) if x)
            if a and b:
                pairs.append((a, b))
    want = union_find(pairs, nodes)
    got = {f"{r.kind}:{r.value}": r.cluster for r in erasure.identity_clusters(spark, sf001).collect()}
    assert got == want


def test_pairs_in_clusters_come_once(spark):
    members = [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "b")]
    others = [(7, "a"), (7, "b"), (8, "b"), (None, "a"), (9, "c")]
    got = pairs_in_clusters(spark.createDataFrame(members, "m long, cluster string"),
                            spark.createDataFrame(others, "o long, cluster string"))
    want = {(m, o) for m, c in members for o, d in others if c == d}
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_only_shared_identifiers_are_linked(spark, monkeypatch):
    """Rows that share nothing are clusters without any search for links."""
    seen = []

    def counted(edges, *ends):
        seen.append(edges.count())
        return connected_components(edges, *ends)

    monkeypatch.setattr(identity_graph, "connected_components", counted)
    rows = [(f"p{k}@example.org", f"+{k}") for k in range(1, 6)] + [("p1@example.org", "+9"), ("none", None)]
    found = identity_graph.identity_clusters([(spark.createDataFrame(rows, "e string, p string"), "e", "p")]).collect()
    assert seen == [1]
    assert {r.value for r in found if r.cluster == "email:p1@example.org"} == {"p1@example.org", "1", "9"}
    assert len(found) == 11
