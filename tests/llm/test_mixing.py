"""Mixing against the stated targets, with hand-made sources."""

from collections import defaultdict

import pytest

from piiveil.llm.mixing import mix_sources, repeat_to_targets, schedule, source_targets

SCHEMA = "doc_id long, text string, source string, size int"


def expected_targets(sizes: dict) -> dict:
    """Split 150% of all words by weight, again and again, until none exceeds twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    fixed = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(fixed.values())
        open_ = [s for s in order if s not in fixed]
        aim = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if aim[s] > 2 * sizes[s]]
        if not over:
            return fixed | aim
        fixed |= {s: 2.0 * sizes[s] for s in over}


@pytest.mark.parametrize("block", [7, 1024])
def test_targets_are_met_and_nothing_repeats_more_than_twice(spark, block):
    counts = {"a": 300, "b": 12, "é": 80, "z": 1, None: 40, "c": 3}
    rows = [(s, n % 17) for s, k in counts.items() for n in range(k)]
    table = spark.createDataFrame([(i, None if i == 5 else "wörd\n " * n, s, 9) for i, (s, n) in enumerate(rows)], SCHEMA)
    sizes, taken, parts = defaultdict(int), defaultdict(int), defaultdict(int)
    found = mix_sources(table, block).collect()
    whole = {r.doc_id: r for r in found}
    assert len(whole) == len(rows)
    for r in whole.values():
        sizes[r.source] += r.size
    for r in found:
        taken[r.source] += r.words
        parts[r.doc_id] += r.words
    for source, target in expected_targets(sizes).items():
        assert abs(taken[source] - target) <= 1
        assert all(abs(r.target - target) < 1e-6 for r in found if r.source == source)
    assert all(n <= 2 * whole[i].size for i, n in parts.items())
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(table, block).collect()))


def test_every_stretch_of_the_schedule_has_the_target_shares(spark):
    sized = spark.createDataFrame([("a", 50000), ("b", 50000), ("c", 50000)], "source string, size long")
    targets = source_targets(sized)
    share = {r.number: r.high - r.low for r in targets.collect()}
    slots = [r.number for r in schedule(targets, 100).where("slot is not null").orderBy("slot").collect()]
    for at in range(0, 2000, 200):
        part = slots[at:at + 200]
        assert all(abs(part.count(n) / 200 - s) < 0.05 for n, s in share.items())


def test_rows_with_one_id_or_none_are_taken_on_their_own(spark):
    rows = [(i, "a b c d", "s", 0) for i in (1, 1, None, None)]
    taken = repeat_to_targets(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert taken.count() == 6


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
