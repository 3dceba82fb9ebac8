"""Sketch-based profiles against exact brute force on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from piiveil.jobs import discovery
from piiveil.functions.pii import EMAIL_PATTERN
from piiveil.sources.database import load_database

import re


@pytest.fixture(scope="module")
def db(spark, sf001):
    tables = load_database(spark, sf001)
    return {n: df.toPandas() for n, df in tables.items()}


def test_distinct_estimate_within_five_percent(spark, sf001, db):
    got = discovery.column_distinct_estimate(spark, sf001).collect()
    assert len(got) == sum(len(df.columns) for df in db.values())
    for r in got:
        s = db[r.table_name][r.column_name]
        exact = s.dropna().astype(str).nunique()
        assert r.n_rows == len(s)
        if exact == 0:
            assert r.approx_distinct == 0
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_frequent_values_bounds(spark, sf001, db):
    got = {(r.table_name, r.column_name, r.value): r.approx_count
           for r in discovery.column_top_values_approx(spark, sf001).collect()}
    for t, df in db.items():
        for c in df.columns:
            if df[c].dtype != object or not all(isinstance(v, str) for v in df[c].dropna()):
                continue
            vals = df[c].dropna()
            n = len(vals)
            for v, cnt in Counter(vals).items():
                if cnt > 0.02 * n:
                    assert (t, c, v) in got
                if (t, c, v) in got:
                    assert cnt >= 0.005 * n
                    assert abs(got[(t, c, v)] - cnt) <= 0.005 * n


def test_length_quantiles_rank_bounds(spark, sf001, db):
    for r in discovery.text_length_quantiles(spark, sf001).collect():
        lens = sorted(len(v) for v in db[r.table_name][r.column_name].dropna())
        n = len(lens)
        if n == 0:
            assert r.p50 is None
            continue
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = max(0, math.floor((q - 0.01) * n) - 1), min(n - 1, math.ceil((q + 0.01) * n))
            assert val in lens[lo:hi + 1]


def test_hit_rate_sample_within_one_point(spark, sf001, db):
    pat = re.compile(EMAIL_PATTERN)
    for r in discovery.pii_hit_rate_sample(spark, sf001).collect():
        vals = db[r.table_name][r.column_name].dropna()
        exact = (sum(1 for v in vals if pat.search(v)) / len(vals)) if len(vals) else 0.0
        assert abs(r.est_share - exact) <= 0.01


def test_stats_profile_exact(spark, sf001, db):
    for r in discovery.column_stats_profile(spark, sf001).collect():
        s = db[r.table_name][r.column_name]
        assert r.n_rows == len(s) and r.n_nulls == int(s.isna().sum())
        nn = s.dropna()
        if len(nn) and all(isinstance(v, str) for v in nn):
            assert r.n_distinct == nn.nunique()
            assert (r.min_length, r.max_length) == (nn.str.len().min(), nn.str.len().max())
