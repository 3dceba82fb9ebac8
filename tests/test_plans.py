"""Physical plan checks: one scan per profiled table, no Python evaluation,
no cartesian products, filters pushed to the scan."""

from __future__ import annotations

import re

import pytest

from piiveil.jobs import common, discovery, erasure, masking
from piiveil.plans.engine import mask_update, stage


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_sheet_scans_each_pending_table_once(spark, sf001):
    p = plan_of(discovery.pii_review_sheet(spark, sf001))
    scans = re.findall(r"FileScan parquet [^\[]*\[[^\]]*\][^\n]*Location: [^\n]*?(\w+)\.parquet", p)
    pending = [r.table_name for r in discovery.tables_pending_review(spark, sf001).collect()]
    assert sorted(scans) == sorted(pending)


@pytest.mark.parametrize("job", [
    discovery.pii_review_sheet, discovery.pii_pattern_scan, discovery.column_stats_profile,
    discovery.column_distinct_estimate,
     erasure.erasure_subject_locator,
    erasure.pii_email_overlap, masking.masking_batch_dry_run, masking.rule_reached_rows])
def test_no_python_and_no_cartesian(spark, sf001, job):
    p = plan_of(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "NestedLoopJoin"):
        assert bad not in p


def test_rule_updates_are_equi_joins_with_pushed_filters(spark, sf001):
    tables = common.database(spark, sf001)
    for rule in common.rules(spark, sf001):
        p = plan_of(mask_update(tables[rule.table], stage(tables, rule), rule))
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p
    p = plan_of(masking.rule_dry_run_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,open)" in p


def test_cells_are_shuffled_before_they_are_counted_by_value(spark, sf001):
    """No task that reads a table holds all of its distinct cells."""
    p = plan_of(discovery.column_stats_profile(spark, sf001))
    shuffled = p.index("REPARTITION_BY_NUM")
    assert "value#" not in "".join(re.findall(r"HashAggregate\(keys=\[[^\]]*\]", p[shuffled:]))
