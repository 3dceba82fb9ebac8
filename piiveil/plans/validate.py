"""Checking rules before any run.

Every check uses Spark's analyser on the real table schemas: a rule's
expressions are resolved against the aliased tables exactly as a run would
resolve them, but nothing is executed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piiveil.plans.rules import Rule

VALIDATION_SCHEMA = T.StructType([
    T.StructField("plan_name", T.StringType(), True),
    T.StructField("rule_index", T.IntegerType(), True),
    T.StructField("is_valid", T.BooleanType(), False),
    T.StructField("reasons", T.ArrayType(T.StringType(), False), False),
])


def _analyse(df: DataFrame, exprs: list[str]) -> str | None:
    try:
        df.select([F.expr(e) for e in exprs]).schema
    except Exception as exc:  # analysis and parse errors
        return str(exc).strip()
    return None


def _analyse_filter(df: DataFrame, pred: str) -> str | None:
    try:
        df.where(F.expr(pred)).schema
    except Exception as exc:
        return str(exc).strip()
    return None


def rule_problems(tables: Mapping[str, DataFrame], rule: Rule) -> list[str]:
    """Why ``rule`` cannot run as written; empty when it can."""
    problems: list[str] = []
    for what, value in (("fields", rule.fields), ("conditions", rule.where),
                        ("assignments", rule.assignments), ("key_pairs", rule.keys)):
        if not value:
            problems.append(f"{what} is empty")
    names = [rule.table] + [j.table for j in rule.joins]
    missing = [n for n in names if n not in tables]
    if missing:
        problems.append(f"unknown tables: {', '.join(map(str, missing))}")
    aliases = [rule.alias] + [j.alias for j in rule.joins]
    if any(not a for a in aliases) or len(set(aliases)) != len(aliases):
        problems.append("aliases are missing or repeated")
    if any(not j.conditions for j in rule.joins):
        problems.append("a join has no condition")
    if missing:
        return problems

    joined = tables[rule.table].alias(rule.alias)
    for j in rule.joins:
        bad = _analyse(joined.join(tables[j.table].alias(j.alias), how="cross"),
                       list(j.conditions)) if j.conditions else None
        if bad:
            problems.append(f"join {j.alias}: {bad}")
            return problems
        joined = joined.join(tables[j.table].alias(j.alias), how="cross")
    for pred in rule.where:
        bad = _analyse_filter(joined, pred)
        if bad:
            problems.append(f"condition {pred!r}: {bad}")
    if rule.fields:
        bad = _analyse(joined, list(rule.fields))
        if bad:
            problems.append(f"fields: {bad}")
            return problems

    target_cols = set(tables[rule.table].columns)
    staged_names = rule.staged_names()
    for _, s in rule.keys:
        if staged_names.count(s) > 1:
            problems.append(f"staged key {s!r} names more than one field")
    for t, s in rule.keys:
        if t not in target_cols:
            problems.append(f"key {t!r} is not a column of {rule.table}")
        if s not in staged_names:
            problems.append(f"staged key {s!r} is not a field")
    try:
        assigns = rule.assign()
    except ValueError as exc:
        problems.append(str(exc))
        return problems
    for col, _ in assigns:
        if col not in target_cols:
            problems.append(f"assigned column {col!r} is not a column of {rule.table}")
    if rule.fields and assigns:
        staged = joined.select([F.expr(f) for f in rule.fields])
        scope = tables[rule.table].alias("tbl").join(staged.alias("stg"), how="cross")
        bad = _analyse(scope, [e for _, e in assigns])
        if bad:
            problems.append(f"assignments: {bad}")
        for _, e in assigns:
            code = re.sub(r"'(?:[^'\\]|\\.)*'", "''", e)
            for alias in set(re.findall(r"\b([A-Za-z_][A-Za-z0-9_]*)\.[A-Za-z_`]", code)):
                if alias not in ("tbl", "stg"):
                    problems.append(f"assignment names {alias!r}; only tbl and stg are in scope")
    return problems


def validate_rules(spark: SparkSession, tables: Mapping[str, DataFrame],
                   rules: list[Rule]) -> DataFrame:
    """One row per rule: plan_name, rule_index, is_valid and the reasons."""
    ids = Counter(r.rule_id for r in rules)
    rows = []
    for r in rules:
        problems = rule_problems(tables, r)
        if ids[r.rule_id] > 1:
            problems.append("another rule has the same plan_name and rule_index")
        rows.append((r.plan_name, r.rule_index, not problems, problems))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


class InvalidRulesError(ValueError):
    """Some rules cannot run; nothing was written."""


def require_valid(tables: Mapping[str, DataFrame], rules: list[Rule]) -> None:
    """Raise :class:`InvalidRulesError` naming every invalid rule."""
    ids = Counter(r.rule_id for r in rules)
    bad = {}
    for r in rules:
        problems = rule_problems(tables, r)
        if ids[r.rule_id] > 1:
            problems.append("duplicate rule id")
        if problems:
            bad[r.rule_id] = problems
    if bad:
        raise InvalidRulesError(f"invalid rules: {bad}")
