"""Masking rules.

A rule names a target table and its alias, optional inner joins to other
tables (each with ANDed conditions), predicates that are all ANDed, the fields
to stage (qualified columns, which must include the keys), assignments
``column = expression`` where ``tbl`` is the target row and ``stg`` its staged
row, and key pairs from target columns to staged columns.

Expressions are Spark SQL fragments written by trusted rule authors; each
predicate is parsed as one whole expression, so an ``OR`` inside one never
leaks into the others. Rules come from a table (one row per rule) and are
collected to the driver: they are configuration, a handful of rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame

_ASSIGN = re.compile(r"^\s*(`[^`]+`|[A-Za-z_][A-Za-z0-9_]*)\s*=(?!=)\s*(.+?)\s*$", re.S)


@dataclass(frozen=True)
class Join:
    table: str
    alias: str
    conditions: tuple[str, ...]


@dataclass(frozen=True)
class Rule:
    plan_name: str
    rule_index: int
    table: str
    alias: str
    name: str
    fields: tuple[str, ...]
    where: tuple[str, ...]
    assignments: tuple[str, ...]
    keys: tuple[tuple[str, str], ...]
    joins: tuple[Join, ...] = ()
    plan_order: int = 0

    @property
    def rule_id(self) -> tuple[str, int]:
        return (self.plan_name, self.rule_index)

    def assign(self) -> list[tuple[str, str]]:
        """Assignments as (target column, expression); raises on a malformed one."""
        out = []
        for a in self.assignments:
            m = _ASSIGN.match(a or "")
            if not m:
                raise ValueError(f"assignment is not 'column = expression': {a!r}")
            out.append((m.group(1).strip("`"), m.group(2)))
        return out

    def staged_names(self) -> list[str]:
        """Output names of the fields: the text after the last dot."""
        return [f.rsplit(".", 1)[-1].strip("`") for f in self.fields]


@dataclass
class Plan:
    name: str
    order: int
    rules: list[Rule] = field(default_factory=list)


def _tuple(v) -> tuple:
    return tuple(v) if v is not None else ()


def rules_from_rows(rows) -> list[Rule]:
    """Rules from ``masking_rules`` rows (Row objects or dicts)."""
    out = []
    for r in rows:
        d = r.asDict(recursive=True) if hasattr(r, "asDict") else dict(r)
        joins = tuple(Join(j["table_name"], j["alias"], _tuple(j["conditions"]))
                      for j in (d.get("joins") or []))
        out.append(Rule(
            plan_name=d["plan_name"], rule_index=d["rule_index"],
            plan_order=d.get("plan_order") or 0,
            table=d["table_name"], alias=d["table_alias"],
            name=d.get("staging_name") or "",
            fields=_tuple(d.get("fields")), where=_tuple(d.get("conditions")),
            assignments=_tuple(d.get("assignments")),
            keys=tuple((k["target"], k["staged"]) for k in (d.get("key_pairs") or [])),
            joins=joins))
    return out


def load_rules(masking_rules: DataFrame, plan_name: str | None = None) -> list[Rule]:
    """Rules of one plan (or all), ordered by plan_order, plan_name and rule_index.

    Exact copies of a row count once."""
    df = masking_rules
    if plan_name is not None:
        df = df.where(df.plan_name == plan_name)
    rules = rules_from_rows(df.distinct().collect())
    return sorted(rules, key=lambda r: (r.plan_order, r.plan_name, r.rule_index))


def group_plans(rules: list[Rule]) -> list[Plan]:
    """Rules grouped into plans in plan order, rules in rule_index order."""
    ordered = sorted(rules, key=lambda r: (r.plan_order, r.plan_name, r.rule_index))
    return [Plan(name, order, list(grp))
            for (order, name), grp in groupby(ordered, key=lambda r: (r.plan_order, r.plan_name))]
