"""Masking jobs: single plans, the whole batch (dry or real), rule checks and
audits of what a real batch changed."""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.functions.pii import column
from piiveil.jobs import common
from piiveil.operators.ranges import followers
from piiveil.plans.engine import (
    dry_run_report, has_matches, reached_rows, run_plans, run_rules, stage)
from piiveil.plans.rules import Join, Rule
from piiveil.plans.validate import require_valid, validate_rules
from piiveil.session import new_run_dir
from piiveil.sources.database import read_table, table_path
from piiveil.sources.markers import first_record, put_record
from piiveil.sources.sinks import finish_switch, publish_tables, read_manifest, roll_back, write_new

# When set, a real batch also points the tables of this catalog database at
# their masked locations (creating them as external tables when missing).
CATALOG_CONF = "piiveil.catalog.database"

# Keyed tables whose masked rows can be paired with their originals.
KEYED_TABLES = {"property_contacts": "contact_id", "guest_reviews": "review_id",
                "payout_accounts": "account_id"}


def run_plan_tables(spark: SparkSession, tables: dict[str, DataFrame], rules: list[Rule],
                    out: str) -> dict[str, DataFrame]:
    """Run the rules of one plan for real and return every target as written.

    All rules are validated before anything runs. Each target is written whole to
    a new folder below ``out``, also if no row was reached, and read back.
    """
    require_valid(tables, rules)
    result = run_rules(spark, tables, rules)
    targets = dict.fromkeys(rule.table for rule in rules)
    written = {t: write_new(result.tables[t], f"{out}/{t}") for t in targets}
    return {t: spark.read.schema(tables[t].schema).parquet(path) for t, path in written.items()}


def run_plan(spark: SparkSession, root: str, plan_name: str,
             out_dir: str | None = None) -> DataFrame:
    """Run one saved masking plan and return its only target as written.

    Masking is idempotent on its own output. Plans with several targets go
    through :func:`run_plan_tables`.
    """
    rules = common.rules(spark, root, plan_name)
    if not rules:
        raise ValueError(f"no rules for plan {plan_name!r}")
    if len({rule.table for rule in rules}) > 1:
        raise ValueError(f"plan {plan_name!r} changes several tables")
    written = run_plan_tables(spark, common.database(spark, root), rules,
                              out_dir or new_run_dir(spark, f"plan-{plan_name}"))
    return written[rules[0].table]


def masking_plan_offboarding(spark: SparkSession, root: str) -> DataFrame:
    """Blank the personal data kept about properties that are no longer active:
    contacts, account holders and owners, in one plan over three tables. Returns
    the rows of all three tables after the plan."""
    def rule(index: int, table: str, key: str, joins: tuple, assignments: tuple) -> Rule:
        return Rule("offboarding", index, table, "t", f"offboarded_{table}", fields=(f"t.{key}",),
                    where=("p.is_active = false" if joins else "t.is_active = false",),
                    assignments=assignments, keys=((key, key),), joins=joins)

    inactive = (Join("properties", "p", ("p.property_id = t.property_id",)),)
    rules = [
        rule(1, "property_contacts", "contact_id", inactive,
             ("full_name = 'REDACTED'", "email = NULL", "phone = NULL", "notes = NULL")),
        rule(2, "payout_accounts", "account_id", inactive, ("holder_name = 'REDACTED'",)),
        rule(3, "properties", "property_id", (),
             ("owner_name = 'REDACTED'", "owner_email = NULL", "owner_phone = NULL"))]
    written = run_plan_tables(spark, common.database(spark, root), rules, new_run_dir(spark, "plan-offboarding"))
    none = "cast(null as string)"
    shown = {"property_contacts": ("contact_id", "full_name", "email", "phone", "notes"),
             "payout_accounts": ("account_id", "holder_name", none, none, none),
             "properties": ("property_id", "owner_name", "owner_email", "owner_phone", none)}
    names = ("row_id", "person", "email", "phone", "notes")
    return reduce(lambda a, b: a.unionByName(b), [
        written[t].select(F.lit(t).alias("table_name"), *(F.expr(c).alias(n) for c, n in zip(columns, names)))
        for t, columns in shown.items()])


def masking_plan_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Blank name, e-mail and phone of contacts with an open erasure request."""
    return run_plan(spark, root, "contacts")


def masking_plan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Erase reviewers who asked for it, then hide e-mail addresses in texts."""
    return run_plan(spark, root, "reviews")


def masking_plan_emergency_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Blank emergency contacts of properties that are no longer active."""
    return run_plan(spark, root, "emergency_contacts")


def masking_plan_login_security(spark: SparkSession, root: str) -> DataFrame:
    """Drop network traces of login events older than the retention cut-off."""
    return run_plan(spark, root, "login_security")


def masking_plan_payout_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Blank holders and shorten account numbers of long-closed accounts."""
    return run_plan(spark, root, "payout_accounts")


def masking_plan_auth_logins(spark: SparkSession, root: str) -> DataFrame:
    """Blank login names and session details of persons who asked for erasure."""
    return run_plan(spark, root, "auth_logins")


def masking_batch_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Per rule, rows it would stage and reach against the unchanged tables.

    Writes nothing; dry run is the default of :func:`masking_batch`."""
    return masking_batch(spark, root, dry_run=True)


def masking_batch(spark: SparkSession, root: str, dry_run: bool = True,
                  run_id: str | None = None) -> DataFrame:
    """Every plan in plan order, as a preview (default) or for real.

    A real run validates all rules first, masks in memory (staged rows are
    checkpointed), writes each changed table once to a new location after all
    plans ran, then switches them together and commits the report. Rerunning
    with the same ``run_id`` after a completed run returns the committed
    report; after an interrupted one it masks the original inputs again, and
    publishes only if the switch had not happened yet, so nothing is ever
    masked twice or published twice.
    """
    if not isinstance(dry_run, bool):
        raise TypeError("dry_run must be True or False")
    if dry_run:
        tables = common.database(spark, root)
        return dry_run_report(spark, tables, common.rules(spark, root))
    report, _ = real_batch(spark, root, run_id)
    return report


_COMMIT_SCHEMA = "report string"


def real_batch(spark: SparkSession, root: str, run_id: str | None = None, catalog: str | None = None):
    """(report, publication) of the real batch run ``run_id``. ``catalog`` names the
    database whose tables are switched, by default the configured one."""
    catalog = catalog or spark.conf.get(CATALOG_CONF, None)
    out = new_run_dir(spark, "batch", run_id)
    committed = first_record(spark, f"{out}/_committed", _COMMIT_SCHEMA)
    if committed is not None:
        return (spark.read.parquet(committed.report),
                read_manifest(spark, f"{out}/tables"))
    tables = common.database(spark, root)
    result = run_plans(spark, tables, common.rules(spark, root))
    report_path = write_new(result.report.coalesce(1), f"{out}/reports/v-{uuid.uuid4().hex}")
    publication = read_manifest(spark, f"{out}/tables")
    if publication is None:
        changed = {t: result.tables[t] for t in result.changed}
        old = {t: table_path(root, t) for t in changed}
        publication = publish_tables(spark, changed, old, f"{out}/tables", inputs=[root],
                                     catalog_database=catalog)
    else:
        finish_switch(spark, f"{out}/tables", catalog)
    put_record(spark, f"{out}/_committed", (report_path,), _COMMIT_SCHEMA)
    return spark.read.parquet(report_path), publication


def masking_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every plan for real, publish the changed tables, return the report."""
    return masking_batch(spark, root, dry_run=False)


def masked_tables_publish(spark: SparkSession, root: str, run_id: str | None = None
                          ) -> DataFrame:
    """Run the real batch and return where each changed table now lies and
    where its superseded data is."""
    return real_batch(spark, root, run_id)[1]


def masking_plan_repeat_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Blank the personal data in repeat submissions of a guest review.

    A review is a repeat if another one of the same booking came at most two minutes
    earlier. Every row stays, and masking the result again changes nothing."""
    reviews = read_table(spark, root, "guest_reviews")
    blank = {"guest_name": F.lit("REDACTED"), "guest_email": F.lit(None), "review_text": F.lit(None)}
    masked = followers(reviews, "booking_ref", "submitted_at", seconds=120).select([
        F.when(F.col("follows"), blank[c]).otherwise(F.col(c)).alias(c) if c in blank else F.col(c)
        for c in reviews.columns])
    path = write_new(masked, f"{new_run_dir(spark, 'plan-repeat_reviews')}/guest_reviews")
    return spark.read.schema(reviews.schema).parquet(path)


def masking_plan_rollback(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Undo a published batch: every table it changed reads as before again.

    Runs the batch ``run_id`` first unless it has run. Without a configured catalog
    database the tables get one of their own. Returns where each table lies again,
    where its masked version stays, and its rows."""
    run_id = run_id or uuid.uuid4().hex
    catalog = spark.conf.get(CATALOG_CONF, None) or "masked_" + re.sub(r"\W", "_", run_id)
    real_batch(spark, root, run_id, catalog)
    return roll_back(spark, f"{new_run_dir(spark, 'batch', run_id)}/tables", catalog)


def masking_rules_validate(spark: SparkSession, root: str) -> DataFrame:
    """One row per rule: whether it can run as written, with the reasons.

    Invalid rules are also written to a quarantine folder with their reasons."""
    tables = common.database(spark, root)
    checked = validate_rules(spark, tables, common.rules(spark, root))
    write_new(checked.where(~F.col("is_valid")), f"{new_run_dir(spark, 'rules-check')}/quarantine")
    return checked.select("plan_name", "rule_index", "is_valid")


def rule_has_matches(spark: SparkSession, root: str) -> DataFrame:
    """Whether each rule stages any row against the unchanged tables."""
    tables = common.database(spark, root)
    rules = common.rules(spark, root)
    return reduce(lambda a, b: a.unionByName(b), [has_matches(tables, r) for r in rules])


def _one_rule(spark: SparkSession, root: str, plan: str, index: int):
    tables = common.database(spark, root)
    rule = [r for r in common.rules(spark, root, plan) if r.rule_index == index]
    if not rule:
        raise ValueError(f"no rule ({plan}, {index})")
    require_valid(tables, rule)
    return tables, rule[0]


def rule_dry_run_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows rule 1 of plan contacts stages, current values, nothing written."""
    tables, rule = _one_rule(spark, root, "contacts", 1)
    return stage(tables, rule)


def rule_reached_rows(spark: SparkSession, root: str) -> DataFrame:
    """The login_events rows rule 1 of plan auth_logins would change."""
    tables, rule = _one_rule(spark, root, "auth_logins", 1)
    return reached_rows(tables[rule.table], stage(tables, rule), rule)


def masked_batch_tables(spark: SparkSession, root: str):
    """The original tables and the tables as the real batch leaves them."""
    tables = common.database(spark, root)
    return tables, run_plans(spark, tables, common.rules(spark, root)).tables


def masked_cells_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the keyed masked tables, how many values the batch changed.

    Masked rows are paired with originals by key (a shuffle join per table);
    NULL against a value is a change, NULL against NULL is not."""
    original, masked = masked_batch_tables(spark, root)
    parts = []
    for name, key in KEYED_TABLES.items():
        cols = original[name].columns
        o = original[name].select([column(c).alias(f"o_{c}") for c in cols])
        m = masked[name]
        pair = m.join(o, m[key] == o[f"o_{key}"])
        wide = pair.agg(*[F.count_if(~column(c).eqNullSafe(column(f"o_{c}"))).alias(c)
                          for c in cols])
        parts.append(wide.unpivot([], [column(c) for c in cols], "column_name", "n_changed")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("n_changed").cast("bigint")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def masking_exposure_change(spark: SparkSession, root: str, run_id: str | None = None
                            ) -> DataFrame:
    """How much personal data the real batch removed, per labelled PII column
    of every table it published.

    For each column labelled e-mail (1) or telephone (2) by the saved
    inventory or the reviewers' deciding answers, counts rows before and after
    masking and the rows whose text still matches that code's pattern. Row
    counts must not change; pattern hits should only go down. One pass over
    the original and one over the published version of each table.
    """
    from piiveil.functions.pii import has_email, has_phone
    from piiveil.operators.catalog import catalog_columns
    from piiveil.operators.inventory import pii_columns

    tables = common.database(spark, root)
    cols = catalog_columns(spark, tables)
    labelled = (pii_columns(cols, common.inventory(spark, root), common.answers(spark, root))
                .join(cols.select("table_name", "column_name"), ["table_name", "column_name"])
                .collect())
    published = {r.table_name: r.new_location for r in real_batch(spark, root, run_id)[1].collect()}
    parts = []
    for name, location in published.items():
        mine = [(r.column_name, r.pii_code) for r in labelled if r.table_name == name]
        if not mine:
            continue
        masked = spark.read.schema(tables[name].schema).parquet(location)

        def hits(df: DataFrame, tag: str) -> DataFrame:
            aggs = [F.count("*").alias(f"rows_{tag}")]
            for c, code in mine:
                test = has_email(c) if code == 1 else has_phone(c)
                aggs.append(F.count_if(test).alias(f"{c}|{code}"))
            wide = df.agg(*aggs)
            keys = [f"{c}|{code}" for c, code in mine]
            return wide.unpivot([column(f"rows_{tag}")], [column(k) for k in keys],
                                "col_code", f"hits_{tag}")

        before, after = hits(tables[name], "before"), hits(masked, "after")
        both = before.join(after, "col_code")
        parts.append(both.select(
            F.lit(name).alias("table_name"),
            F.split("col_code", "[|]")[0].alias("column_name"),
            F.split("col_code", "[|]")[1].cast("int").alias("pii_code"),
            F.col("rows_before").cast("bigint").alias("n_rows_before"),
            F.col("rows_after").cast("bigint").alias("n_rows_after"),
            F.col("hits_before").cast("bigint").alias("n_hits_before"),
            F.col("hits_after").cast("bigint").alias("n_hits_after")))
    if not parts:
        return spark.createDataFrame(
            [], "table_name string, column_name string, pii_code int, n_rows_before bigint, "
                "n_rows_after bigint, n_hits_before bigint, n_hits_after bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)
