"""Discovery jobs: catalog, samples for reviewers, answers, the resumable
inventory and pattern-based suggestions."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.jobs import common
from piiveil.operators import profiling as P
from piiveil.operators.catalog import catalog_columns, catalog_tables, pending_tables
from piiveil.operators.inventory import (
    current_labels, flatten_inventory, inventory_drift as drift_of, merge_inventory,
    nest_labels, pii_columns)
from piiveil.operators.labeling import (
    answer_conflicts, label_columns, review_progress, validate_answers)
from piiveil.session import new_run_dir
from piiveil.sources.inventory_file import read_inventory, write_inventory
from piiveil.sources.markers import first_record, put_record
from piiveil.sources.sinks import create_typed_table, append_batch, write_new
from piiveil.sources.database import folder_tables, read_table
from piiveil.sources.schemas import JOB_INPUT_SCHEMAS, REVIEW_ANSWERS


def _uncovered(spark: SparkSession, tables: Mapping[str, DataFrame],
               inventory: DataFrame | None) -> dict[str, DataFrame]:
    names = {r.table_name for r in pending_tables(catalog_tables(spark, tables), inventory).collect()}
    return {n: tables[n] for n in tables if n in names}


def _pending(spark: SparkSession, root: str):
    tables = common.database(spark, root)
    return tables, _uncovered(spark, tables, common.inventory(spark, root))


def review_sheet(spark: SparkSession, tables: Mapping[str, DataFrame],
                 inventory: DataFrame | None = None) -> DataFrame:
    """Five smallest distinct values (as text) of each column of the given tables
    that ``inventory`` doesn't cover yet; empty if it covers all. The tables can come
    from any source, see :mod:`piiveil.sources.database`."""
    pending = _uncovered(spark, tables, inventory)
    if not pending:
        return spark.createDataFrame(
            [], "table_name string, column_name string, sample_rank int, sample_value string")
    return P.smallest_samples(P.task_samples(pending))


def folder_review_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Review sheet of every Parquet table below ``root``, whatever its name, that the
    saved inventory (if there is one) doesn't cover yet."""
    tables = folder_tables(spark, root)
    saved = common.inventory(spark, root) if "column_inventory" in tables else None
    return review_sheet(spark, {n: t for n, t in tables.items() if n not in JOB_INPUT_SCHEMAS}, saved)


def catalog_base_tables(spark: SparkSession, root: str) -> DataFrame:
    """The base tables of the inspected database."""
    return catalog_tables(spark, common.database(spark, root))


def catalog_column_list(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every database table with its position and type."""
    return catalog_columns(spark, common.database(spark, root))


def tables_pending_review(spark: SparkSession, root: str) -> DataFrame:
    """Database tables the saved inventory does not cover yet."""
    tables = common.database(spark, root)
    return pending_tables(catalog_tables(spark, tables), common.inventory(spark, root))


def inventory_load(spark: SparkSession, root: str) -> DataFrame:
    """The saved inventory, one label per table column."""
    return flatten_inventory(common.inventory(spark, root))


def inventory_save(spark: SparkSession, root: str) -> DataFrame:
    """Save the inventory as JSON lines in a new folder and read it back."""
    path = write_inventory(common.inventory(spark, root),
                           f"{new_run_dir(spark, 'inventory')}/inventory")
    return read_inventory(spark, path)


def pii_review_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Five smallest distinct values (as text) of each column of every pending
    table; one scan per pending table."""
    return review_sheet(spark, common.database(spark, root), common.inventory(spark, root))


def table_profile_samples(spark: SparkSession, root: str) -> DataFrame:
    """Five smallest distinct values (as text) of every login_events column."""
    le = read_table(spark, root, "login_events")
    return P.smallest_samples(P.task_samples({"login_events": le}))


def column_smallest_samples(spark: SparkSession, root: str) -> DataFrame:
    """Five smallest distinct values of each guest_reviews column in the
    column's own type order."""
    return P.smallest_typed_samples(read_table(spark, root, "guest_reviews"))


def column_sample_preview(spark: SparkSession, root: str) -> DataFrame:
    """One preview line per column of each pending table."""
    _, pending = _pending(spark, root)
    return P.sample_preview(review_sheet(spark, pending), catalog_columns(spark, pending))


def column_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """All distinct login names exactly as stored, NULL included."""
    le = read_table(spark, root, "login_events")
    return le.select(F.col("login_name").alias("value")).distinct()


def answers_validate(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers' typed answers with their PII code and validity."""
    return validate_answers(common.answers(spark, root))


def columns_label(spark: SparkSession, root: str) -> DataFrame:
    """Every database column with the code of its deciding answer."""
    tables = common.database(spark, root)
    return label_columns(catalog_columns(spark, tables), common.answers(spark, root))


def inventory_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Inventory entries of every fully answered database table."""
    tables = common.database(spark, root)
    return nest_labels(label_columns(catalog_columns(spark, tables),
                                     common.answers(spark, root)))


def inventory_merge_previous(spark: SparkSession, root: str) -> DataFrame:
    """The saved inventory plus newly answered tables it does not name."""
    return merge_inventory(common.inventory(spark, root), inventory_from_labels(spark, root))


def answers_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Columns with different valid answers, for a second review."""
    return answer_conflicts(common.answers(spark, root))


def inventory_drift(spark: SparkSession, root: str) -> DataFrame:
    """New and vanished tables and columns against the saved inventory."""
    tables = common.database(spark, root)
    return drift_of(catalog_columns(spark, tables), common.inventory(spark, root))


def pii_columns_current(spark: SparkSession, root: str) -> DataFrame:
    """Columns currently labelled e-mail (1) or telephone (2)."""
    tables = common.database(spark, root)
    return pii_columns(catalog_columns(spark, tables), common.inventory(spark, root),
                       common.answers(spark, root))


def inventory_review_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per pending table: columns, validly answered columns, complete or not."""
    tables = common.database(spark, root)
    pending_cols = catalog_columns(spark, tables).join(
        pending_tables(catalog_tables(spark, tables), common.inventory(spark, root)),
        "table_name", "left_semi")
    return review_progress(pending_cols, common.answers(spark, root))


def pii_discovery_run(spark: SparkSession, root: str, run_id: str | None = None
                      ) -> DataFrame:
    """Resume discovery from the saved inventory.

    1. Read the saved inventory with its declared schema (malformed fails).
    2. Profile the pending tables into a review sheet (one scan per table),
       written beside the run.
    3. Nest the deciding answers of every fully answered pending table and
       append those entries to the saved ones, which win.
    4. Write the new inventory as JSON lines into a new folder and return it
       as read back.

    Rerunning with the same ``run_id`` after step 4 returns the written
    inventory unchanged; after a stop at any earlier point it starts again.
    """
    out = new_run_dir(spark, "discovery", run_id)
    finished = first_record(spark, f"{out}/_finished", "inventory string")
    if finished is not None:
        return read_inventory(spark, finished.inventory)
    saved = common.inventory(spark, root)
    tables = common.database(spark, root)
    pending = pending_tables(catalog_tables(spark, tables), saved)
    names = [r.table_name for r in pending.collect()]
    pending_tabs = {n: tables[n] for n in tables if n in names}
    if pending_tabs:
        write_new(P.smallest_samples(P.task_samples(pending_tabs)), f"{out}/review_sheets/v-{uuid.uuid4().hex}")
    cols = catalog_columns(spark, tables).join(pending, "table_name", "left_semi")
    new = nest_labels(label_columns(cols, common.answers(spark, root)))
    path = write_inventory(merge_inventory(saved, new), f"{out}/inventories/v-{uuid.uuid4().hex}")
    put_record(spark, f"{out}/_finished", (path,), "inventory string")
    return read_inventory(spark, first_record(spark, f"{out}/_finished", "inventory string").inventory)


def pii_pattern_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per column and code, non-NULL values and values containing a match."""
    tables = common.database(spark, root)
    cols = {n: P.pattern_columns(df) for n, df in tables.items()}
    hits = P.pattern_hits(P.long_form({n: tables[n] for n in tables if cols[n]}, cols))
    return (hits.select("table_name", "column_name", "n_values",
                        F.stack(F.lit(2), F.lit(1), "email_hits", F.lit(2), "phone_hits")
                        .alias("pii_code", "n_hits"))
            .where(F.col("n_hits") > 0)
            .select("table_name", "column_name", F.col("pii_code").cast("int"),
                    "n_values", "n_hits"))


def pii_review_with_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Review sheet of pending tables with pattern hit counts and a suggested code.

    Each table is scanned once for the preview and once for the hits; both
    scans shuffle only a few rows per column and task."""
    _, pending = _pending(spark, root)
    samples = P.smallest_samples(P.task_samples(pending))
    hits = P.pattern_hits(P.long_form(pending))
    z = F.lit(0).cast("bigint")
    return (P.sample_preview(samples, catalog_columns(spark, pending))
            .join(hits, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "preview",
                    F.coalesce("n_values", z).cast("bigint").alias("n_values"),
                    F.coalesce("email_hits", z).cast("bigint").alias("email_hits"),
                    F.coalesce("phone_hits", z).cast("bigint").alias("phone_hits"))
            .withColumn("suggested_code",
                        P.suggest_code(F.col("email_hits"), F.col("phone_hits"))))


def pii_unlabeled_hits(spark: SparkSession, root: str) -> DataFrame:
    """Columns with pattern hits for a code their current label lacks."""
    tables = common.database(spark, root)
    cols = catalog_columns(spark, tables)
    labels = current_labels(cols, common.inventory(spark, root), common.answers(spark, root))
    hits = pii_pattern_scan(spark, root).select("table_name", "column_name", "pii_code",
                                                "n_hits")
    return hits.join(labels, ["table_name", "column_name", "pii_code"], "left_anti")


def pii_exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    """For each labelled PII column: rows, filled, distinct and normalised
    distinct values."""
    tables = common.database(spark, root)
    cols = catalog_columns(spark, tables)
    labelled = (pii_columns(cols, common.inventory(spark, root), common.answers(spark, root))
                .join(cols.select("table_name", "column_name"), ["table_name", "column_name"]))
    wanted: dict[str, list[str]] = {}
    for r in labelled.select("table_name", "column_name").distinct().collect():
        wanted.setdefault(r.table_name, []).append(r.column_name)
    counts = ("n_rows", "n_filled", "n_distinct", "n_distinct_norm")
    if not wanted:
        return labelled.select("table_name", "column_name", F.col("pii_code").cast("int"),
                               *(F.lit(0).cast("bigint").alias(c) for c in counts))
    long = P.long_form({t: tables[t] for t in wanted}, wanted)
    vc = P.value_counts(long)
    norm = F.lower(F.trim("value"))
    stats = vc.groupBy("table_name", "column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(0)).alias("n_filled"),
        F.count("value").alias("n_distinct"),
        F.count_distinct(F.when(norm != "", norm)).alias("n_distinct_norm"))
    return labelled.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.col("pii_code").cast("int"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def column_stats_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column: rows, NULLs, distinct values and text length range."""
    tables = common.database(spark, root)
    return P.column_stats(tables, catalog_columns(spark, tables))


def column_distinct_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values of every column, in one pass per table."""
    return P.distinct_estimate(common.database(spark, root))


def column_top_values_approx(spark: SparkSession, root: str) -> DataFrame:
    """Frequent values of every text column with their counts."""
    return P.frequent_values(spark, common.database(spark, root))


def text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length percentiles of every text column."""
    return P.length_quantiles(common.database(spark, root))


def review_answers_append(spark: SparkSession, root: str) -> DataFrame:
    """Create a typed answers table, then append the answers in two batches
    (odd answer_id first, then even), each all or nothing."""
    answers = common.answers(spark, root)
    out = new_run_dir(spark, "answers")
    name = f"review_answers_{out.rsplit('-', 1)[-1]}"
    create_typed_table(spark, name, REVIEW_ANSWERS, f"{out}/table")
    append_batch(spark, name, answers.where(F.col("answer_id") % 2 != 0))
    append_batch(spark, name, answers.where(F.col("answer_id") % 2 == 0))
    return spark.table(name)


def pii_hit_rate_sample(spark: SparkSession, root: str) -> DataFrame:
    """Estimated share of e-mail-bearing values per text column, from a sample."""
    return P.email_share_sample(spark, common.database(spark, root))
