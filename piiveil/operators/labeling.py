"""Reviewers' answers: validation, the deciding answer per column, labels for
every database column, conflicts and progress.

Answers arrive as typed text (1 = e-mail address, 2 = telephone number,
0 = no personal data). Only 0, 1 or 2 in ASCII digits with optional
surrounding white space are valid; anything else is flagged, never coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piiveil.functions.pii import answer_code


def validate_answers(answers: DataFrame) -> DataFrame:
    """One row per answer: answer_id, table_name, column_name, answer as typed,
    pii_code (NULL when invalid) and is_valid."""
    code = answer_code("answer")
    return answers.select(
        "answer_id", "table_name", "column_name", "answer",
        code.alias("pii_code"), code.isNotNull().alias("is_valid"))


def deciding_answers(answers: DataFrame) -> DataFrame:
    """Per (table_name, column_name) as written, the code of the valid answer
    with the latest answered_at, ties to the larger answer_id.

    A later invalid answer does not undo an earlier valid one. ``max_by`` is a
    partial aggregate, so each task sends at most one row per column.
    """
    valid = answers.select(
        "table_name", "column_name", "answer_id", "answered_at",
        answer_code("answer").alias("pii_code")).where(F.col("pii_code").isNotNull())
    return valid.groupBy("table_name", "column_name").agg(
        F.max_by("pii_code", F.struct("answered_at", "answer_id")).alias("pii_code"))


def label_columns(columns: DataFrame, answers: DataFrame) -> DataFrame:
    """Every catalog column with the code of its deciding answer (NULL when
    the column has none). Answers naming no column are dropped."""
    return (columns.join(deciding_answers(answers), ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "ordinal", "pii_code"))


def answer_conflicts(answers: DataFrame) -> DataFrame:
    """Columns with at least two different valid codes: the codes ascending and
    the number of valid answers, repeats included."""
    valid = answers.select("table_name", "column_name",
                           answer_code("answer").alias("pii_code")).where(
        F.col("pii_code").isNotNull())
    return (valid.groupBy("table_name", "column_name")
            .agg(F.array_sort(F.collect_set("pii_code")).alias("codes"),
                 F.count("*").alias("n_valid"))
            .where(F.size("codes") >= 2))


def review_progress(pending_columns: DataFrame, answers: DataFrame) -> DataFrame:
    """Per pending table: n_columns, n_answered (columns with a valid answer)
    and is_complete."""
    answered = deciding_answers(answers).select("table_name", "column_name",
                                                F.lit(True).alias("answered"))
    return (pending_columns.join(answered, ["table_name", "column_name"], "left")
            .groupBy("table_name")
            .agg(F.count("*").cast("int").alias("n_columns"),
                 F.count("answered").cast("int").alias("n_answered"))
            .withColumn("is_complete", F.col("n_columns") == F.col("n_answered")))
