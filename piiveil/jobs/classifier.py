"""Learn PII labels from reviewers and suggest labels for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piiveil.jobs import common
from piiveil.operators import classifier as C
from piiveil.operators.catalog import catalog_columns
from piiveil.operators.inventory import current_labels
from piiveil.operators.labeling import deciding_answers
from piiveil.operators.profiling import long_form


def pii_column_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Every database column with its known label (NULL when unlabelled), the
    predicted code (0 none, 1 e-mail, 2 telephone) and the model's confidence.

    Trained on the columns that the saved inventory or the reviewers' deciding
    answers label, applied to all columns."""
    tables = common.database(spark, root)
    cols = catalog_columns(spark, tables)
    feats = C.column_features(long_form(tables)).cache()
    labels = C.single_code(current_labels(cols, common.inventory(spark, root),
                                          common.answers(spark, root))
                           .join(cols.select("table_name", "column_name"),
                                 ["table_name", "column_name"]))
    train = feats.join(labels, ["table_name", "column_name"])
    model = C.fit(train)
    pred = C.predict(model, feats)
    return (cols.select("table_name", "column_name", "ordinal")
            .join(labels, ["table_name", "column_name"], "left")
            .join(pred, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.col("label").cast("int").alias("known_code"),
                    "predicted_code", "confidence"))


def pii_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """For every column with a valid answer: how often the column classifier, having
    learned from other columns only, predicts the reviewers' deciding answer.

    Shows whether its suggestions can be trusted before reviewers are shown them."""
    tables = common.database(spark, root)
    cols = catalog_columns(spark, tables).select("table_name", "column_name")
    saved, answers = common.inventory(spark, root), common.answers(spark, root)
    labels = C.single_code(current_labels(cols, saved, answers))
    predictions = C.held_out_predictions(C.column_features(long_form(tables)), labels)
    return C.label_agreement(predictions, deciding_answers(answers))
