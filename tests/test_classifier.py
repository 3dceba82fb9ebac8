"""The column classifier against held-out labelled columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from piiveil.jobs import common
from piiveil.jobs.classifier import pii_column_classifier, pii_label_agreement
from piiveil.operators import classifier as C
from piiveil.operators.catalog import catalog_columns
from piiveil.operators.inventory import current_labels
from piiveil.operators.profiling import long_form


def test_held_out_accuracy_beats_majority(spark, sf001):
    tables = common.database(spark, sf001)
    cols = catalog_columns(spark, tables)
    feats = C.column_features(long_form(tables)).cache()
    labels = C.single_code(current_labels(cols, common.inventory(spark, sf001),
                                          common.answers(spark, sf001))
                           .join(cols.select("table_name", "column_name"),
                                 ["table_name", "column_name"]))
    data = feats.join(labels, ["table_name", "column_name"]).cache()
    # Hold out every third column by a fixed hash of its name.
    fold = F.abs(F.hash("table_name", "column_name")) % 3
    train, test = data.where(fold != 0), data.where(fold == 0)
    model = C.fit(train)
    pred = C.predict(model, test.drop("label")).join(test.select("table_name", "column_name",
                                                                 "label"),
                                                      ["table_name", "column_name"]).collect()
    assert pred
    acc = sum(r.predicted_code == int(r.label) for r in pred) / len(pred)
    majority = max(sum(int(r.label) == c for r in pred) for c in (0, 1, 2)) / len(pred)
    assert acc >= majority and acc >= 0.75


def test_job_covers_every_column(spark, sf001):
    out = pii_column_classifier(spark, sf001).collect()
    assert len(out) == catalog_columns(spark, common.database(spark, sf001)).count()
    assert all(r.predicted_code in (0, 1, 2) and 0.0 <= r.confidence <= 1.0 for r in out)
    emails = {(r.table_name, r.column_name): r.predicted_code for r in out}
    assert emails[("properties", "owner_email")] == 1
    assert emails[("property_contacts", "email")] == 1


def test_agreement_beats_the_commonest_answer(spark, sf001):
    out = pii_label_agreement(spark, sf001).collect()
    assert all(r.n_predictions == 2 and r.agreement == r.n_agree / 2 for r in out)
    codes = [r.answer_code for r in out]
    assert sum(r.agreement for r in out) / len(out) > max(codes.count(c) for c in codes) / len(out)


def test_no_column_is_predicted_from_its_own_label(spark):
    """All columns look alike, and only one has code 1: a model that saw it could learn it."""
    names = [f"c{k}" for k in range(8)]
    features = spark.createDataFrame([("t", n, *[float(n == "c3")] * len(C.FEATURES)) for n in names],
                                     ["table_name", "column_name", *C.FEATURES])
    labels = spark.createDataFrame([("t", n, float(n == "c3")) for n in names],
                                   ["table_name", "column_name", "label"])
    found = C.held_out_predictions(features, labels, folds=4, repeats=3).collect()
    assert len(found) == 24
    assert {r.predicted_code for r in found} == {0}
    alone = C.held_out_predictions(features, labels.where("column_name = 'c3'"), repeats=2)
    assert {r.predicted_code for r in alone.where("column_name = 'c3'").collect()} == {0}
    assert C.held_out_predictions(features.limit(0), labels).count() == 0
