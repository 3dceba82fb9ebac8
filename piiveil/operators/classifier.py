"""A column classifier that learns e-mail / telephone / none from reviewers'
labels and the columns' values.

Features describe a column's values as shares over its non-NULL cells
(whole e-mail addresses, embedded addresses, telephone matches, '@', a
leading '+', digit-heavy text) plus length and distinctness. They are computed
by one aggregation over the long form of all tables, so the work is a scan
with map-side combined counters; the model itself sees one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piiveil.functions.pii import EMAIL_PATTERN, has_email, has_phone

FEATURES = ("f_email_whole", "f_email_any", "f_phone", "f_at", "f_plus",
            "f_digit_heavy", "f_len", "f_distinct", "f_fill")


def column_features(long: DataFrame) -> DataFrame:
    """Per (table_name, column_name) the feature columns of :data:`FEATURES`."""
    v = F.col("value")
    digits = F.length(F.regexp_replace(v, "[^0-9]", ""))
    agg = long.groupBy("table_name", "column_name").agg(
        F.count("*").alias("n"), F.count(v).alias("nn"),
        F.count_if(v.rlike("^\\s*" + EMAIL_PATTERN + "\\s*$")).alias("email_whole"),
        F.count_if(has_email(v)).alias("email_any"),
        F.count_if(has_phone(v)).alias("phone"),
        F.count_if(v.contains("@")).alias("at"),
        F.count_if(F.trim(v).startswith("+")).alias("plus"),
        F.count_if(digits >= F.length(v) * 0.6).alias("digit_heavy"),
        F.avg(F.length(v)).alias("avg_len"),
        F.approx_count_distinct(v, 0.05).alias("nd"))
    nn = F.greatest(F.col("nn"), F.lit(1))
    return agg.select(
        "table_name", "column_name",
        (F.col("email_whole") / nn).alias("f_email_whole"),
        (F.col("email_any") / nn).alias("f_email_any"),
        (F.col("phone") / nn).alias("f_phone"),
        (F.col("at") / nn).alias("f_at"),
        (F.col("plus") / nn).alias("f_plus"),
        (F.col("digit_heavy") / nn).alias("f_digit_heavy"),
        F.log1p(F.coalesce(F.col("avg_len"), F.lit(0.0))).alias("f_len"),
        (F.col("nd") / nn).alias("f_distinct"),
        (F.col("nn") / F.greatest(F.col("n"), F.lit(1))).alias("f_fill"))


def single_code(labels: DataFrame) -> DataFrame:
    """One training label per column: 1 or 2 when the column carries exactly
    that nonzero code, 0 when it carries none; columns with both are left out."""
    per = labels.groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_set(F.when(F.col("pii_code") != 0, F.col("pii_code"))))
        .alias("codes"))
    return (per.where(F.size("codes") <= 1)
            .select("table_name", "column_name",
                    F.coalesce(F.try_element_at("codes", F.lit(1)), F.lit(0)).cast("double")
                    .alias("label")))


def fit(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Multinomial logistic regression over standardised features."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=200,
                           featuresCol="features", labelCol="label"),
    ])
    return pipe.fit(train)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(features)
    return out.select("table_name", "column_name",
                      F.col("prediction").cast("int").alias("predicted_code"),
                      F.array_max(vector_to_array("probability")).alias("confidence"))


def held_out_predictions(features: DataFrame, labels: DataFrame, folds: int = 4,
                         repeats: int = 2) -> DataFrame:
    """Predict every column of ``features`` by models that never saw its label.

    Columns are dealt into ``folds`` parts, anew for every repeat, and each part is
    predicted by a model fitted on the labels of all other parts. Returns
    table_name, column_name, repeat and predicted_code. Where no other column has a
    label, the code is 0 (no personal data), as for a column nobody objected to.
    """
    place = Window.partitionBy("repeat").orderBy(
        F.xxhash64("repeat", "table_name", "column_name"), "table_name", "column_name")
    # One row per database column. Labels don't decide the parts either.
    dealt = (features.join(labels, ["table_name", "column_name"], "left")
             .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
             .withColumn("fold", F.row_number().over(place) % folds)
             .coalesce(1).cache())
    labelled = {(r.repeat, r.fold): r.n for r in dealt.groupBy("repeat", "fold").agg(
        F.count("label").alias("n")).collect()}
    found = []
    for (repeat, fold), own in sorted(labelled.items()):
        same = dealt.where(F.col("repeat") == repeat)
        asked = same.where(F.col("fold") == fold).drop("label")
        others = sum(n for (r, _), n in labelled.items() if r == repeat) - own
        if others:
            model = fit(same.where((F.col("fold") != fold) & F.col("label").isNotNull()))
            asked = predict(model, asked)
        else:
            asked = asked.withColumn("predicted_code", F.lit(0))
        found.append(asked.select("table_name", "column_name", F.lit(repeat).alias("repeat"),
                                  "predicted_code"))
    if not found:
        return dealt.select("table_name", "column_name", "repeat", F.lit(0).alias("predicted_code"))
    return reduce(DataFrame.unionByName, found)


def label_agreement(predictions: DataFrame, answers: DataFrame) -> DataFrame:
    """How often the predictions of each answered column equal its deciding answer.

    ``answers`` has table_name, column_name and pii_code. Returns answer_code,
    n_predictions, n_agree and agreement (their share) per column."""
    agrees = F.count_if(F.col("predicted_code") == F.col("pii_code"))
    return (predictions.join(answers, ["table_name", "column_name"])
            .groupBy("table_name", "column_name", F.col("pii_code").alias("answer_code"))
            .agg(F.count("*").alias("n_predictions"), agrees.alias("n_agree"))
            .withColumn("agreement", F.col("n_agree") / F.col("n_predictions")))
