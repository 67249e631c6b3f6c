"""Predict purchase probability with logistic regression on age, income, education and marital status.

Each feature is converted to a categorical *level*. Numeric features use fixed bins to limit the effect of outliers,
and missing values get their own level. Viewers with the same levels and label form one weighted training row.
"""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.models.hashing import slot, build_slot_vectorizer
from reelkin.operators.ordering import running_total
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize

_INTERCEPT = "intercept"
_YEARS_PER_BAND = 5
_BANDS_PER_DOUBLING = 3


def purchase_label() -> Column:
    """Return 1 for a purchase, 0 for no purchase, or null if unknown."""
    return F.when(F.col("purchased") == "Yes", 1).when(F.col("purchased") == "No", 0)


def _feature_levels() -> Column:
    features = {
        "age": F.floor(F.col("age") / _YEARS_PER_BAND),
        "income": F.floor(F.log2("income") * _BANDS_PER_DOUBLING),
        "education_level": F.lower(F.trim("education_level")),
        "marital_status": F.lower(F.trim("marital_status")),
    }
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def fit(train_df: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Fit the model and return ``(level, weight)`` rows. A viewer's weights sum to the log odds of a purchase."""
    grouped = train_df.groupBy(
        _feature_levels().alias("levels"), purchase_label().alias("label")
    ).agg(F.count("*").alias("viewers"))
    grouped = materialize(grouped.withColumn("slots", F.transform("levels", slot)))
    label_counts = dict(grouped.groupBy("label").agg(F.sum("viewers")).collect())

    def table(**columns: list) -> DataFrame:
        return train_df.sparkSession.createDataFrame(pa.table(columns))

    if len(label_counts) < 2:
        return table(
            level=[_INTERCEPT],
            weight=[log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))],
        )
    vectorizer = build_slot_vectorizer("features").fit(grouped)
    model = LogisticRegression(
        weightCol="viewers",
        regParam=penalty / sum(label_counts.values()),
        standardization=False,
        tol=1e-4,
    ).fit(vectorizer.transform(grouped))
    levels = (
        grouped.select(F.explode("levels").alias("level"))
        .distinct()
        .withColumn("slot", slot(F.col("level")))
    )
    weights = F.broadcast(
        table(slot=vectorizer.vocabulary, weight=model.coefficients.toArray())
    )
    return (
        levels.join(weights, "slot")
        .drop("slot")
        .union(table(level=[_INTERCEPT], weight=[model.intercept]))
    )


def predict(model: DataFrame, viewers: DataFrame) -> DataFrame:
    """Add a purchase ``probability`` column, computed once per distinct combination of levels."""
    with_levels = viewers.withColumn("levels", _feature_levels())
    exploded = (
        with_levels.select("levels")
        .distinct()
        .withColumn("level", F.explode(F.array_append("levels", _INTERCEPT)))
    )
    probability = 1 / (1 + F.exp(-F.sum("weight")))
    probabilities = (
        LookupTable(model, "level")
        .join(exploded)
        .groupBy("levels")
        .agg(probability.alias("probability"))
    )
    return LookupTable(probabilities, "levels").join(with_levels).drop("levels")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC for labelled viewers with a predicted ``probability``."""
    label_counts = predictions.groupBy("probability").agg(
        F.sum(purchase_label()).alias("yes"), F.sum(1 - purchase_label()).alias("no")
    )
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.col("no_so_far") - negatives / 2
    return running_total(
        materialize(label_counts), ["probability"], "no", "no_so_far"
    ).agg(
        F.sum(positives + negatives).alias("viewers"),
        F.try_divide(
            F.sum(F.when(F.col("probability") > 0.5, positives).otherwise(negatives)),
            F.sum(positives + negatives),
        ).alias("accuracy"),
        F.try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("area_under_curve"),
    )
