"""Turning scores, which only rank flights, into probabilities of delay."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_probability(scored: DataFrame, validation: DataFrame, label: str = "IS_DELAYED", score_col: str = "SCORE", name: str = "DELAY_PROBABILITY") -> DataFrame:
    """Add ``name``: the share of delays to expect at a row's score, as seen on ``validation`` rows.

    It is the never decreasing function of the score that fits the validation labels best by least squares,
    with straight lines between neighbouring scores and its end values beyond them. Equal scores are
    counted together first, so the fit gets one row for each distinct score. Without validation rows it is NULL.
    """
    rates = validation.groupBy(score_col).agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows"))
    if rates.isEmpty():
        return scored.withColumn(name, F.lit(None).cast("double"))
    fitted = IsotonicRegression(featuresCol=score_col, labelCol="rate", weightCol="rows", predictionCol=name).fit(rates)
    return fitted.transform(scored)
