"""Calibrate model-reported confidence scores to the probability of a correct prediction."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, rint


def fit_calibration(judged: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression to the match rate per rounded `level_2_confidence`.

    The final step of isotonic regression runs in a single task, so the rows are pre-aggregated to
    about 100 weighted points.
    """
    match_rates_df = judged.groupBy(
        rint("level_2_confidence").alias("level_2_confidence")
    ).agg(
        avg(col("is_match").cast("double")).alias("label"),
        count("*").cast("double").alias("rows"),
    )
    estimator = IsotonicRegression(
        featuresCol="level_2_confidence", weightCol="rows", predictionCol="probability"
    )
    return estimator.fit(match_rates_df)
