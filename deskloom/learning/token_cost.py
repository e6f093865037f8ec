"""Predict a chat's token usage before making any LLM call."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, greatest, length, lit

from deskloom.sources.scratch import materialize


def _with_cost_features(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"prompt": array("prompt_name"), "chars": length("text")})


def fit_cost(rows: DataFrame) -> PipelineModel:
    """Fit `token_count` as a fixed cost per `prompt_name` plus a cost per character of `text`.

    Rows are pre-aggregated by prompt and text length, which gives the same fit from less data.
    """
    train_df = (
        _with_cost_features(rows)
        .groupBy("prompt", "chars")
        .agg(avg("token_count").alias("label"), count("*").alias("rows"))
    )
    stages = [
        CountVectorizer(inputCol="prompt", outputCol="which_prompt"),
        VectorAssembler(inputCols=["which_prompt", "chars"], outputCol="features"),
        LinearRegression(weightCol="rows", regParam=1e-6, predictionCol="forecast"),
    ]
    return Pipeline(stages=stages).fit(materialize(train_df))


def predict_cost(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a non-negative `predicted_tokens` column. Unseen prompts get a roughly average fixed cost."""
    predicted_tokens = greatest("forecast", lit(0.0)).alias("predicted_tokens")
    return model.transform(_with_cost_features(rows)).select(
        *rows.columns, predicted_tokens
    )
