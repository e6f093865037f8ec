"""Estimate the probability that a prediction is wrong, using only features available before human review."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, concat_ws, lit

from deskloom.functions.answers import MAX_CONFIDENCE, confidence_band, valid_confidence
from deskloom.functions.labels import label_key
from deskloom.learning.fitting import UNBOUNDED_MAX_ITER, build_hashing_tf
from deskloom.sources.scratch import materialize
from deskloom.sources.tables import CONFIDENCE_COLUMNS

INPUT_COLUMNS = (
    "prompt_name",
    "level_1",
    "level_2",
    "level_2_category_2",
    *CONFIDENCE_COLUMNS,
)
# Training stops once the relative loss improvement per iteration falls below this value.
TOLERANCE = 1e-4
SCALED_COLUMNS = [f"{name}_scaled" for name in CONFIDENCE_COLUMNS]


def _feature_columns() -> list[Column]:
    """Return the risk model's categorical features and scaled confidence scores."""
    categorical_features = {
        "prompt": col("prompt_name"),
        "label": col("level_2_category_2"),
        "parent": col("level_1"),
        "path": concat_ws(" > ", "level_1", "level_2"),
        "unaliased": col("level_2") == col("level_2_category_2"),
        "renamed": label_key("level_2") != label_key("level_2_category_2"),
        "unrouted": col("level_1") == col("level_2"),
        **{name: confidence_band(name) for name in CONFIDENCE_COLUMNS},
    }
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in categorical_features.items()
    ]
    scaled_confidences = [
        coalesce(4 * valid_confidence(name) / MAX_CONFIDENCE - 2, lit(0.0)).alias(alias)
        for name, alias in zip(CONFIDENCE_COLUMNS, SCALED_COLUMNS)
    ]
    return [array(*tokens).alias("facts"), *scaled_confidences]


def fit_risk(rows: DataFrame, penalty: float = 2.0) -> PipelineModel:
    """Fit a logistic regression that predicts `is_error` from `INPUT_COLUMNS`.

    The L2 `penalty` is divided by the row count. Confidences are rounded up and identical rows are
    aggregated into weighted samples, so each training iteration scans far fewer rows.
    """
    rounded_df = rows.withColumns(
        {name: ceil(valid_confidence(name)) for name in CONFIDENCE_COLUMNS}
    )
    counts_df = rounded_df.groupBy(
        *INPUT_COLUMNS, col("is_error").cast("double").alias("label")
    ).count()
    train_df = materialize(counts_df.select("label", "count", *_feature_columns()))
    regression = LogisticRegression(
        weightCol="count",
        regParam=penalty / train_df.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=UNBOUNDED_MAX_ITER,
        tol=TOLERANCE,
        predictionCol="",
    )
    stages = [
        build_hashing_tf(train_df, "facts", "hashed_facts"),
        VectorAssembler(
            inputCols=["hashed_facts", *SCALED_COLUMNS], outputCol="features"
        ),
        regression,
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `risk`, the predicted error probability from 0 to 1."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(rows.select("*", *_feature_columns())).select(
        *rows.columns, risk
    )
