"""Bag-of-words Naive Bayes chat classifier: a cheap baseline that trains in one pass."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    col,
    concat,
    element_at,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from deskloom.learning.fitting import build_hashing_tf

SMOOTHING = 0.03


def with_words(chats: DataFrame) -> DataFrame:
    """Replace `text` with `words`, an array of its distinct tokens.

    Words before the agent's first turn are also emitted as separate `^`-prefixed tokens, because
    customers tend to state their problem first and go off topic later.
    """
    text = lower("text")
    word_pattern = lit(r"\p{L}+")
    opening_words = regexp_extract_all(
        substring_index(text, "agent:", 1), word_pattern, 0
    )
    prefixed_words = transform(opening_words, lambda word: concat(lit("^"), word))
    words = array_union(regexp_extract_all(text, word_pattern, 0), prefixed_words)
    return chats.withColumn("words", words).drop("text")


def _fit(examples: DataFrame, targets: dict[str, Column]) -> PipelineModel:
    """Fit one classifier per target on shared hashed word features."""
    index_cols = {name: f"{name}_index" for name in targets}
    classifiers = [
        NaiveBayes(
            smoothing=SMOOTHING,
            labelCol=index_col,
            predictionCol="",
            rawPredictionCol=f"{name}_scores",
            probabilityCol=f"{name}_beliefs",
        )
        for name, index_col in index_cols.items()
    ]
    stages = [
        StringIndexer(inputCols=list(index_cols), outputCols=list(index_cols.values())),
        build_hashing_tf(examples, "words", "features"),
        *classifiers,
    ]
    return Pipeline(stages=stages).fit(examples.withColumns(targets))


def _scored(model: PipelineModel, chats: DataFrame) -> DataFrame:
    return PipelineModel(model.stages[1:]).transform(chats)


def _argmax_label(labels: list[str], scores: Column) -> Column:
    return element_at(
        lit(labels), array_position(scores, array_max(scores)).cast("int")
    )


def fit_labels(examples: DataFrame) -> PipelineModel:
    """Fit a classifier that predicts `true_label` from `words`."""
    return _fit(examples, {"label": col("true_label")})


def predict_labels(model: PipelineModel, chats: DataFrame) -> DataFrame:
    """Add `predicted_label` and the model's `probability` for it."""
    (labels,) = model.stages[0].labelsArray
    probabilities = col("beliefs")
    return (
        _scored(model, chats)
        .withColumn("beliefs", vector_to_array("label_beliefs"))
        .select(
            *chats.columns,
            _argmax_label(list(labels), probabilities).alias("predicted_label"),
            array_max(probabilities).alias("probability"),
        )
    )


def fit_two_levels(examples: DataFrame) -> PipelineModel:
    """Fit classifiers for `true_parent` and `true_label` on `words`. The model stores each label's parent."""
    path = to_json(array("true_parent", "true_label"))
    return _fit(examples, {"parent": col("true_parent"), "path": path})


def predict_two_levels(model: PipelineModel, chats: DataFrame) -> DataFrame:
    """Add `predicted_parent` and `predicted_label`, the most likely label under that parent."""
    parents, paths = model.stages[0].labelsArray
    label_parents, labels = zip(*map(json.loads, paths))
    masked_scores = zip_with(
        lit(list(label_parents)),
        vector_to_array("path_scores"),
        lambda parent, score: when(parent == col("predicted_parent"), score),
    )
    return (
        _scored(model, chats)
        .withColumn(
            "predicted_parent",
            _argmax_label(list(parents), vector_to_array("parent_scores")),
        )
        .withColumn("own_labels", masked_scores)
        .withColumn("predicted_label", _argmax_label(list(labels), col("own_labels")))
        .select(*chats.columns, "predicted_parent", "predicted_label")
    )
