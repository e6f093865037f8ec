"""Cluster summaries into topics using spherical k-means over TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

from deskloom.functions.summaries import ANY_HEADING
from deskloom.functions.text import extract_terms
from deskloom.learning.fitting import UNBOUNDED_MAX_ITER
from deskloom.operators.joins import repartition_if_small, with_share
from deskloom.operators.ordering import top_n_per_group
from deskloom.sources.scratch import materialize

HASH_BUCKETS = 4096
# Training stops once no centroid moves by more than this cosine distance.
TOLERANCE = 1e-3


def _content_terms() -> Column:
    """Extract a summary's terms, excluding headings so that summaries do not cluster by prompt."""
    return extract_terms(regexp_replace("summary", rf"(?i)\b{ANY_HEADING}", " "))


def assign_topics(
    summaries: DataFrame, num_topics: int = 20, seed: int = 42
) -> DataFrame:
    """Cluster rows by `summary` and return `row_no`, `terms` and a `topic` from 1 to `num_topics`."""
    texts_df = repartition_if_small(summaries.select("row_no", "summary"))
    terms_df = materialize(texts_df.select("row_no", _content_terms().alias("terms")))
    if terms_df.isEmpty():
        return terms_df.withColumn("topic", lit(1))
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=HASH_BUCKETS),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        VectorAssembler(inputCols=["weights", "floor"], outputCol="features"),
        KMeans(
            k=num_topics,
            seed=seed,
            maxIter=UNBOUNDED_MAX_ITER,
            tol=TOLERANCE,
            distanceMeasure="cosine",
        ),
    ]
    # Cosine distance is undefined for zero vectors, so add a small constant feature to every row.
    terms_df = terms_df.withColumn("floor", lit(1e-3))
    clustered_df = Pipeline(stages=stages).fit(terms_df).transform(terms_df)
    return clustered_df.select(
        "row_no", "terms", (col("prediction") + 1).alias("topic")
    )


def describe_topics(assignments: DataFrame, terms_per_topic: int = 5) -> DataFrame:
    """Return each topic's `size` and `topic_terms`, the terms that are frequent in it and rare elsewhere."""
    terms_df = assignments.select(
        "topic", explode(array_distinct("terms")).alias("term")
    )
    term_counts_df = with_share(
        terms_df.groupBy("topic", "term").count(), "count", ["term"]
    )
    scored_df = term_counts_df.withColumn("score", col("count") * col("share"))
    top_terms_df = top_n_per_group(
        scored_df, terms_per_topic, [desc("score"), "term"], ["topic"]
    )
    topic_terms_df = top_terms_df.groupBy("topic").agg(
        sort_array(collect_list(struct("position", "term")))["term"].alias(
            "topic_terms"
        )
    )
    sizes_df = assignments.groupBy("topic").agg(count("*").alias("size"))
    empty_terms = array().cast("array<string>")
    return sizes_df.join(topic_terms_df, "topic", "left").withColumn(
        "topic_terms", coalesce("topic_terms", empty_terms)
    )
