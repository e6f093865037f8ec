"""Error analysis: attribution by stage, discriminative terms, and clusters of confused labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, when

from deskloom.functions.text import terms
from deskloom.operators.components import connected_components
from deskloom.operators.evaluation import (
    PAIR_COLUMNS,
    TOP_PAIRS,
    with_match_flag,
    pair_counts,
    top_confusions,
)
from deskloom.operators.joins import broadcast_if_small, with_membership
from deskloom.operators.ordering import top_n_per_group
from deskloom.operators.taxonomy import routes, with_canonical_label
from deskloom.sources.scratch import materialize


def attribute_errors(
    predictions: DataFrame, edges: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Count each prompt's incorrect predictions by the first step that failed."""
    ground_truth = col("gt_category_2")
    is_unlabelled = (ground_truth.isNull() | col("prediction").isNull()).alias(
        "unlabelled"
    )
    errors = (
        with_match_flag(predictions)
        .filter(~col("is_match"))
        .groupBy("prompt_name", ground_truth, "level_1", "level_2", is_unlabelled)
        .count()
    )
    paths = with_canonical_label(routes(edges), aliases, name="gt_category_2")
    # Each cause applies when no taxonomy path matches the row on these join keys.
    join_keys_by_cause = {
        "unreachable": ["gt_category_2"],
        "invalid_level_1": ["level_1"],
        "wrong_level_1": ["level_1", "gt_category_2"],
        "invalid_level_2": ["level_1", "level_2"],
    }
    errors = with_canonical_label(errors, aliases, name="target")
    cause = when(col("unlabelled"), "missing_label").when(
        col("target") == ground_truth, "stale_alias"
    )
    for name, join_keys in join_keys_by_cause.items():
        errors = with_membership(errors, paths.select(*join_keys), f"not_{name}")
        cause = cause.when(~col(f"not_{name}"), name)
    prompt_errors = F.sum("row_count").over(Window.partitionBy("prompt_name"))
    return (
        errors.groupBy("prompt_name", cause.otherwise("wrong_level_2").alias("cause"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", col("row_count") / prompt_errors)
    )


def confusion_terms(
    predictions: DataFrame, max_pairs: int = TOP_PAIRS, terms_per_pair: int = 10
) -> DataFrame:
    """Find the summary terms that distinguish the top confusion pairs from correct predictions.

    Terms are ranked by their relative document frequency in the pair's rows minus that in the
    control group: the correctly classified rows with the same ground-truth label.
    """
    ground_truth, prediction = map(col, PAIR_COLUMNS)
    summarized = predictions.filter(col("summary").isNotNull())
    counts = materialize(pair_counts(summarized))
    controls = counts.filter("is_match").select(
        ground_truth, col("row_count").alias("controls")
    )
    top_pairs = materialize(
        top_confusions(counts, max_pairs).join(controls, "gt_category_2", "left")
    )
    pairs_with_controls = top_pairs.select(
        ground_truth, explode(array(*PAIR_COLUMNS)).alias("prediction")
    )
    term_counts = materialize(
        with_match_flag(summarized)
        .join(broadcast_if_small(pairs_with_controls), PAIR_COLUMNS, "left_semi")
        .select(*PAIR_COLUMNS, explode(terms("summary")).alias("term"))
        .groupBy(*PAIR_COLUMNS, "term")
        .count()
    )
    control_terms = term_counts.filter(ground_truth == prediction).select(
        ground_truth, "term", col("count").alias("right_rows")
    )
    # Cross-multiply the two frequencies so that their difference stays exact.
    error_count, control_count = (
        col(c).cast("decimal(19)") for c in ("wrong_rows", "right_rows")
    )
    frequency_diff = error_count * col("controls") - control_count * col("row_count")
    scored_terms = (
        term_counts.withColumnRenamed("count", "wrong_rows")
        .join(top_pairs, PAIR_COLUMNS)
        .join(control_terms, ["gt_category_2", "term"], "left")
        .na.fill({"right_rows": 0, "controls": 1})
        .withColumn("gap", frequency_diff)
    )
    return top_n_per_group(
        scored_terms, terms_per_pair, [desc("gap"), "term"], PAIR_COLUMNS
    ).select(
        *PAIR_COLUMNS,
        "term",
        "wrong_rows",
        "right_rows",
        col("position").cast("int").alias("term_rank"),
    )


def confusion_clusters(
    predictions: DataFrame, min_rows: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Cluster ground-truth labels into the connected components of the confusion graph.

    Two labels share an edge if one is misclassified as the other in at least `min_rows` and
    `min_share` of its rows. Each cluster is identified by its first label in sort order;
    `inner_errors` counts all misclassifications within it.
    """
    ground_truth, prediction = map(col, PAIR_COLUMNS)
    counts = materialize(pair_counts(predictions.filter(ground_truth.isNotNull())))
    support = counts.groupBy(ground_truth).agg(F.sum("row_count").alias("support"))
    errors = counts.filter(ground_truth != prediction)
    edges = (
        errors.filter(col("row_count") >= min_rows)
        .join(support, "gt_category_2")
        .filter(col("row_count") >= col("support") * lit(Decimal(str(min_share))))
        .join(
            support.select(ground_truth.alias("prediction")), "prediction", "left_semi"
        )
    )
    components = connected_components(
        support.select(ground_truth), edges.select(*PAIR_COLUMNS)
    )
    intra_cluster_errors = (
        errors.join(components.toDF("gt_category_2", "cluster"), "gt_category_2")
        .join(components.toDF("prediction", "cluster"), ["prediction", "cluster"])
        .groupBy("cluster")
        .agg(F.sum("row_count").alias("inner_errors"))
    )
    labels = components.toDF("label_name", "cluster")
    return (
        labels.join(
            labels.groupBy("cluster").agg(count("*").alias("cluster_size")), "cluster"
        )
        .join(intra_cluster_errors, "cluster", "left")
        .na.fill({"inner_errors": 0})
        .select("label_name", "cluster", "cluster_size", "inner_errors")
    )
