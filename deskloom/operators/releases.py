"""Score stored model answers under each archived release of the label aliases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    try_divide,
)

from deskloom.functions.expressions import total, sum_where
from deskloom.functions.labels import LABEL_PATCHES, patch_label, labels_match
from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.ordering import with_row_number
from deskloom.sources.scratch import materialize

_ANSWER_COLUMNS = ["level_2", "gt_category_2"]


def score_releases(
    predictions: DataFrame,
    releases: DataFrame,
    aliases: DataFrame,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> DataFrame:
    """Compute accuracy per `release_name`, and count rows `repaired` or `broken` since the previous release.

    `aliases` has `release_name`, `model_label` and `canonical_label`. Releases are ordered by name length,
    then by name, and the first is compared against a baseline with no aliases. A release affects only
    the answers it has an alias for, so only those are rescored.
    """
    is_baseline_match = labels_match("gt_category_2", patch_label("level_2", patches))
    answers = materialize(
        predictions.groupBy(*_ANSWER_COLUMNS)
        .count()
        .withColumn("unaliased", is_baseline_match)
    )
    row_count, baseline_matches = answers.agg(
        total("count"), sum_where("unaliased", "count")
    ).first()
    ordered_releases = with_row_number(
        releases, [length("release_name"), "release_name"], name="release_no"
    )

    is_match = labels_match("gt_category_2", patch_label("canonical_label", patches))
    release_entry = struct(
        "release_no", is_match.alias("now"), lit(None).cast("boolean").alias("before")
    )
    next_release_entry = struct(
        (col("release_no") + 1).alias("release_no"),
        lit(None).alias("now"),
        is_match.alias("before"),
    )
    is_correct = coalesce("now", "unaliased")
    was_correct = coalesce("before", "unaliased")
    changes = (
        answers.join(
            broadcast_if_small(aliases.join(ordered_releases, "release_name")),
            expr("level_2 = model_label"),
        )
        .select(*answers.columns, inline(array(release_entry, next_release_entry)))
        .groupBy("release_no", *answers.columns)
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy("release_no")
        .agg(
            sum_where(isnotnull("now"), "count").alias("aliased_rows"),
            (sum_where(is_correct, "count") - sum_where("unaliased", "count")).alias(
                "gained"
            ),
            sum_where(is_correct & ~was_correct, "count").alias("repaired"),
            sum_where(was_correct & ~is_correct, "count").alias("broken"),
        )
    )
    alias_counts = aliases.groupBy("release_name").agg(count("*").alias("aliases"))
    matches = col("gained") + baseline_matches
    return (
        ordered_releases.join(alias_counts, "release_name", "left")
        .join(changes, "release_no", "left")
        .na.fill(0)
        .select(
            "release_name",
            "aliases",
            lit(row_count).cast("bigint").alias("row_count"),
            "aliased_rows",
            matches.alias("matches"),
            try_divide(matches, lit(row_count)).alias("accuracy"),
            "repaired",
            "broken",
        )
    )
