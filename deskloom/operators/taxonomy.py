"""The model's taxonomy: lookup tables, prompt option lists and label aliases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from deskloom.functions.labels import normalize_parent, labels_match
from deskloom.operators.joins import broadcast_if_small
from deskloom.sources.tables import load

# Prompt option format for each level. The arguments are number, label and description.
OPTION_FORMATS = {1: "%d. %s:%s\n\n", 2: "%d. %s\n\t%s\n\n"}
UNNUMBERED_OPTION_FORMAT = "%s: %s\n"


@dataclass(frozen=True)
class Taxonomy:
    """The `label_descriptions`, `label_edges` and `label_aliases` tables that belong together."""

    descriptions: DataFrame
    edges: DataFrame
    aliases: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Taxonomy:
        tables = ("label_descriptions", "label_edges", "label_aliases")
        return cls(*(load(spark, data_dir, table) for table in tables))


def routes(edges: DataFrame) -> DataFrame:
    """Return the distinct (`level_1`, `level_2`) label pairs allowed by `edges`."""
    return edges.select(
        normalize_parent("parent").alias("level_1"), col("child").alias("level_2")
    ).distinct()


def option_lists(
    descriptions: DataFrame, edges: DataFrame, numbered: bool = True
) -> DataFrame:
    """Build the prompt option lists: one for level 1, with an empty `parent`, and one per parent.

    `options` holds the labels and descriptions sorted by description `ordinal`, and `option_text`
    is that list formatted for a prompt. A parent with no described children gets an empty list.
    """
    entry = struct("ordinal", "label_name", "description")
    options = sort_array(collect_list(when(col("ordinal").isNotNull(), entry)))
    level_1 = descriptions.filter(col("label_level") == 1).agg(options.alias("options"))
    leaves = descriptions.filter(col("label_level") == 2)
    level_2 = (
        routes(edges)
        .join(leaves, col("level_2") == col("label_name"), "left")
        .groupBy(col("level_1").alias("parent"))
        .agg(options.alias("options"))
    )

    def render_options(options_df: DataFrame, level: int) -> DataFrame:
        def format_option(option: Column, index: Column) -> Column:
            fields = option["label_name"], option["description"]
            if numbered:
                return format_string(OPTION_FORMATS[level], index + 1, *fields)
            return format_string(UNNUMBERED_OPTION_FORMAT, *fields)

        text = array_join(transform("options", format_option), "").alias("option_text")
        return options_df.select(
            lit(level).alias("label_level"), "parent", "options", text
        )

    return render_options(level_1.withColumn("parent", lit("")), 1).unionByName(
        render_options(level_2, 2)
    )


def with_canonical_label(
    df: DataFrame,
    aliases: DataFrame,
    answer_col: str = "level_2",
    name: str = "level_2_category_2",
) -> DataFrame:
    """Add the canonical label for `answer_col`. Answers without an alias pass through unchanged."""
    lookup = aliases.select(
        col("model_label").alias("_alias"), col("canonical_label").alias("_target")
    )
    return (
        df.join(broadcast_if_small(lookup), col(answer_col) == col("_alias"), "left")
        .withColumn(name, coalesce("_target", answer_col))
        .drop("_alias", "_target")
    )


def remap(predictions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Reapply `aliases` to stored predictions, adding `old_label` and before/after match flags."""
    old_label = col("old_label")
    new_label = col("level_2_category_2")
    return with_canonical_label(
        predictions.withColumn("old_label", new_label), aliases
    ).withColumns(
        {
            "changed": ~old_label.eqNullSafe(new_label),
            "was_match": labels_match("gt_category_2", old_label),
            "is_match": labels_match("gt_category_2", new_label),
        }
    )
