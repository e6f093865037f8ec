"""Refine label descriptions with discriminative terms from customer chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    transform,
)

from deskloom.functions.text import terms
from deskloom.operators.evaluation import TOP_PAIRS, pair_counts, top_confusions
from deskloom.operators.joins import with_share
from deskloom.operators.ordering import top_n_per_group
from deskloom.operators.taxonomy import Taxonomy, routes, with_canonical_label
from deskloom.sources.scratch import stage


def term_hashes(text_col: str) -> Column:
    """Hash each term in a text column. Collisions only cause false positives when matching terms."""
    return transform(terms(text_col), lambda term: F.hash(term))


def contains_changed_term(
    hashes_col: str, before: DataFrame, after: DataFrame
) -> Column:
    """Check whether a `term_hashes` column contains a term added to or removed from any option's description.

    Compares the `before` and `after` description tables. If an option is added, removed, renamed or
    moved, all of its terms count as changed.
    """
    option_key = "ordinal", "label_level", "label_name"
    old_terms, new_terms = (
        df.select(*option_key, explode(terms("description")).alias("term"))
        for df in (before, after)
    )
    changed_hashes = (
        old_terms.exceptAll(new_terms)
        .union(new_terms.exceptAll(old_terms))
        .agg(collect_set(F.hash("term")))
        .first()[0]
    )
    return (
        expr(
            f"exists({hashes_col}, held -> held IN ({', '.join(map(str, changed_hashes))}))"
        )
        if changed_hashes
        else lit(False)
    )


class TermReworder:
    """Appends discriminative terms to the descriptions of the most frequently misclassified labels.

    A term is discriminative for a ground-truth label if it appears in at least `min_rows` of that label's
    `summaries`, and those account for at least `min_precision` of all summaries containing the term.
    """

    def __init__(
        self,
        summaries: DataFrame,
        pairs: int = TOP_PAIRS,
        terms_per_label: int = 5,
        min_rows: int = 5,
        min_precision: float = 0.5,
    ):
        self.pairs = pairs
        self.terms_per_label = terms_per_label
        label_terms = summaries.select(
            "gt_category_2", explode(terms("summary")).alias("term")
        )
        term_stats = with_share(
            label_terms.groupBy("gt_category_2", "term").count(), "count", ["term"]
        )
        self.telling = stage(
            term_stats.filter(
                (col("count") >= min_rows) & (col("share") >= min_precision)
            )
        )

    def __call__(self, taxonomy: Taxonomy, predictions: DataFrame) -> DataFrame:
        """Return updated descriptions. A leaf's terms are also added to its parents so that chats are routed to it."""
        confusions = top_confusions(pair_counts(predictions, patches={}), self.pairs)
        label_cols = ["label_level", "label_name"]
        route_labels = (
            with_canonical_label(
                routes(taxonomy.edges), taxonomy.aliases, name="gt_category_2"
            )
            .join(confusions, "gt_category_2", "left_semi")
            .select(
                "gt_category_2",
                expr("stack(2, 1, level_1, 2, level_2)").alias(*label_cols),
            )
            .distinct()
        )
        missing_terms = (
            route_labels.join(taxonomy.descriptions, label_cols)
            .join(self.telling, "gt_category_2")
            .filter(~array_contains(terms("description"), col("term")))
        )
        additions = (
            top_n_per_group(
                missing_terms,
                self.terms_per_label,
                [desc("count"), "term"],
                ["ordinal", "gt_category_2"],
            )
            .groupBy("ordinal")
            .agg(array_join(sort_array(collect_set("term")), ", ").alias("added"))
        )
        extended_description = concat("description", lit(" Also: "), "added", lit("."))
        return (
            taxonomy.descriptions.join(additions, "ordinal", "left")
            .withColumn("description", coalesce(extended_description, "description"))
            .drop("added")
        )
