"""Consistency checks for the taxonomy lookup tables, and diffs against a draft taxonomy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from deskloom.operators.hierarchy import with_parent
from deskloom.operators.sheet import sheet_leaves
from deskloom.operators.taxonomy import Taxonomy, routes, with_canonical_label

# Maps each issue to (role the label has, role it is missing, affected predictions column).
ISSUES = {
    "two_parents": ("child", "single_parent", "level_2"),
    "no_description": ("child", "described_leaf", "level_2"),
    "no_alias": ("child", "alias", "level_2"),
    "no_business_parent": ("child", "placed", "level_2"),
    "never_offered": ("described_leaf", "child", "level_2"),
    "unused_alias": ("alias", "child", "level_2"),
    "no_children": ("described_parent", "parent", "level_1"),
    "never_eligible": ("business_leaf", "alias_target", "gt_category_2"),
}


def _label_roles(taxonomy: Taxonomy, business_labels: DataFrame) -> DataFrame:
    """Return each `label_name` in the lookup tables with its set of `roles`."""
    paths = routes(taxonomy.edges)
    canonical_paths = with_canonical_label(paths, taxonomy.aliases, name="target")
    mapped_paths = with_parent(canonical_paths, business_labels, "target").na.drop(
        subset="ai_category_1"
    )
    descriptions = taxonomy.descriptions
    labels_by_role = {
        "parent": paths.select("level_1"),
        "child": paths.select("level_2"),
        "single_parent": paths.groupBy("level_2")
        .count()
        .filter("count = 1")
        .select("level_2"),
        "placed": mapped_paths.select("level_2"),
        "described_parent": descriptions.filter(col("label_level") == 1).select(
            "label_name"
        ),
        "described_leaf": descriptions.filter(col("label_level") == 2).select(
            "label_name"
        ),
        "alias": taxonomy.aliases.select("model_label"),
        "alias_target": taxonomy.aliases.select("canonical_label"),
        "business_leaf": business_labels.select("leaf"),
    }
    role_dfs = (
        df.toDF("label_name").withColumn("role", lit(role))
        for role, df in labels_by_role.items()
    )
    label_roles = reduce(DataFrame.unionByName, role_dfs)
    return label_roles.groupBy("label_name").agg(collect_set("role").alias("roles"))


def audit_taxonomy(
    taxonomy: Taxonomy, business_labels: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one row per issue and label, with the number of stored predictions affected."""

    def check_rule(
        issue: str, present_role: str, missing_role: str, column: str
    ) -> Column:
        is_violated = array_contains("roles", present_role) & ~array_contains(
            "roles", missing_role
        )
        return when(
            is_violated, struct(lit(issue).alias("issue"), lit(column).alias("column"))
        )

    violations = array_compact(
        array(*(check_rule(issue, *rule) for issue, rule in ISSUES.items()))
    )
    usage_counts = (
        predictions.unpivot(
            [], ["level_1", "level_2", "gt_category_2"], "column", "label_name"
        )
        .groupBy("column", "label_name")
        .agg(count("*").alias("affected_rows"))
    )
    return (
        _label_roles(taxonomy, business_labels)
        .select("label_name", inline(violations))
        .join(usage_counts, ["column", "label_name"], "left")
        .na.fill({"affected_rows": 0})
        .select("issue", "label_name", "affected_rows")
    )


def release_diff(
    sheet: DataFrame, descriptions: DataFrame, edges: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Diff a draft sheet against the current lookups, returning each leaf's change and ticket count."""
    leaf_dfs = [
        sheet_leaves(sheet).withColumn("drafted", lit(True)),
        routes(edges).toDF("parent", "leaf").withColumn("drafted", lit(False)),
        descriptions.filter(col("label_level") == 2).select(
            "ordinal",
            col("label_name").alias("leaf"),
            "description",
            lit(False).alias("drafted"),
        ),
    ]
    is_draft = col("drafted")
    description_struct = struct("ordinal", "description")
    per_parent = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), leaf_dfs)
        .groupBy("leaf", "parent")
        .agg(
            bool_or(is_draft).alias("in_draft"),
            bool_or(~is_draft).alias("in_use"),
            F.max(when(is_draft, description_struct)).alias("new"),
            F.max(when(~is_draft, description_struct)).alias("old"),
        )
    )
    parent_changed = col("parent").isNotNull() & (col("in_draft") != col("in_use"))
    change_type = (
        when(~bool_or("in_use"), "added")
        .when(~bool_or("in_draft"), "removed")
        .when(bool_or(parent_changed), "moved")
        .when(F.max("new")["description"] == F.max("old")["description"], "same")
        .otherwise("reworded")
    )
    ticket_counts = predictions.groupBy(col("level_2").alias("leaf")).agg(
        count_distinct("ticket_id").alias("tickets")
    )
    changes = per_parent.groupBy("leaf").agg(change_type.alias("change"))
    return changes.join(ticket_counts, "leaf", "left").na.fill({"tickets": 0})
