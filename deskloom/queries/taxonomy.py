"""Queries that build, audit and compare the taxonomy lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from deskloom.operators import audit, sheet, spelling, taxonomy
from deskloom.plans import lookups
from deskloom.queries import sql_parts as sql
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load


def build_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three lookup tables from the taxonomy sheet and return one row per entry."""
    sheet_df = load(spark, data_dir, "taxonomy_sheet")
    return lookups.build_taxonomy(
        sheet_df, new_scratch_path(spark, "taxonomy")
    ).rows.drop("key_no")


BUILD_TAXONOMY_SQL = f"WITH {sql.SHEET_ENTRIES_CTES} SELECT * FROM entries"


def sheet_fill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misplaced leaves by comparing parents forward-filled before and after dropping sheet rows."""
    return sheet.find_fill_conflicts(load(spark, data_dir, "taxonomy_sheet"))


SHEET_FILL_CONFLICTS_SQL = f"""
WITH {sql.SHEET_LEAVES_CTE},
filled AS (SELECT ordinal, {sql.FORWARD_FILLED_PARENT_EXPR} AS above FROM taxonomy_sheet)
SELECT ordinal, leaf, parent AS parent_drop_first, above AS parent_fill_first,
       parent IS DISTINCT FROM above AS differs
FROM sheet_leaves JOIN filled USING (ordinal)"""


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entries of all readable archived JSON lookup files in document order."""
    files_df = load(spark, data_dir, "lookup_files")
    return lookups.import_lookup_files(
        files_df, new_scratch_path(spark, "lookups")
    ).rows


def option_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numbered option lists used in prompts: one for level 1 and one per parent."""
    options_df = taxonomy.option_lists(
        load(spark, data_dir, "label_descriptions"),
        load(spark, data_dir, "label_edges"),
    )
    option_count = size("options").alias("option_count")
    return options_df.select("label_level", "parent", option_count, "option_text")


OPTION_LISTS_SQL = f"WITH {sql.OPTION_LISTS_CTES} SELECT * FROM option_lists"


def taxonomy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup inconsistencies that prevent correct predictions or cause them to be scored as errors."""
    return audit.audit_taxonomy(
        taxonomy.Taxonomy.load(spark, data_dir),
        load(spark, data_dir, "business_labels"),
        load(spark, data_dir, "predictions"),
    )


TAXONOMY_AUDIT_SQL = f"""
WITH {sql.ROUTES_CTE},
leaves AS (SELECT label_name FROM label_descriptions WHERE label_level = 2),
issues(issue, label_name) AS (
    SELECT 'two_parents', child FROM routes GROUP BY child HAVING count(*) > 1
    UNION SELECT 'no_description', child FROM routes WHERE child NOT IN (FROM leaves)
    UNION SELECT 'no_alias', child FROM routes ANTI JOIN label_aliases ON child = model_label
    UNION SELECT 'no_business_parent', child FROM routes LEFT JOIN label_aliases ON child = model_label
          WHERE {sql.label_key("coalesce(canonical_label, child)")}
                NOT IN (SELECT {sql.label_key("leaf")} FROM business_labels)
    UNION SELECT 'never_offered', label_name FROM leaves ANTI JOIN routes ON child = label_name
    UNION SELECT 'unused_alias', model_label FROM label_aliases ANTI JOIN routes ON child = model_label
    UNION SELECT 'no_children', label_name
          FROM label_descriptions ANTI JOIN routes ON parent = label_name WHERE label_level = 1
    UNION SELECT 'never_eligible', leaf
          FROM business_labels ANTI JOIN label_aliases ON leaf = canonical_label)
SELECT issue, label_name,
       (SELECT count(*) FROM predictions
        WHERE label_name = CASE issue WHEN 'no_children' THEN level_1
                                      WHEN 'never_eligible' THEN gt_category_2
                                      ELSE level_2 END) AS affected_rows
FROM issues"""


def taxonomy_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the draft sheet against the current taxonomy, with the current ticket count for each leaf."""
    table_names = ("taxonomy_sheet", "label_descriptions", "label_edges", "predictions")
    return audit.release_diff(*(load(spark, data_dir, name) for name in table_names))


TAXONOMY_RELEASE_DIFF_SQL = f"""
WITH {sql.SHEET_LEAVES_CTE}, {sql.ROUTES_CTE},
draft AS (
    SELECT leaf, arg_max(description, ordinal) AS wording, list_sort(list_distinct(list(parent))) AS parents
    FROM sheet_leaves GROUP BY leaf),
in_use AS (
    SELECT coalesce(child, label_name) AS leaf, arg_max(description, ordinal) AS wording,
           list_sort(list_distinct(list(parent))) AS parents
    FROM routes FULL JOIN (FROM label_descriptions WHERE label_level = 2) ON child = label_name
    GROUP BY ALL)
SELECT leaf,
       CASE WHEN in_use.parents IS NULL THEN 'added' WHEN draft.parents IS NULL THEN 'removed'
            WHEN draft.parents <> in_use.parents THEN 'moved'
            WHEN draft.wording IS DISTINCT FROM in_use.wording THEN 'reworded'
            ELSE 'same' END AS change,
       (SELECT count(DISTINCT ticket_id) FROM predictions WHERE level_2 = leaf) AS tickets
FROM draft FULL JOIN in_use USING (leaf)"""


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for predictions with typos or extra formatting, and report the errors each would fix."""
    return spelling.suggest_aliases(
        load(spark, data_dir, "predictions"), load(spark, data_dir, "label_aliases")
    )


def score_alias_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of all stored predictions under each archived alias release."""
    input_dfs = load(spark, data_dir, "predictions"), load(
        spark, data_dir, "lookup_files"
    )
    return lookups.score_alias_releases(
        *input_dfs, new_scratch_path(spark, "releases")
    ).rows
