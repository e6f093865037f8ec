"""Shared CTEs and SQL fragments for the DuckDB queries."""


def upper(text_expr: str) -> str:
    """Build a Unicode uppercase expression, expanding the sharp s that DuckDB's 1:1 case mapping misses."""
    return f"upper(replace({text_expr}, 'ß', 'ss'))"


SCORED_PREDICTIONS_CTE = """judged AS (
    SELECT *, if(level_2_category_2 = 'OOS (OUT OF STOCK)', 'OOS', level_2_category_2) AS prediction,
           coalesce(gt_category_2 = prediction, false) AS is_match
    FROM predictions)"""

ACCURACY_AGGREGATES = """count(*) AS row_count, count(*) FILTER (is_match) AS matches,
       count(*) FILTER (is_match) / count(*) AS accuracy"""

RANKED_PAIRS_SELECT = """SELECT gt_category_2, prediction, is_match,
       gt_category_2 || ' ; ' || prediction AS pair, row_count,
       100 * row_count / sum(row_count) OVER (PARTITION BY is_match) AS percentage,
       row_number() OVER (PARTITION BY is_match ORDER BY row_count DESC, gt_category_2, prediction)
           AS pair_rank
FROM pairs"""

LABEL_PAIRS_CTES = f"""{SCORED_PREDICTIONS_CTE},
pairs AS (
    SELECT gt_category_2, prediction, is_match, count(*) AS row_count FROM judged
    WHERE gt_category_2 IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL)"""

ELIGIBLE_TICKETS_CTE = """eligible AS (
    SELECT * FROM tickets
    WHERE COLUMNS(*) IS NOT NULL AND new_category_2 IN (SELECT canonical_label FROM label_aliases))"""

STRATIFIED_SAMPLE_CTES = f"""{ELIGIBLE_TICKETS_CTE},
quota AS (SELECT 3000 // greatest(count(DISTINCT new_category_2), 1) AS quota FROM eligible),
by_quota AS (
    SELECT * FROM eligible
    QUALIFY row_number() OVER (PARTITION BY new_category_2 ORDER BY md5('42:' || row_no))
            <= (SELECT quota FROM quota)),
sampled AS (
    SELECT *, 'quota' AS drawn_by FROM by_quota
    UNION ALL
    SELECT *, 'top_up' FROM eligible ANTI JOIN by_quota USING (row_no)
    QUALIFY row_number() OVER (ORDER BY md5('42:top:' || row_no))
            <= 3000 - (SELECT count(*) FROM by_quota))"""

ROUTES_CTE = (
    f"routes AS (SELECT DISTINCT {upper('parent')} AS parent, child FROM label_edges)"
)

DRAFT_ROUTES_CTE = """routes AS (
    SELECT DISTINCT parent, leaf AS child FROM sheet_leaves WHERE parent IS NOT NULL)"""

MODEL_CALLS_CTE = "calls AS (SELECT DISTINCT * FROM model_calls)"

MESSAGES_CTE = """messages AS (
    SELECT DISTINCT * FROM chat_turns WHERE speaker IN ('user', 'agent') AND text IS NOT NULL)"""

TRANSCRIPT_EXPR = (
    "string_agg(speaker || ': ' || text, chr(10) ORDER BY sent_at, message_id)"
)

FORWARD_FILLED_PARENT_EXPR = upper(
    "last_value(level_1 IGNORE NULLS) OVER (ORDER BY ordinal)"
)

SHEET_LEAVES_CTE = f"""sheet_leaves AS (
    SELECT ordinal, {FORWARD_FILLED_PARENT_EXPR} AS parent,
           replace({upper("level_2")}, '_', ' ') AS leaf, level_2_description AS description
    FROM taxonomy_sheet WHERE level_2 IS NOT NULL AND level_2_description IS NOT NULL)"""

SHEET_ENTRIES_CTES = f"""{SHEET_LEAVES_CTE},
entries AS (
    SELECT 'level_1' AS lookup, {upper("level_1")} AS entry_key,
           row_number() OVER (ORDER BY min(ordinal))::INT AS entry_no,
           arg_max(level_1_description, ordinal) AS entry_value
    FROM taxonomy_sheet WHERE level_1 IS NOT NULL AND level_1_description IS NOT NULL
    GROUP BY entry_key
    UNION ALL
    SELECT 'level_2', leaf, row_number() OVER (ORDER BY leaf)::INT, arg_max(description, ordinal)
    FROM sheet_leaves GROUP BY leaf
    UNION ALL
    SELECT 'edge', parent, row_number() OVER (PARTITION BY parent ORDER BY ordinal)::INT, leaf
    FROM sheet_leaves WHERE parent IS NOT NULL)"""

OPTION_LISTS_CTES = f"""{ROUTES_CTE},
offered AS (
    SELECT *, row_number() OVER (PARTITION BY label_level, parent ORDER BY ordinal) AS number
    FROM (SELECT '' AS parent, * FROM label_descriptions WHERE label_level = 1
          UNION ALL
          SELECT parent, d.* FROM routes JOIN label_descriptions d ON child = label_name
          WHERE label_level = 2)),
option_lists AS (
    SELECT label_level, parent, count(number)::INT AS option_count,
           coalesce(string_agg(number || '. ' || label_name
                               || if(label_level = 1, ':', chr(10) || chr(9))
                               || description || chr(10) || chr(10), '' ORDER BY number), '')
               AS option_text
    FROM (SELECT 1 AS label_level, '' AS parent UNION SELECT 2, parent FROM routes)
    LEFT JOIN offered USING (label_level, parent)
    GROUP BY label_level, parent)"""

HEADINGS_PATTERN = (
    "Customer sentiment|Cause of issue|Primary Issue|Primary Concern|Identified Problem|"
    "Contributing Factors|Resolution Offered|Potential Relevant Departments/Persons|Overall Summary"
)
_WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10)"


def label_key(label_expr: str) -> str:
    return rf"regexp_replace(lower({label_expr}), '[^\p{{L}}\p{{N}}_\p{{Z}}\t-\r\x1c-\x1f\x85]', '', 'g')"


def terms(text_expr: str, min_term_length: int = 5) -> str:
    matches_expr = (
        rf"regexp_extract_all(lower({text_expr}), '\p{{L}}{{{min_term_length},}}')"
    )
    dedup_expr = (
        "list_filter(found, lambda term, place: list_position(found, term) = place)"
    )
    return f"list_transform([{matches_expr}], lambda found: {dedup_expr})[1]"


def summary(text_expr: str = "text", min_term_length: int = 5) -> str:
    return f"coalesce(array_to_string({terms(text_expr, min_term_length)}[1:400], ' '), '')"


def section(heading: str) -> str:
    section_expr = f"trim(regexp_extract(summary, '(?is){heading}:(.*?)(?:(?:{HEADINGS_PATTERN}):|$)', 1), {_WHITESPACE_CHARS})"
    return f"CASE WHEN lower({section_expr}) NOT IN ('', 'n/a') THEN {section_expr} END"


def split_bullets(text_expr: str) -> str:
    parts_expr = rf"regexp_split_to_array(' ' || {text_expr}, '[ \t\r\n]-')"
    return f"[trim(part, {_WHITESPACE_CHARS}) FOR part IN {parts_expr} IF trim(part, {_WHITESPACE_CHARS}) <> '']"


def labelled(
    descriptions_table: str = "label_descriptions",
    routes_cte: str = ROUTES_CTE,
    min_parent_term_length: int = 5,
) -> str:
    """Build CTEs that expose the stub model's predictions as `labelled`, given `summarized(id, summary)`."""
    top_label_aggregates = """first(label_name ORDER BY shared DESC, ordinal) AS label,
           ceil(100 * max(shared) / sum(shared)) AS confidence"""
    return f"""{routes_cte},
overlap AS (
    SELECT id, ordinal, label_level, label_name, count(*) AS shared
    FROM (SELECT id, unnest({terms("summary")}) AS term FROM summarized)
    JOIN (SELECT *, unnest({terms("description")}) AS term FROM {descriptions_table}) USING (term)
    WHERE label_level = 2 OR length(term) >= {min_parent_term_length}
    GROUP BY ALL),
first_choice AS (
    SELECT id, coalesce(label, 'UNKNOWN') AS level_1, coalesce(confidence, 1) AS level_1_confidence,
           coalesce(label, 'UNKNOWN') IN (SELECT parent FROM routes) AS routed
    FROM summarized
    LEFT JOIN (SELECT id, {top_label_aggregates} FROM overlap WHERE label_level = 1 GROUP BY id) USING (id)),
second_choice AS (
    SELECT id, {top_label_aggregates}
    FROM overlap JOIN first_choice USING (id) JOIN routes ON parent = level_1 AND child = label_name
    WHERE label_level = 2 GROUP BY id),
labelled AS (
    SELECT * EXCLUDE (model_label, canonical_label),
           coalesce(canonical_label, level_2) AS level_2_category_2
    FROM (SELECT *, if(routed, coalesce(label, 'UNKNOWN'), level_1) AS level_2,
                 if(routed, coalesce(confidence, 1), NULL) AS level_2_confidence
          FROM summarized JOIN first_choice USING (id) LEFT JOIN second_choice USING (id))
    LEFT JOIN label_aliases ON model_label = level_2)"""
