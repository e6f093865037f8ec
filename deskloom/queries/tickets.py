"""Queries that validate, upsert and sample the ticket export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskloom.operators import sampling, tickets
from deskloom.plans import ingest
from deskloom.queries import sql_parts as sql
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load

LABEL_COLUMN = "new_category_2"


def _load_export_and_eligible_tickets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    export_df = load(spark, data_dir, "tickets")
    return export_df, tickets.eligible(
        export_df, load(spark, data_dir, "label_aliases")
    )


def screen_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export row for use in evaluation and report the reason for any rejection."""
    export_df = load(spark, data_dir, "tickets")
    aliases_df = load(spark, data_dir, "label_aliases")
    validated_df = ingest.validate_tickets(
        export_df, aliases_df, new_scratch_path(spark, "screened")
    ).rows
    return validated_df.select("row_no", "ticket_id", "status", "missing_columns")


SCREEN_TICKETS_SQL = """
SELECT row_no, ticket_id,
       CASE WHEN missing <> '' THEN 'incomplete'
            WHEN new_category_2 IN (SELECT canonical_label FROM label_aliases) THEN 'eligible'
            ELSE 'unmapped_label' END AS status,
       missing AS missing_columns
FROM (SELECT *, concat_ws(',',
          if(ticket_id IS NULL, 'ticket_id', NULL), if(created_at IS NULL, 'created_at', NULL),
          if(text IS NULL, 'text', NULL), if(new_category_1 IS NULL, 'new_category_1', NULL),
          if(new_category_2 IS NULL, 'new_category_2', NULL),
          if(new_department IS NULL, 'new_department', NULL),
          if(old_category_2 IS NULL, 'old_category_2', NULL)) AS missing
      FROM tickets)"""


def eligible_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows eligible for evaluation in the ground-truth schema used by the labelling jobs."""
    return tickets.as_ground_truth(
        _load_export_and_eligible_tickets(spark, data_dir)[1]
    )


ELIGIBLE_TICKETS_SQL = f"""
WITH {sql.ELIGIBLE_TICKETS_CTE}
SELECT row_no, ticket_id, new_category_1 AS gt_category_1, new_department AS gt_department,
       new_category_2 AS gt_category_2, text
FROM eligible"""


def upsert_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a stored table in two batches and return the latest row per ticket."""
    output_path = new_scratch_path(spark, "tickets")
    for batch_df in ingest.split_into_batches(load(spark, data_dir, "tickets"), 2):
        current_df = ingest.upsert_tickets(batch_df, output_path).rows
    return current_df


UPSERT_TICKETS_SQL = """
SELECT ticket_id, row_no, created_at, text, new_category_1, new_category_2, new_department,
       old_category_2, count(*) OVER ticket AS versions,
       count(DISTINCT new_category_2) OVER ticket > 1 AS relabelled
FROM tickets WHERE ticket_id IS NOT NULL
WINDOW ticket AS (PARTITION BY ticket_id)
QUALIFY row_no = max(row_no) OVER ticket"""


def relabel_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement between original and corrected human labels as a baseline for the model."""
    return tickets.relabel_agreement(load(spark, data_dir, "tickets"))


RELABEL_AGREEMENT_SQL = """
WITH labelled AS (FROM tickets WHERE old_category_2 IS NOT NULL AND new_category_2 IS NOT NULL),
counted AS (
    SELECT new_category_2 AS label, count(*) AS row_count,
           count(*) FILTER (old_category_2 = new_category_2) AS agreed
    FROM labelled GROUP BY ROLLUP (new_category_2))
SELECT label AS new_category_2, row_count, agreed, agreed / nullif(row_count, 0) AS agreement,
       (SELECT old_category_2 FROM labelled
        WHERE old_category_2 <> labelled.new_category_2
          AND (label IS NULL OR label = labelled.new_category_2)
        GROUP BY old_category_2 ORDER BY count(*) DESC, old_category_2 LIMIT 1) AS top_old_label
FROM counted"""


def label_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily tickets per label and flag spikes relative to the trailing seven-day average."""
    return tickets.flag_volume_spikes(load(spark, data_dir, "tickets"))


LABEL_VOLUME_SPIKES_SQL = """
WITH newest AS (
    FROM tickets WHERE ticket_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY ticket_id)),
daily AS (
    SELECT new_category_2, make_timestamp(epoch_us(created_at))::DATE AS ticket_day, count(*) AS tickets
    FROM newest WHERE created_at IS NOT NULL AND new_category_2 IS NOT NULL GROUP BY ALL),
weekly AS (
    SELECT *, (SELECT coalesce(sum(tickets), 0) FROM daily b
               WHERE b.new_category_2 = a.new_category_2
                 AND b.ticket_day BETWEEN a.ticket_day - 7 AND a.ticket_day - 1) AS earlier
    FROM daily a)
SELECT new_category_2, ticket_day, tickets, earlier / 7 AS baseline,
       tickets >= 10 AND tickets * 7 >= 3 * earlier
           AND ticket_day >= (SELECT min(ticket_day) FROM daily) + 7 AS is_spike
FROM weekly"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 3,000 eligible rows using an equal quota per label, then fill any shortfall."""
    export_df, eligible_df = _load_export_and_eligible_tickets(spark, data_dir)
    sample_df = sampling.sample_stratified(eligible_df, LABEL_COLUMN).picks
    return sampling.fetch_sampled_rows(export_df, sample_df).select(
        "row_no", "ticket_id", LABEL_COLUMN, "drawn_by"
    )


STRATIFIED_SAMPLE_SQL = f"""
WITH {sql.STRATIFIED_SAMPLE_CTES}
SELECT row_no, ticket_id, new_category_2, drawn_by FROM sampled"""


def sample_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one eligible row per label for a low-cost test of a new prompt."""
    export_df, eligible_df = _load_export_and_eligible_tickets(spark, data_dir)
    return sampling.fetch_sampled_rows(
        export_df, sampling.draw_per_label(eligible_df, LABEL_COLUMN, size=1)
    ).select(
        LABEL_COLUMN,
        "row_no",
        "ticket_id",
        "new_category_1",
        "new_department",
        "text",
        "label_rows",
    )


SAMPLE_PER_LABEL_SQL = f"""
WITH {sql.ELIGIBLE_TICKETS_CTE}
SELECT new_category_2, row_no, ticket_id, new_category_1, new_department, text,
       count(*) OVER (PARTITION BY new_category_2) AS label_rows
FROM eligible
QUALIFY row_number() OVER (PARTITION BY new_category_2 ORDER BY md5('42:' || row_no)) = 1"""


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible simple random sample of 3,000 chats."""
    export_df = load(spark, data_dir, "tickets")
    sample_df = sampling.sample_random(export_df.filter(col("text").isNotNull()))
    draw_no = col("draw_no").cast("int")
    return sampling.fetch_sampled_rows(export_df, sample_df).select(
        "row_no", draw_no, "ticket_id", LABEL_COLUMN, "text"
    )


RANDOM_SAMPLE_SQL = """
SELECT row_no, row_number() OVER (ORDER BY md5('42:' || row_no))::INT AS draw_no,
       ticket_id, new_category_2, text
FROM tickets WHERE text IS NOT NULL QUALIFY draw_no <= 3000"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label before filtering, after filtering and after sampling."""
    export_df, eligible_df = _load_export_and_eligible_tickets(spark, data_dir)
    return sampling.coverage(
        export_df, sampling.sample_stratified(eligible_df, LABEL_COLUMN), LABEL_COLUMN
    )


LABEL_DISTRIBUTION_SQL = f"""
WITH {sql.STRATIFIED_SAMPLE_CTES}
SELECT t.new_category_2, count(*) AS all_rows, count(e.row_no) AS eligible_rows,
       if(count(e.row_no) > 0, (SELECT quota FROM quota), NULL) AS quota,
       count(s.row_no) AS sampled_rows
FROM tickets t LEFT JOIN eligible e ON t.row_no = e.row_no LEFT JOIN sampled s ON t.row_no = s.row_no
WHERE t.new_category_2 IS NOT NULL GROUP BY t.new_category_2"""
