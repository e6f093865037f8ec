"""Archive of predictions from all runs, partitioned by run.

    <root>/runs/run_id=20250526_124723/commit=0000000000_1a2b3c4d/

The latest completed commit in a run's partition is its current version; earlier commits are superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, lit, spark_partition_id

from deskloom.functions.expressions import total
from deskloom.functions.times import run_stamp
from deskloom.sources.filesystem import without_wildcards
from deskloom.sources.scratch import TEXT_CODEC
from deskloom.sources.store import COMMIT, Store
from deskloom.sources.tables import CONFIDENCE_COLUMNS, conform, ddl

# Minimum average rows per output file needed to skip rebalancing, which would shuffle the text columns.
LEAST_ROWS_PER_FILE = 10_000


class RunArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)
        self.folder = f"{self.store.root}/runs"

    def publish(self, predictions: DataFrame, run_id: str | None = None) -> None:
        """Write each run in `predictions` under its UTC timestamp, or all under `run_id`, leaving other runs intact."""
        with self.store.commit() as commit:
            partition_columns = {
                "run_id": lit(run_id) if run_id else run_stamp("run_at"),
                COMMIT: lit(commit.id),
            }
            df = conform(predictions, "predictions", CONFIDENCE_COLUMNS).withColumns(
                partition_columns
            )
            if _would_write_small_files(df):
                # Rebalancing coalesces a small run into one file and splits a large run across tasks.
                df = df.hint("rebalance", "run_id")
            df.write.partitionBy(*partition_columns).mode("append").parquet(
                self.folder, compression=TEXT_CODEC
            )

    def run_ids(self) -> list[str]:
        """Return the published run IDs, oldest first."""
        return list(self._versions())

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read all published rows with their `run_id`, or a single run without listing other partitions."""
        paths = self._versions(run_id).values()
        schema = f"{ddl('predictions')}, run_id string, {COMMIT} string"
        reader = self.store.spark.read.schema(schema)
        return (
            (reader.option("basePath", self.folder) if paths else reader)
            .parquet(*paths)
            .drop(COMMIT)
        )

    def contents(self) -> DataFrame:
        """Return the row, result file, ticket and token counts for each run."""
        return (
            self.read()
            .groupBy("run_id")
            .agg(
                count("*").alias("row_count"),
                count_distinct("source_file").alias("files"),
                count_distinct("ticket_id").alias("tickets"),
                total("token_count").alias("tokens"),
            )
        )

    def _versions(self, run_id: str | None = None) -> dict[str, str]:
        """Map each run ID to the directory of its current version."""
        completed_commits = set(self.store.commit_ids())
        pattern = f"run_id={without_wildcards(run_id) if run_id else '*'}/{COMMIT}=*"
        committed_paths = (
            path
            for path in self.store.files.matches(self.folder, pattern)
            if path.split("=")[-1] in completed_commits
        )
        return {
            path.split("/")[0].removeprefix("run_id="): f"{self.folder}/{path}"
            for path in committed_paths
        }


def _would_write_small_files(rows: DataFrame) -> bool:
    """Return whether writing one file per task and run would average fewer than `LEAST_ROWS_PER_FILE` rows."""
    row_counts_df = (
        rows.select(spark_partition_id().alias("task"), "run_id")
        .groupBy("task", "run_id")
        .count()
    )
    return (row_counts_df.agg(avg("count")).first()[0] or 0) < LEAST_ROWS_PER_FILE
