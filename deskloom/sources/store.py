"""Output directories with atomic commits across multiple datasets.

    <root>/<dataset>/commit=0000000003_1a2b3c4d/        a part: rows added by a commit, and their schema
    <root>/<dataset>/commit=0000000003_1a2b3c4d_aside/  rows of that commit expected to be replaced soon
    <root>/<dataset>/commit=0000000004_5e6f7a8b_full/   full snapshot that supersedes all earlier parts
    <root>/<dataset>/_retired-<part>-<commit>           marks a single part as superseded by the commit
    <root>/<dataset>/_key=ticket_id                     upsert key; only present for upserted datasets
    <root>/_commits/0000000004_5e6f7a8b                 commit marker; written last to publish the commit

Nothing is overwritten or deleted, so an interrupted job leaves the last committed state
readable. A store expects one writer at a time. Appended and upserted rows are aligned to the
dataset's current schema, so the schema of the latest part can be used to read every part.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructType

from deskloom.functions.names import column_refs
from deskloom.sources.buckets import read_bucketed, write_bucketed
from deskloom.sources.evolution import align_to_schema
from deskloom.sources.filesystem import FileSystem
from deskloom.sources.scratch import (
    TEXT_CODEC,
    estimate_size_bytes,
    materialize_to_parquet,
    new_scratch_path,
)

COMMIT = "commit"
MARKERS = "_commits"
FULL, ASIDE = "_full", "_aside"
KEY = "_key="
RETIRED = "_retired"
SCHEMA_FILE = "_schema.json"
# True for live rows of an upserted dataset; null for tombstones, which mark a key as deleted.
LIVE = "_live"

STAMP_FORMAT = "%Y%m%d_%H%M%S"

# Part count threshold for compacting a dataset's small parts.
MAX_FOLDERS_TO_MERGE = 16
# Target bucket size for the base of an upserted dataset.
BUCKET_BYTES = 256 * 1024 * 1024
# Target rows per bucket, used when a base is written before its size is known.
BUCKET_ROWS = 500_000
# Appended parts of at least this size are never compacted.
FULL_PART_BYTES = 64 * 1024 * 1024


class Store:
    """The datasets under `root`, as of the latest completed commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def commit_ids(self) -> list[str]:
        """Return the IDs of completed commits, oldest first."""
        return self.files.names(f"{self.root}/{MARKERS}")

    def next_number(self) -> int:
        """Return the latest completed commit number plus one, or 0 for a new store."""
        ids = self.commit_ids()
        return int(ids[-1].partition("_")[0]) + 1 if ids else 0

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Commit]:
        """Open a commit whose writes become visible atomically if the block exits without error."""
        number = self.next_number() if number is None else number
        pending = Commit(self, f"{number:010d}_{uuid.uuid4().hex[:8]}")
        yield pending
        self.files.touch(f"{self.root}/{MARKERS}/{pending.id}")

    def datasets(self) -> list[str]:
        return [name for name in self.files.names(self.root) if self.has(name)]

    def has(self, dataset: str) -> bool:
        return bool(self.parts(dataset))

    def parts(self, dataset: str) -> list[str]:
        """Return the active parts, oldest first: the latest full snapshot and later parts, unless retired."""
        committed_ids = set(self.commit_ids())
        names = self.files.names(f"{self.root}/{dataset}")
        markers = (name.split("-") for name in names if name.startswith(RETIRED))
        retired = {part for _, part, commit_id in markers if commit_id in committed_ids}
        active_parts: list[str] = []
        for name in names:
            prefix, _, part = name.partition("=")
            if (
                prefix == COMMIT
                and part.removesuffix(FULL).removesuffix(ASIDE) in committed_ids
            ):
                if part.endswith(FULL):
                    active_parts.clear()
                active_parts.append(part)
        return [part for part in active_parts if part not in retired]

    def folder(self, dataset: str, part: str) -> str:
        return f"{self.root}/{dataset}/{COMMIT}={part}"

    def folders(self, dataset: str) -> list[str]:
        """Return the folders of the active parts."""
        return [self.folder(dataset, part) for part in self.parts(dataset)]

    def superseded(self, dataset: str) -> list[str]:
        """Return older folders that no longer belong to `dataset` and can be expired by its owner."""
        active_paths = self.folders(dataset)
        folder = f"{self.root}/{dataset}"
        paths = {
            f"{folder}/{name}"
            for name in self.files.names(folder)
            if name.startswith(COMMIT)
        }
        return sorted(
            path
            for path in paths.difference(active_paths)
            if active_paths and path < active_paths[-1]
        )

    def changed_at(self, dataset: str) -> str:
        """Return the latest part's name, which sorts in commit order; empty if `dataset` does not exist."""
        return "".join(self.parts(dataset)[-1:])

    def key(self, dataset: str) -> list[str]:
        """Return the upsert key columns; empty if `dataset` is only appended to or replaced."""
        markers = [
            name
            for name in self.files.names(f"{self.root}/{dataset}")
            if name.startswith(KEY)
        ]
        return markers[0].removeprefix(KEY).split(",") if markers else []

    def schema(self, dataset: str, part: str) -> StructType:
        """Return the schema a part was committed with, even if it is empty and has no data files."""
        folder = self.folder(dataset, part)
        schema_json = self.files.read_text(f"{folder}/{SCHEMA_FILE}")
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else self.spark.read.parquet(folder).schema
        )

    def fitted(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Align `rows` to the stored schema with `align_to_schema`. Key types stay fixed to preserve bucketing."""
        if not (parts := self.parts(dataset)):
            return rows
        stored_schema = StructType(
            [field for field in self.schema(dataset, parts[-1]) if field.name != LIVE]
        )
        return align_to_schema(stored_schema, rows, fixed=self.key(dataset))

    def read(
        self,
        dataset: str,
        among: DataFrame | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows of a Parquet dataset.

        `among` filters an upserted dataset to the given keys before versions are resolved. A missing
        dataset raises an error, or reads as empty with the schema of `like` if given. The first part of
        an upserted dataset (its base) holds most rows; it is bucketed by the key and never shuffled.
        """
        parts = self.parts(dataset)
        key = self.key(dataset)
        if not parts:
            if like is None:
                raise FileNotFoundError(
                    f"{self.root} has no complete dataset '{dataset}'"
                )
            return like.limit(0)
        if not key:
            return self.read_parts(dataset, parts).drop(COMMIT)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows if among is None else rows.join(among, key, "left_semi")

        base_df = read_bucketed(
            self.spark,
            self.folder(dataset, parts[0]),
            key,
            self.schema(dataset, parts[-1]),
        )
        rows = filter_by_keys(base_df)
        if len(parts) > 1:
            latest_df, changed_keys = _get_latest_changes(
                filter_by_keys(self.read_parts(dataset, parts[1:])), key
            )
            rows = rows.join(
                changed_keys.hint("shuffle_hash"), key, "left_anti"
            ).unionByName(latest_df)
        return rows.filter(LIVE).select(*column_refs(base_df.drop(LIVE)))

    def read_parts(self, dataset: str, parts: Sequence[str]) -> DataFrame:
        """Read the given parts as written, with each row's part name in the `commit` column."""
        schema = self.schema(dataset, parts[-1]).add(COMMIT, "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{dataset}"
        )
        return reader.parquet(*(self.folder(dataset, part) for part in parts))

    def merge_small_parts(self, dataset: str) -> None:
        """Compact the most recently appended small parts in one commit once enough have accumulated."""
        parts = self.parts(dataset)
        sizes_newest_first = (
            self.files.size(self.folder(dataset, part)) for part in reversed(parts)
        )
        sizes = list(
            takewhile(lambda size: size < FULL_PART_BYTES, sizes_newest_first)
        )[::-1]
        if len(sizes) > MAX_FOLDERS_TO_MERGE:
            parts_to_compact = parts[-len(sizes) :][_find_compaction_start(sizes) :]
            with self.commit() as commit:
                commit.append(
                    dataset,
                    self.read_parts(dataset, parts_to_compact)
                    .drop(COMMIT)
                    .hint("rebalance"),
                )
                commit.retire(dataset, parts_to_compact)


@dataclass(frozen=True)
class Commit:
    """Pending changes to a store, not yet visible to readers."""

    store: Store
    id: str

    def folder(self, dataset: str, replace: bool = False) -> str:
        """Return the output folder for files of any format that append to `dataset` or `replace` it."""
        return self.store.folder(dataset, self.id + FULL if replace else self.id)

    def append(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Append `rows` as Parquet and return the saved data to avoid recomputation."""
        return self._save(self.store.fitted(dataset, rows), self.folder(dataset))

    def append_apart(self, dataset: str, rows: DataFrame, aside: Column) -> DataFrame:
        """Append `rows` in one pass, routing those matching `aside` to a separate part. Return the rest as saved."""
        store, folder = self.store, self.folder(dataset)
        partitioned_df = rows.withColumn(
            COMMIT, when(aside, self.id + ASIDE).otherwise(self.id)
        )
        partitioned_df.write.parquet(
            f"{store.root}/{dataset}", mode="append", partitionBy=COMMIT
        )
        self._note_schema(rows, folder)
        if store.files.is_folder(folder + ASIDE):
            self._note_schema(rows, folder + ASIDE)
        return store.spark.read.schema(rows.schema).parquet(folder)

    def replace(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Replace the contents of `dataset` with `rows` and return the saved data."""
        return self._save(rows, self.folder(dataset, replace=True))

    def retire(self, dataset: str, parts: Iterable[str]) -> None:
        """Logically delete the given parts from a dataset of any format, leaving other parts unchanged."""
        for part in parts:
            self.store.files.touch(
                f"{self.store.root}/{dataset}/{RETIRED}-{part}-{self.id}"
            )

    def upsert(
        self,
        dataset: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` on a non-null `key`, and delete previously stored rows whose key is in `removed`.

        Only the changes are written, as delta parts. Small deltas are compacted as they accumulate,
        and are merged into the base only once they are comparable to it in size. Any batch may be empty.
        """
        store = self.store
        self._note_key(dataset, key)
        changes = store.fitted(dataset, rows).withColumn(LIVE, lit(True))
        num_parts = len(store.parts(dataset))
        if num_parts and removed is not None:
            changes = changes.unionByName(
                store.fitted(dataset, removed.select(*key)), allowMissingColumns=True
            )
        if not num_parts:
            # Data that fits in the minimum number of buckets does not need its exact size measured.
            is_small = (
                estimate_size_bytes(changes)
                <= store.spark.sparkContext.defaultParallelism * BUCKET_BYTES
            )
            self._write_base(
                dataset,
                key,
                *((changes, 0) if is_small else _materialize_with_size(changes)),
            )
        elif num_parts >= MAX_FOLDERS_TO_MERGE:
            changes, size = _materialize_with_size(changes)
            if not self._folded_into_base(dataset, key, changes, size):
                self._merge_changes(dataset, key, changes, size)
        else:
            changes = self._save(changes, self.folder(dataset))
            size = store.files.size(self.folder(dataset))
            if size >= BUCKET_BYTES:
                self._folded_into_base(dataset, key, changes, size)

    def replace_base(
        self, dataset: str, aggregated_df: DataFrame, key: Sequence[str], most_rows: int
    ) -> None:
        """Replace an upserted dataset with the result of an aggregation by `key`, of at most `most_rows` rows.

        The bucket count is a multiple of the shuffle partition count, so each bucket falls within
        one task and no extra shuffle is needed.
        """
        store = self.store
        folder = self.folder(dataset, replace=True)
        self._note_key(dataset, key)
        rows = store.fitted(dataset, aggregated_df).withColumn(LIVE, lit(True))
        num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = num_partitions * (most_rows // (num_partitions * BUCKET_ROWS) + 1)
        write_bucketed(
            rows, folder, key, buckets, shuffle=False, compression=TEXT_CODEC
        )
        self._note_schema(rows, folder)

    def _note_key(self, dataset: str, key: Sequence[str]) -> None:
        if not self.store.key(dataset):
            self.store.files.touch(f"{self.store.root}/{dataset}/{KEY}{','.join(key)}")

    def _folded_into_base(
        self, dataset: str, key: Sequence[str], changes: DataFrame, size: int
    ) -> bool:
        """Merge all deltas into a new base and return True, unless the base exceeds their size by over a bucket."""
        base_size, *delta_sizes = map(
            self.store.files.size, self.store.folders(dataset)
        )
        size += sum(delta_sizes)
        if base_size > size + BUCKET_BYTES:
            return False
        current_df = self.store.read(dataset).withColumn(LIVE, lit(True))
        self._write_base(
            dataset,
            key,
            _apply_upserts(current_df, changes, key).filter(LIVE),
            base_size + size,
        )
        return True

    def _merge_changes(
        self, dataset: str, key: Sequence[str], changes: DataFrame, size: int
    ) -> None:
        """Compact `changes` and the most recent deltas into a single part."""
        parts = self.store.parts(dataset)[1:]
        sizes = [
            *(
                self.store.files.size(self.store.folder(dataset, part))
                for part in parts
            ),
            size,
        ]
        start = _find_compaction_start(sizes)
        existing_df, _ = _get_latest_changes(
            self.store.read_parts(dataset, parts[start:]), key
        )
        self._save(_apply_upserts(existing_df, changes, key), self.folder(dataset))
        self.retire(dataset, parts[start:])

    def _write_base(
        self, dataset: str, key: Sequence[str], rows: DataFrame, size: int
    ) -> None:
        spark = self.store.spark
        folder = self.folder(dataset, replace=True)
        buckets = max(
            math.ceil(size / BUCKET_BYTES), spark.sparkContext.defaultParallelism
        )
        write_bucketed(
            rows,
            folder,
            key,
            min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))),
        )
        self._note_schema(rows, folder)

    def _save(self, rows: DataFrame, folder: str) -> DataFrame:
        saved_df = materialize_to_parquet(folder, rows)
        self._note_schema(rows, folder)
        return saved_df

    def _note_schema(self, rows: DataFrame, folder: str) -> None:
        self.store.files.write_text(
            f"{folder}/{SCHEMA_FILE}", rows.schema.toNullable().json()
        )


def open_run(spark: SparkSession, output: str, run_stamp: str | None = None) -> Store:
    """Open the store for a run at `<output>/<run stamp>`.

    Pass the stamp of an earlier run to resume it. A new run is named with the UTC timestamp,
    plus a counter suffix if a run already exists for that second.
    """
    if run_stamp is None:
        existing_runs = FileSystem(spark, output).names(output)
        now = datetime.now(UTC).strftime(STAMP_FORMAT)
        num_collisions = sum(name.startswith(now) for name in existing_runs)
        run_stamp = f"{now}_{num_collisions + 1}" if num_collisions else now
    return Store(spark, f"{output}/{run_stamp}")


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the start index for compacting the last two or more parts.

    Leading parts that are larger than all later parts combined are skipped.
    """
    max_start = len(sizes) - 2
    return next(
        (i for i in range(max_start) if sizes[i] <= sum(sizes[i + 1 :])), max_start
    )


def _get_latest_changes(
    changes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows from each key's latest commit, and the latest commit per key."""
    latest_commits = changes.groupBy(*key).agg(F.max(COMMIT).alias(COMMIT))
    latest_df = changes.join(latest_commits, [*key, COMMIT], "left_semi")
    return latest_df.select(*column_refs(changes.drop(COMMIT))), latest_commits


def _apply_upserts(
    earlier: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    return changes.unionByName(
        earlier.join(changes.select(*key), list(key), "left_anti"),
        allowMissingColumns=True,
    )


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    folder = new_scratch_path(rows.sparkSession, "changes")
    return materialize_to_parquet(folder, rows), FileSystem(
        rows.sparkSession, folder
    ).size(folder)
