"""Model step results, stored by wave (batch) so that an update rewrites only the affected waves.

A wave is one part of a dataset plus the part with the same name in each export. Its failed rows are
stored in a separate part, so a retry does not rewrite successful rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from deskloom.operators.joins import broadcast_if_small, latest_per_key
from deskloom.plans.parallel import run_concurrently
from deskloom.sources.scratch import materialize, stage
from deskloom.sources.store import ASIDE, COMMIT, MAX_FOLDERS_TO_MERGE, Commit, Store

# Writes successful rows to a new folder in the format that downstream consumers need.
Export = Callable[[DataFrame, str], None]


def filter_succeeded(rows: DataFrame) -> DataFrame:
    return rows.filter(col("error").isNull())


def failed(rows: DataFrame) -> DataFrame:
    return rows.filter(col("error").isNotNull())


def unresolved_failures(
    failures: DataFrame, successes: DataFrame, key: str
) -> DataFrame:
    """Return the latest failure for each `key` that has no successful row."""
    return latest_per_key(failures, [key], ["calls"]).join(successes, key, "left_anti")


class Wave(NamedTuple):
    """Statistics for one saved part: key range, row count, failure count and latest run number."""

    part: str
    first_key: Any
    last_key: Any
    rows: int
    failures: int
    last_run: int


@dataclass(frozen=True)
class SavedWaves:
    """A `dataset` with a unique `key`, and the `exports` of its successful rows."""

    store: Store
    dataset: str
    key: str
    exports: Mapping[str, Export]

    def index(self) -> list[Wave]:
        """Return the non-empty waves, oldest first. Scans only three narrow columns."""
        if not (parts := self.store.parts(self.dataset)):
            return []
        aggregates = (
            F.min(self.key),
            F.max(self.key),
            count("*"),
            count("error"),
            F.max("run_no"),
        )
        wave_stats = (
            self.store.read_parts(self.dataset, parts).groupBy(COMMIT).agg(*aggregates)
        )
        return sorted(Wave(*row) for row in wave_stats.collect())

    def reached_by(self, input_df: DataFrame, waves: Sequence[Wave]) -> list[Wave]:
        """Return the `waves` whose key range overlaps that of `input_df`."""
        min_key, max_key = input_df.agg(F.min(self.key), F.max(self.key)).first()
        return [
            wave
            for wave in waves
            if min_key is not None
            and wave.first_key <= max_key
            and wave.last_key >= min_key
        ]

    def save(self, rows: DataFrame, commit: Commit) -> None:
        """Append a wave and write its exports, evaluating `rows` only once."""
        successes = commit.append_apart(
            self.dataset, rows, aside=col("error").isNotNull()
        )
        if self.exports:
            writes = (
                partial(write, successes, commit.folder(name))
                for name, write in self.exports.items()
            )
            run_concurrently(self.store.spark, *writes)

    def apply_edits(self, requests: DataFrame, waves: Sequence[Wave]) -> None:
        """Sync `waves` with `requests` by comparing `request_hash` and `row_hash`, without calling a model.

        Rows whose request has changed are deleted; rows with other changes are updated.
        Each updated wave is replaced in its own commit, so waves keep their size and an
        interruption loses the work on at most one of them.
        """
        key = self.key
        hashes = struct("request_hash", "row_hash")
        saved = self.store.read_parts(self.dataset, [wave.part for wave in waves])
        joined = saved.select(key, COMMIT, hashes.alias("old")).join(
            requests.select(key, hashes.alias("new")), key
        )
        diff = materialize(joined.filter("old != new"))
        stale_counts = dict(
            diff.groupBy(COMMIT)
            .agg(expr("count_if(old.request_hash != new.request_hash)"))
            .collect()
        )
        if invalidated_parts := [
            wave.part for wave in waves if stale_counts.get(wave.part) == wave.rows
        ]:
            self._replace(invalidated_parts, saved.drop(COMMIT).limit(0))
        if changed_parts := sorted(stale_counts.keys() - invalidated_parts):
            changed_keys = broadcast_if_small(
                diff.filter(~col(COMMIT).isin(invalidated_parts)).select(key, COMMIT)
            )
            changes = stage(
                requests.join(changed_keys, key)
                .hint("rebalance", COMMIT)
                .sortWithinPartitions(COMMIT)
            )
            for part in changed_parts:
                self._replace(
                    [part],
                    self._edited(
                        part, changes.filter(col(COMMIT) == part).drop(COMMIT)
                    ),
                )

    def tidy(self, min_rows: int) -> None:
        """Remove superseded failures and empty waves, and compact waves below `min_rows` once enough accumulate."""
        waves = self.index()
        if failed_waves := [wave for wave in waves if wave.failures]:
            parts = [wave.part for wave in failed_waves]
            rows = self._read(parts)
            successes = filter_succeeded(self.store.read(self.dataset))
            retained = stage(
                filter_succeeded(rows).unionByName(
                    unresolved_failures(failed(rows), successes, self.key)
                )
            )
            if (retained_count := retained.count()) < sum(
                wave.rows for wave in failed_waves
            ):
                self._replace(parts, retained if retained_count else None)
        row_counts = {wave.part: wave.rows for wave in waves}
        parts = [
            part for part in self.store.parts(self.dataset) if not part.endswith(ASIDE)
        ]
        # Empty export files still have a header, possibly outdated. Keep the last part so the dataset still exists.
        if empty_parts := [part for part in parts[:-1] if part not in row_counts]:
            self._replace(empty_parts, None)
        small_parts = [
            part
            for part in parts
            if part not in empty_parts and row_counts.get(part, 0) < min_rows
        ]
        if len(small_parts) > MAX_FOLDERS_TO_MERGE:
            self._replace(small_parts, self._read(small_parts).hint("rebalance"))

    def _edited(self, part: str, changes: DataFrame) -> DataFrame:
        wave_df, key = self._read([part]), self.key
        unchanged = wave_df.join(
            broadcast_if_small(changes.select(key)), key, "left_anti"
        ).select(*wave_df.columns)
        results = wave_df.select(
            key, "request_hash", *wave_df.drop(*changes.columns).columns
        )
        return unchanged.unionByName(
            changes.join(results, [key, "request_hash"]), allowMissingColumns=True
        )

    def _read(self, parts: Sequence[str]) -> DataFrame:
        return self.store.read_parts(self.dataset, parts).drop(COMMIT)

    def _replace(self, parts: Sequence[str], rows: DataFrame | None) -> None:
        with self.store.commit() as commit:
            if rows is not None:
                self.save(rows, commit)
            for dataset in (self.dataset, *self.exports):
                commit.retire(dataset, parts)
