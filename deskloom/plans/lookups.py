"""Jobs that build and import the lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, length

from deskloom.functions.labels import LABEL_PATCHES
from deskloom.operators.releases import score_releases
from deskloom.operators.sheet import build_lookup_entries, sheet_leaves
from deskloom.plans.result import JobResult
from deskloom.sources.lookup_files import ALIAS_FILE, parse_lookups, write_lookups
from deskloom.sources.scratch import materialize
from deskloom.sources.store import Store
from deskloom.sources.tables import SCHEMAS


def save_sheet_lookups(
    sheet: DataFrame, store: Store, fill_first: bool = False
) -> DataFrame:
    """Overwrite the store's `entries`, its three JSON `lookups`, and `orphans` (leaves without a parent)."""
    leaves = materialize(sheet_leaves(sheet, fill_first))
    with store.commit() as commit:
        entries = commit.replace(
            "entries", build_lookup_entries(sheet, leaves).hint("rebalance")
        )
        write_lookups(entries, commit.folder("lookups", replace=True))
        commit.replace("orphans", leaves.filter(col("parent").isNull()).drop("parent"))
    return entries


def build_taxonomy(
    sheet: DataFrame, output: str, fill_first: bool = False
) -> JobResult:
    """Convert the taxonomy sheet into parent descriptions, leaf descriptions and children per parent.

    With `fill_first`, a parent on a row of its own is also forward-filled to the leaves below it.
    """
    store = Store(sheet.sparkSession, output)
    return JobResult(store, save_sheet_lookups(sheet, store, fill_first))


def import_lookup_files(files: DataFrame, output: str) -> JobResult:
    """Parse JSON lookups into one `entries` table, recording malformed files in `unreadable`."""
    store = Store(files.sparkSession, output)
    entries, unreadable = parse_lookups(files)
    with store.commit() as commit:
        commit.replace("unreadable", unreadable)
        return JobResult(store, commit.replace("entries", entries))


def score_alias_releases(
    predictions: DataFrame,
    files: DataFrame,
    output: str,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> JobResult:
    """Write the `scores` of the stored answers under each `<release>/aliases.json` of the lookup `files`.

    A file that is no JSON object of strings is no release, and is listed as `unreadable`.
    """
    suffix = f"/{ALIAS_FILE}"
    files = files.filter(
        (col("kind") == "dictionary") & col("file_path").endswith(suffix)
    )
    entries, unreadable = parse_lookups(files)
    release_name = left("file_path", length("file_path") - len(suffix)).alias(
        "release_name"
    )
    releases = files.join(unreadable, "file_path", "left_anti").select(release_name)
    aliases = materialize(
        entries.select(release_name, "entry_key", "entry_value").toDF(
            "release_name", *SCHEMAS["label_aliases"]
        )
    )
    store = Store(files.sparkSession, output)
    with store.commit() as commit:
        commit.replace("unreadable", unreadable)
        return JobResult(
            store,
            commit.replace(
                "scores", score_releases(predictions, releases, aliases, patches)
            ),
        )
