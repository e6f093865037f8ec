"""The return type shared by jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from deskloom.sources.store import Store


class JobResult(NamedTuple):
    """A job's output store and primary DataFrame. Actions on `rows` trigger no model calls."""

    store: Store
    rows: DataFrame
