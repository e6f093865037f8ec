"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    unix_seconds,
)

from deskloom.functions.expressions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def period_start(epoch_time: ColumnOrName, interval: int) -> Column:
    """Round an integer time value down to a multiple of `interval`."""
    return as_column(epoch_time) - pmod(epoch_time, lit(interval))


def epoch_day(epoch_seconds: ColumnOrName) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return (period_start(epoch_seconds, SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("int")


def run_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss` in UTC."""
    epoch_seconds = unix_seconds(timestamp)
    date_str = date_format(date_from_unix_date(epoch_day(epoch_seconds)), "yyyyMMdd")
    second_of_day = pmod(epoch_seconds, lit(SECONDS_PER_DAY))
    return format_string(
        "%s_%02d%02d%02d",
        date_str,
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
