"""Arithmetic on epoch milliseconds.

All functions use integer arithmetic, so results are in UTC regardless of the session time zone, and
out-of-range event times from producers cannot cause a timestamp overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstitch.functions.values import as_column

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MAX_TIMESTAMP_MS = 2**63 - 1


def period(epoch_ms: Column | str, length_ms: int) -> Column:
    """Return the index of the `length_ms` time bucket containing `epoch_ms`, counted from the epoch."""
    epoch_ms = as_column(epoch_ms)
    return F.call_function("div", epoch_ms, F.lit(length_ms)) - (
        epoch_ms % length_ms < 0
    ).cast("bigint")


def period_start(epoch_ms: Column | str, length_ms: int) -> Column:
    epoch_ms = as_column(epoch_ms)
    return epoch_ms - F.pmod(epoch_ms, F.lit(length_ms))


def utc_day(epoch_ms: Column | str) -> Column:
    """Return the UTC date of `epoch_ms`, or null if it is outside the supported date range."""
    return F.date_from_unix_date(period(epoch_ms, DAY).try_cast("int"))


def utc_hour(epoch_ms: Column | str) -> Column:
    return F.pmod(period(epoch_ms, HOUR), F.lit(24)).cast("int")


def utc_weekday(epoch_ms: Column | str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7). The offset accounts for the epoch being a Thursday."""
    return (F.pmod(period(epoch_ms, DAY) + 3, F.lit(7)) + 1).cast("int")


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return `end - start`, clamped to the bigint range on overflow."""
    start, end = as_column(start), as_column(end)
    limit = F.when(end > start, MAX_TIMESTAMP_MS).when(end < start, -MAX_TIMESTAMP_MS)
    return F.coalesce(F.try_subtract(end, start), limit)
