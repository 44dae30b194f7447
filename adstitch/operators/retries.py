"""Retry policies for clicks that arrive before their impression.

Each policy takes a `Backlog` and assigns every click an outcome based on the input so far. Clicks
whose outcome could still change carry over to the next backlog, so batch and streaming jobs produce
the same outcomes regardless of micro-batch boundaries.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, CLICK, IMPRESSION_VALUE_COLUMNS
from adstitch.functions.times import MAX_TIMESTAMP_MS, SECOND, period
from adstitch.operators.as_of import as_of_join
from adstitch.operators.attribution import (
    CLICK_TTL_MS,
    PENDING,
    is_within_ttl,
    label_clicks,
    outcome,
)
from adstitch.operators.keyed import latest
from adstitch.operators.skew import find_hot_keys

# Interval between lookup retries for pending clicks.
RETRY_INTERVAL_MS = 3 * SECOND

_CLICK_COLUMNS = ("seq", "arrival_ms", *CLICK.columns)


@dataclass(frozen=True)
class Backlog:
    """A snapshot of unresolved clicks and the impressions available at `now_ms`."""

    clicks: DataFrame
    impressions: DataFrame  # impressions received since the previous backlog
    now_ms: int
    stored: DataFrame | None = (
        None  # earlier impressions; envelope columns are null if unknown
    )
    row_count: int | None = None  # number of clicks and impressions, if already known
    with_final: bool = (
        False  # whether `as_of` also attaches the request's `final` impression to each click
    )

    def as_of(self, as_of_time: Column, fallback_order: Column) -> DataFrame:
        return as_of_join(
            self.clicks.select(*_CLICK_COLUMNS),
            self.impressions,
            as_of_time,
            as_of_time,
            fallback_order=fallback_order,
            standing=self.stored,
            row_count=self.row_count,
            with_final=self.with_final,
        )


class RetryPolicy(Protocol):
    def settle(self, backlog: Backlog) -> DataFrame:
        """Return one row per click with `outcome`, `attempts` and the matched impression's columns."""

    def is_final(self, now_ms: int) -> Column:
        """Check that no event arriving at or after `now_ms` can change a row returned by `settle`."""


@dataclass(frozen=True)
class RetryEverySlot:
    """Retry a click's lookup at the end of each arrival-time slot until it matches or expires.

    Within a slot, impressions are stored before clicks are looked up. The last attempt is in the slot
    that reaches the click's deadline. A single as-of join replaces the individual lookups: a click matches
    the impression stored at the end of its arrival slot or, failing that, of its request's first slot.
    """

    slot_ms: int = RETRY_INTERVAL_MS
    ttl_ms: int | Column = CLICK_TTL_MS

    def slot(self, time_col: Column | str = "arrival_ms") -> Column:
        return period(time_col, self.slot_ms)

    def last_slot(self) -> Column:
        """Return the slot in which an unmatched click expires."""
        deadline = F.coalesce(
            F.try_add("click_time", F.lit(self.ttl_ms)), F.lit(MAX_TIMESTAMP_MS)
        )
        return F.when(
            deadline > F.col("arrival_ms"), self.slot(deadline - 1)
        ).otherwise(self.slot())

    def schedule(
        self, clicks: DataFrame, impression_slot: Column, closed_slot: int
    ) -> DataFrame:
        """Compute lookup attempts up to `closed_slot`, given the slot in which each click's impression is stored.

        Adds `own_slot` (the arrival slot), the number of `attempts`, and the flags `found` and `waits` (pending).
        """
        arrival_slot = F.col("own_slot")
        expiry_slot = F.col("last_slot")
        due_slot = F.col("due_slot")
        cutoff_slot = F.least(expiry_slot, F.lit(closed_slot))
        is_matched = (due_slot <= cutoff_slot).eqNullSafe(True)
        return (
            clicks.withColumns({"own_slot": self.slot(), "last_slot": self.last_slot()})
            .withColumn(
                "due_slot",
                F.when(
                    impression_slot.isNotNull(),
                    F.greatest(arrival_slot, impression_slot),
                ),
            )
            .withColumns(
                {
                    "found": is_matched,
                    "waits": ~is_matched & (expiry_slot > closed_slot),
                    "attempts": F.least(due_slot, cutoff_slot) - arrival_slot + 1,
                }
            )
            .drop("last_slot", "due_slot")
        )

    def settle(self, backlog: Backlog) -> DataFrame:
        latest_in_first_slot = F.struct(self.slot(), *map(F.bitwise_not, ARRIVAL_ORDER))
        clicks = backlog.as_of(self.slot(), latest_in_first_slot)
        stored_at = F.when(
            F.col("match").isNotNull(), F.coalesce("match.arrival_ms", "arrival_ms")
        )
        clicks = self.schedule(
            clicks, self.slot(stored_at), backlog.now_ms // self.slot_ms
        )
        return _with_match_outcome(clicks, F.col("found"), F.col("waits"))

    def is_final(self, now_ms: int) -> Column:
        return _is_settled() & (
            self.slot() + F.col("attempts") <= now_ms // self.slot_ms
        )


@dataclass(frozen=True)
class ReleaseOnArrival:
    """Buffer an early click until the first impression of its request arrives, without polling."""

    ttl_ms: int = CLICK_TTL_MS

    def settle(self, backlog: Backlog) -> DataFrame:
        arrival_ms = F.col("arrival_ms")
        clicks = backlog.as_of(arrival_ms, F.struct(*ARRIVAL_ORDER))
        release_ms = F.greatest(arrival_ms, "match.arrival_ms")
        is_on_time = (release_ms == arrival_ms) | (
            F.col("click_time") > release_ms - self.ttl_ms
        )
        return _with_match_outcome(
            clicks.withColumn("attempts", F.lit(1)),
            is_on_time,
            is_within_ttl(backlog.now_ms, self.ttl_ms),
        )

    def is_final(self, now_ms: int) -> Column:
        """Check finality, allowing for another impression in the same millisecond as the click or its release."""
        return _is_settled() & (
            F.greatest("arrival_ms", "impression_arrival_ms") < now_ms
        )


@dataclass(frozen=True)
class RetryEveryBatch:
    """Look up clicks against the current impression table once per micro-batch.

    This does not require arrival ordering, so it suits a live service, but outcomes depend on
    batch boundaries. Input clicks must include their previous `attempts` count.
    """

    ttl_ms: int = CLICK_TTL_MS

    def settle(self, backlog: Backlog) -> DataFrame:
        impressions = backlog.impressions
        if backlog.stored is not None:
            impressions = impressions.unionByName(backlog.stored)
        clicks = backlog.clicks.groupBy(*_CLICK_COLUMNS).agg(
            (F.max("attempts") + 1).alias("attempts")
        )
        hot_keys = find_hot_keys(backlog.clicks, row_count=backlog.row_count)
        return label_clicks(
            clicks, latest(impressions), backlog.now_ms, self.ttl_ms, hot_keys
        )

    def is_final(self, now_ms: int) -> Column:
        return _is_settled()


def _is_settled() -> Column:
    return F.col("outcome") != PENDING


def _with_match_outcome(
    clicks: DataFrame, is_matched: Column, is_pending: Column
) -> DataFrame:
    """Flatten the `match` struct into columns (null for unmatched clicks) and add the outcome."""
    aliases = {name: f"impression_{name}" for name in ARRIVAL_ORDER} | {
        name: name for name in IMPRESSION_VALUE_COLUMNS
    }
    match_fields = clicks.schema["match"].dataType.names
    impression_exprs = [
        f"match.{name} AS {alias}"
        for name, alias in aliases.items()
        if name in match_fields
    ]
    optional_columns = [name for name in clicks.columns if name == "final"]
    return (
        clicks.withColumns(
            {"match": F.when(is_matched, F.col("match")), "waits": is_pending}
        )
        .selectExpr(
            *_CLICK_COLUMNS, *impression_exprs, *optional_columns, "attempts", "waits"
        )
        .withColumn("outcome", outcome(F.col("waits")))
        .drop("waits")
    )
