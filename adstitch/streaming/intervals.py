"""Match clicks and impressions by event time, retaining only the last few minutes in state.

For a hot request ID, Spark's stream-stream join would pair every click with every impression in
its window in a single task. These jobs store recent events in a table and use an as-of join instead.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import (
    AD_FIELDS,
    CLICK,
    ENVELOPE_SCHEMA,
    IMPRESSION,
    JOIN_KEY,
    EventType,
    to_ddl,
)
from adstitch.functions.times import MINUTE
from adstitch.operators.as_of import as_of_join
from adstitch.session import cached
from adstitch.sources.folders import Location
from adstitch.sources.state import StateTable
from adstitch.streaming.events import MAX_LATENESS_MS, is_timely
from adstitch.streaming.job import StreamingJob

# Maximum event-time delay between an impression and a matching click.
MATCH_WINDOW_MS = 5 * MINUTE

_RECENT_EVENTS_TABLE = StateTable(
    "recent_events",
    f"kind string, {ENVELOPE_SCHEMA}, {JOIN_KEY} string, ad_id string, app_id string, time_ms bigint",
)
_UNTIMELY_EVENTS_TABLE = StateTable(
    "untimely_events", f"kind string, {ENVELOPE_SCHEMA}, {to_ddl(AD_FIELDS)}"
)


class IntervalJob(StreamingJob):
    """Finalize each event of the `subject` type once, as soon as no on-time event can change its result.

    The input is a `streaming.events` stream in arrival order. The job's watermark is the latest
    arrival time minus the allowed lateness: every future on-time event has a timestamp at or after it.
    """

    subject: EventType
    results_table: StateTable

    def __init__(
        self,
        folder: Location,
        window_ms: int = MATCH_WINDOW_MS,
        lateness_ms: int = MAX_LATENESS_MS,
    ):
        super().__init__(folder)
        self.window_ms = window_ms
        self._lateness_ms = lateness_ms

    @abstractmethod
    def is_closed(self, watermark_ms: int) -> Column:
        """Return whether all events that could affect a subject event's result have arrived."""

    @abstractmethod
    def decide(self, subjects: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compute results for closed subject events by matching them against recent events of the other type."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(
            "time_ms", F.coalesce(IMPRESSION.time, CLICK.time)
        )
        is_valid = F.col("rejected").isNull()
        is_on_time = is_timely(F.col("time_ms"), self._lateness_ms)
        with cached(
            batch_df.select(
                *_RECENT_EVENTS_TABLE.columns,
                "clock_ms",
                (is_valid & is_on_time).alias("counts"),
            )
        ) as new_events:
            now_ms = self.advance_clock(new_events.agg(F.max("clock_ms")).first()[0])
            watermark_ms = now_ms - self._lateness_ms

            events = (
                new_events.filter("counts")
                .select(*_RECENT_EVENTS_TABLE.columns)
                .unionByName(self.recent())
            )
            is_subject = F.col("kind") == self.subject.name
            is_final = is_subject & self.is_closed(watermark_ms)
            should_retain = ~is_final & (
                F.col("time_ms") >= watermark_ms - self.window_ms
            )
            self.state.commit(
                batch_id,
                add={
                    self.results_table: self.decide(
                        events.filter(is_final), events.filter(~is_subject)
                    ),
                    _UNTIMELY_EVENTS_TABLE: batch_df.filter(
                        is_valid & ~is_on_time
                    ).hint("rebalance"),
                },
                replace={_RECENT_EVENTS_TABLE: events.filter(should_retain).distinct()},
                clock_ms=now_ms,
            )

    def results(self) -> DataFrame:
        """Return the finalized results."""
        return self.state.read(self.results_table)

    def results_so_far(self) -> DataFrame:
        """Return the finalized results plus provisional results for open events, assuming no further input."""
        recent_events = self.recent()
        is_subject = F.col("kind") == self.subject.name
        provisional_results = self.decide(
            recent_events.filter(is_subject), recent_events.filter(~is_subject)
        )
        return self.results().union(self.results_table.conform(provisional_results))

    def recent(self) -> DataFrame:
        return self.state.read(_RECENT_EVENTS_TABLE)

    def untimely(self) -> DataFrame:
        return self.state.read(_UNTIMELY_EVENTS_TABLE)


class WindowedMatchJob(IntervalJob):
    """Match each click to the latest impression of the same request within the lookback window, if any."""

    subject = CLICK
    results_table = StateTable(
        "matches",
        f"seq bigint, {to_ddl(CLICK.fields)}, impression_seq bigint, ad_id string, app_id string, delay_ms bigint",
    )

    def is_closed(self, watermark_ms: int) -> Column:
        return F.col("time_ms") < watermark_ms

    def decide(self, subjects: DataFrame, candidates: DataFrame) -> DataFrame:
        time = F.col("time_ms")
        joined_df = as_of_join(
            subjects.drop("kind", "ad_id", "app_id"),
            candidates.drop("kind"),
            time,
            time,
        )
        in_window = time - F.col("match.time_ms") <= self.window_ms
        return joined_df.withColumn("match", F.when(in_window, F.col("match"))).select(
            "seq",
            JOIN_KEY,
            time.alias("click_time"),
            F.col("match.seq").alias("impression_seq"),
            "match.ad_id",
            "match.app_id",
            (time - F.col("match.time_ms")).alias("delay_ms"),
        )


class UnclickedJob(IntervalJob):
    """Emit impressions that are not followed by a click on the same request within the match window."""

    subject = IMPRESSION
    results_table = StateTable(
        "unclicked_impressions",
        f"seq bigint, {JOIN_KEY} string, ad_id string, app_id string, impression_time bigint",
    )

    def is_closed(self, watermark_ms: int) -> Column:
        return F.col("time_ms") < watermark_ms - self.window_ms

    def decide(self, subjects: DataFrame, candidates: DataFrame) -> DataFrame:
        time = F.col("time_ms")
        # Negate the timestamps so the as-of join finds the first click at or after the impression.
        joined_df = as_of_join(
            subjects.drop("kind"),
            candidates.drop("kind", "ad_id", "app_id"),
            -time,
            -time,
        )
        is_clicked = (F.col("match.time_ms") - time <= self.window_ms).eqNullSafe(True)
        return joined_df.filter(~is_clicked).withColumnRenamed(
            "time_ms", "impression_time"
        )
