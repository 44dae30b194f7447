"""Build the unified impression and click stream that the matching jobs read.

Reading both event types in a single query lets a batch store its impressions before looking up
its clicks. Every row has a `clock_ms`, and the maximum seen so far is the job's current time.
Rows with a null `kind` are clock ticks, which only advance that clock.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import JOIN_KEY, EventType
from adstitch.functions.times import MINUTE
from adstitch.operators.intake import EMPTY_KEY, decode_records
from adstitch.operators.keyed import union_all, with_defaults

# Allowed lateness for the event-time jobs: the maximum delay between event time and arrival time.
MAX_LATENESS_MS = 5 * MINUTE


def from_topics(topics: Mapping[EventType, DataFrame]) -> DataFrame:
    """Decode and union streams of binary records, using arrival time as the clock."""
    events = union_all(
        decode_records(records, kind) for kind, records in topics.items()
    )
    rejected_payload = F.when(F.col("rejected").isNotNull(), F.col("payload"))
    return events.withColumns(
        {"payload": rejected_payload, "clock_ms": F.col("arrival_ms")}
    )


def from_feeds(feeds: Mapping[EventType, DataFrame]) -> DataFrame:
    """Union streams of typed rows, using arrival time as the clock."""
    events = union_all(
        with_defaults(df).withColumn("kind", F.lit(kind.name))
        for kind, df in feeds.items()
    )
    return events.withColumns(
        {
            "rejected": F.when(F.col(JOIN_KEY) == "", EMPTY_KEY),
            "clock_ms": F.col("arrival_ms"),
        }
    )


def with_clock_ticks(events: DataFrame, tick_source: DataFrame) -> DataFrame:
    """Add a clock tick at the arrival time of each row in `tick_source`."""
    return union_all(
        [events, tick_source.select(F.col("arrival_ms").alias("clock_ms"))]
    )


def is_event(kind: EventType) -> Column:
    """Return whether a row is a valid event of the given type."""
    return (F.col("kind") == kind.name) & F.col("rejected").isNull()


def is_timely(event_time: Column, lateness_ms: int) -> Column:
    """Return whether an event arrived on time: neither future-dated nor more than `lateness_ms` late."""
    return event_time.between(F.col("arrival_ms") - lateness_ms, F.col("arrival_ms"))
