"""An incrementally loaded event archive, partitioned by event type and event date.

    <folder>/events/kind=<kind>/day=<day>/load=<number>/*.parquet
    <folder>/quarantine/load=<number>/*.parquet
    <folder>/loads/, the `LoadLedger` that tracks processed input

Each load writes only its own partitions, so late-arriving rows never cause a day to be rewritten.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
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
from adstitch.functions.times import utc_day
from adstitch.operators.intake import ACCEPTED, validate_typed_events
from adstitch.operators.keyed import union_all, with_defaults
from adstitch.operators.skew import find_hot_keys, estimate_partition_count
from adstitch.session import run_concurrently
from adstitch.sources.folders import Location
from adstitch.sources.ledger import LoadLedger

_SCHEMA = f"{ENVELOPE_SCHEMA}, {to_ddl(AD_FIELDS)}, kind string, day date, load int"


class Archive:
    def __init__(self, folder: Location):
        self._folder = folder
        self._ledger = LoadLedger(folder)

    def load(
        self, feeds: Mapping[EventType, DataFrame], before_ms: int | None = None
    ) -> None:
        """Archive all unprocessed events that arrived before `before_ms`, regardless of age.

        The feeds must be file scans. Retry a failed load with the same or a later cutoff; the retry
        overwrites that load's partitions.
        """
        load = self._ledger.next_load(
            {event_type.name: df for event_type, df in feeds.items()}, before_ms
        )
        if load is None:
            return

        events_df = union_all(
            validate_typed_events(with_defaults(load.rows[event_type.name]), event_type)
            for event_type in feeds
        )
        events_df = events_df.withColumn("load", F.lit(load.number))
        is_accepted = F.col("outcome") == ACCEPTED
        event_date = utc_day(F.coalesce(IMPRESSION.time, CLICK.time))
        accepted_df = (
            events_df.filter(is_accepted).drop("outcome").withColumn("day", event_date)
        )
        # Each task holds a whole range partition in memory, so scale the partition count with the load size.
        num_partitions = estimate_partition_count(accepted_df)
        if find_hot_keys(events_df, "seq"):
            # Range partitioning cannot split duplicates of one row, so deduplicate first to avoid skew.
            accepted_df = accepted_df.distinct()
        # Range partitioning scales each day's file count with its size and co-locates duplicates.
        accepted_df = accepted_df.repartitionByRange(
            num_partitions, "kind", "day", "seq"
        ).distinct()
        run_concurrently(
            self._folder.spark,
            lambda: self._write("events", accepted_df, "kind", "day", "load"),
            lambda: self._write(
                "quarantine", events_df.filter(~is_accepted).distinct(), "load"
            ),
        )
        self._ledger.record(load)

    def _write(self, table: str, df: DataFrame, *partition_by: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet((self._folder / table).path)

    def events(self) -> DataFrame:
        """Return the events from all completed loads."""
        spark = self._folder.spark
        events_folder = self._folder / "events"
        if not events_folder.exists():
            return spark.createDataFrame([], _SCHEMA)
        return (
            spark.read.schema(_SCHEMA)
            .parquet(events_folder.path)
            .filter(F.col("load") < len(self._ledger.receipts()))
        )

    def inventory(self) -> DataFrame:
        """Summarize the archive by event type and day, including the count of records that arrived on a later day."""
        event_time = F.coalesce(IMPRESSION.time, CLICK.time)
        return (
            self.events()
            .groupBy("kind", "day")
            .agg(
                F.count("*").alias("records"),
                F.count_distinct(JOIN_KEY).alias("requests"),
                F.count_if(utc_day("arrival_ms") > F.col("day")).alias("late_records"),
                F.min(event_time).alias("first_ms"),
                F.max(event_time).alias("last_ms"),
            )
        )
