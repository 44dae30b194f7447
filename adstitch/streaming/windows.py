"""Hourly totals per app, using tumbling event-time windows with a watermark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adstitch.events import IMPRESSION, JOIN_KEY
from adstitch.functions.values import billable_cost
from adstitch.operators.keyed import filter_usable_rows
from adstitch.sources.folders import Location
from adstitch.sources.state import StateTable
from adstitch.streaming.events import MAX_LATENESS_MS, is_timely
from adstitch.streaming.job import AggregatingJob, build_stream_writer


class AppWindowsJob(AggregatingJob):
    """Aggregate impressions, distinct requests and cost by app and hour of impression time.

    The job reads typed impressions in arrival order and keeps only on-time events, so the watermark
    never drops any. Closed windows are appended to a table and evicted from the state store. Open
    windows are read from the state store, so complete totals are available without stopping the stream.
    """

    _hours = StateTable(
        "app_hours",
        "app_id string, hour_ms bigint, impressions bigint, requests bigint, cost double",
    )

    def __init__(self, folder: Location, lateness_ms: int = MAX_LATENESS_MS):
        if {" ", "%"} & set(folder.uri()):
            raise ValueError(
                f"Spark's state reader cannot open a path with a space or a percent sign: {folder.uri()}"
            )
        super().__init__(folder)
        self._lateness_ms = lateness_ms

    def _is_timely(self) -> Column:
        return is_timely(F.col(IMPRESSION.time), self._lateness_ms)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events = (
            filter_usable_rows(stream_df)
            .filter(self._is_timely())
            .withColumns(
                {
                    "event_time": F.timestamp_millis(IMPRESSION.time),
                    "cost": billable_cost(),
                }
            )
            .withWatermark("event_time", f"{self._lateness_ms} milliseconds")
        )
        # Streaming aggregations do not support distinct counts, so state holds one row per event in an open window.
        # Keying by event also avoids skew from large apps or hot request IDs.
        return events.groupBy(
            F.window("event_time", "1 hour"), "seq", "app_id", JOIN_KEY, "cost"
        ).count()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.commit(batch_id, add={self._hours: self._totals(batch_df)})

    @staticmethod
    def _totals(events: DataFrame) -> DataFrame:
        return events.groupBy(
            "app_id", F.unix_millis("window.start").alias("hour_ms")
        ).agg(
            F.count("*").alias("impressions"),
            F.count_distinct(JOIN_KEY).alias("requests"),
            F.sum("cost").alias("cost"),
        )

    def start_side_table(
        self, stream_df: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        """Start a second query that writes late and future-dated events to `untimely_events`."""
        untimely_df = filter_usable_rows(stream_df).filter(~self._is_timely())
        writer = build_stream_writer(
            untimely_df,
            "UntimelyEvents",
            self.folder / "untimely_checkpoint",
            interval_ms,
        )
        return writer.start((self.folder / "untimely_events").path, format="parquet")

    def closed_hours(self) -> DataFrame:
        return self.state.read(self._hours)

    def hours(self) -> DataFrame:
        """Return final totals for closed hourly windows plus partial totals for those still open."""
        if not self.has_started():
            return self.closed_hours()
        return self.closed_hours().unionByName(self._totals(self.open_groups()))
