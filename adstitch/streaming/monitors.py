"""Live metrics for dashboards. These jobs accept out-of-order rows and never drop late data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER
from adstitch.functions.times import HOUR, period_start
from adstitch.operators.intake import ACCEPTED, REQUEST_OUTCOMES, validate_requests
from adstitch.operators.keyed import latest
from adstitch.operators.retries import RETRY_INTERVAL_MS
from adstitch.operators.skew import fits_broadcast
from adstitch.session import cached
from adstitch.sources.folders import Location
from adstitch.sources.state import StateTable
from adstitch.streaming.job import AggregatingJob, StreamingJob

ALERT_SHARE = 0.1
TRENDING_HOURS = 6
TRENDING_TOP_N = 3


def _merge_progress(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("topic", "batch_ms").agg(
        F.sum("records").alias("records"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min(F.struct("first_arrival_ms", "first_seq")).alias("first"),
        F.max(F.struct("last_arrival_ms", "last_seq")).alias("last"),
    )
    return merged.select(
        "topic", "batch_ms", "records", "payload_bytes", "first.*", "last.*"
    )


class ThroughputJob(StreamingJob):
    """Track throughput per topic and arrival-time interval, from records with a `topic` column.

    An interval's totals are additive across batches, so the job is stateless.
    """

    _progress = StateTable(
        "progress",
        "topic string, batch_ms bigint, records bigint, payload_bytes bigint, "
        "first_arrival_ms bigint, first_seq bigint, last_arrival_ms bigint, last_seq bigint",
        _merge_progress,
    )

    def __init__(self, folder: Location, interval_ms: int = RETRY_INTERVAL_MS):
        super().__init__(folder)
        self._interval_ms = interval_ms

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "topic",
            period_start("arrival_ms", self._interval_ms).alias("batch_ms"),
            F.lit(1).alias("records"),
            F.coalesce(F.octet_length("payload"), F.lit(0)).alias("payload_bytes"),
            *[
                F.col(name).alias(f"{prefix}_{name}")
                for prefix in ("first", "last")
                for name in ARRIVAL_ORDER
            ],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.commit(batch_id, add={self._progress: batch_df})

    def progress(self) -> DataFrame:
        return self.state.read(self._progress).drop(
            "first_arrival_ms", "last_arrival_ms"
        )


class IntakeErrorsJob(AggregatingJob):
    """Count requests by outcome and arrival hour, and flag hours whose rejection rate exceeds the threshold."""

    output_mode = "update"
    _hours = StateTable(
        "intake_hours",
        f"hour_ms bigint, {', '.join(f'{name} bigint' for name in REQUEST_OUTCOMES)}, "
        "rejected_share double, alert boolean, requests bigint",
        lambda rows: latest(rows, ["hour_ms"], ["requests"]),
    )

    def __init__(self, folder: Location, alert_threshold: float = ALERT_SHARE):
        super().__init__(folder)
        self._alert_share = alert_threshold

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        outcome_counts = [
            F.count_if(F.col("outcome") == name).alias(name)
            for name in REQUEST_OUTCOMES
        ]
        return (
            validate_requests(stream_df)
            .groupBy(period_start("arrival_ms", HOUR).alias("hour_ms"))
            .agg(*outcome_counts, F.count("*").alias("requests"))
            .withColumn(
                "rejected_share",
                (F.col("requests") - F.col(ACCEPTED)) / F.col("requests"),
            )
            .withColumn("alert", F.col("rejected_share") > self._alert_share)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.commit(batch_id, add={self._hours: batch_df})

    def hours(self) -> DataFrame:
        return self.state.read(self._hours).drop("requests")


class TrendingJob(StreamingJob):
    """Rank the top N ads by clicks over a sliding window with a one-hour slide, from a stream of Ad records.

    Each batch adds its hourly click counts per ad to a table and re-ranks only the affected windows.
    """

    _counts = StateTable(
        "ad_hours",
        "hour_ms bigint, ad_id string, clicks bigint",
        lambda rows: rows.groupBy("hour_ms", "ad_id").agg(
            F.sum("clicks").alias("clicks")
        ),
    )
    _leaders = StateTable(
        "trending_ads",
        "window_ms bigint, place int, ad_id string, clicks bigint, batch_id bigint",
        lambda rows: latest(rows, ["window_ms", "place"], ["batch_id"]),
    )

    def __init__(
        self,
        folder: Location,
        hours: int = TRENDING_HOURS,
        places: int = TRENDING_TOP_N,
    ):
        super().__init__(folder)
        self._reach_ms = (hours - 1) * HOUR
        self._places = places

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ads = stream_df.filter("ad_id != '' AND click_time > 0")
        return ads.select(
            period_start("click_time", HOUR).alias("hour_ms"),
            "ad_id",
            F.lit(1).alias("clicks"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = F.col("hour_ms")
        window_start = F.explode(
            F.sequence(hour - self._reach_ms, hour, F.lit(HOUR))
        ).alias("window_ms")
        rank_window = Window.partitionBy("window_ms").orderBy(F.desc("clicks"), "ad_id")
        with cached(self._counts.merge(batch_df)) as batch_counts:
            # Enumerate the affected windows so an outlier timestamp does not pull in every hour in between.
            affected_windows = (
                batch_counts.select("hour_ms")
                .distinct()
                .select(window_start)
                .distinct()
            )
            offsets = F.sequence(F.lit(0), F.lit(self._reach_ms), F.lit(HOUR))
            window_hours = F.transform(
                offsets, lambda offset: F.try_add("window_ms", offset)
            )
            required_hours = affected_windows.select(
                F.explode(window_hours).alias("hour_ms")
            )
            if fits_broadcast(required_hours, required_hours.count(), text_bytes=0):
                affected_windows, required_hours = F.broadcast(
                    affected_windows
                ), F.broadcast(required_hours)
            stored_counts = self.state.unmerged(self._counts).join(
                required_hours, "hour_ms", "left_semi"
            )
            top_ads = (
                self._counts.merge(batch_counts.unionByName(stored_counts))
                .select(window_start, "ad_id", "clicks")
                .join(affected_windows, "window_ms", "left_semi")
                .groupBy("window_ms", "ad_id")
                .agg(F.sum("clicks").alias("clicks"))
                .withColumns(
                    {
                        "place": F.row_number().over(rank_window),
                        "batch_id": F.lit(batch_id),
                    }
                )
                .filter(F.col("place") <= self._places)
            )
            self.state.commit(
                batch_id, add={self._counts: batch_counts, self._leaders: top_ads}
            )

    def leaders(self) -> DataFrame:
        return self.state.read(self._leaders).drop("batch_id")
