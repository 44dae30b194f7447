"""Detect bursts of clicks on a single request, an indicator of click spam."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstitch.events import CLICK, JOIN_KEY, to_ddl
from adstitch.functions.times import MINUTE, period
from adstitch.operators.keyed import filter_usable_rows
from adstitch.session import cached
from adstitch.sources.folders import Location
from adstitch.sources.state import StateTable
from adstitch.streaming.events import MAX_LATENESS_MS, is_timely
from adstitch.streaming.job import StreamingJob

BURST_GAP_MS = MINUTE
BURST_MIN_CLICKS = 3


class ClickBurstsJob(StreamingJob):
    """Sessionize on-time clicks into runs of distinct timestamps less than `gap_ms` apart.

    Expects clicks in arrival order. A timestamp stays in state only while a duplicate could still
    arrive on time, and a run only while an on-time click could extend it. `session_window` is avoided
    because it scans all of a request's sessions for each click, which is quadratic on the hot keys
    this job is meant to detect.
    """

    _times = StateTable("recent_click_times", to_ddl(CLICK.fields))
    _open_runs = StateTable(
        "open_runs", f"{JOIN_KEY} string, start_ms bigint, end_ms bigint, clicks bigint"
    )
    _bursts = StateTable("bursts", _open_runs.schema)

    def __init__(
        self,
        folder: Location,
        gap_ms: int = BURST_GAP_MS,
        min_clicks: int = BURST_MIN_CLICKS,
        lateness_ms: int = MAX_LATENESS_MS,
    ):
        super().__init__(folder)
        self._gap_ms = gap_ms
        self._lateness_ms = lateness_ms
        self._is_burst = F.col("clicks") >= min_clicks

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        now_ms = self.advance_clock(batch_df.agg(F.max("arrival_ms")).first()[0])
        watermark_ms = now_ms - self._lateness_ms
        time = F.col(CLICK.time)
        clicks = (
            filter_usable_rows(batch_df)
            .filter(is_timely(time, self._lateness_ms))
            .select(*CLICK.columns)
        )
        clicks = clicks.unionByName(self.state.read(self._times))
        is_closed = F.col("end_ms") + self._gap_ms <= watermark_ms
        with cached(
            self._extend_runs(clicks.filter(time < watermark_ms)).filter(
                self._is_burst | ~is_closed
            )
        ) as runs:
            self.state.commit(
                batch_id,
                add={self._bursts: runs.filter(is_closed)},
                replace={
                    self._open_runs: runs.filter(~is_closed),
                    self._times: clicks.filter(time >= watermark_ms).distinct(),
                },
                clock_ms=now_ms,
            )

    def _extend_runs(self, clicks: DataFrame) -> DataFrame:
        """Merge later clicks into the open runs, starting a new run after each gap.

        Clicks in the same `gap_ms` time bucket always share a run, so they are pre-aggregated. This
        leaves at most one row per request and bucket, regardless of click volume.
        """
        partial_runs = clicks.groupBy(JOIN_KEY, period(CLICK.time, self._gap_ms)).agg(
            F.min(CLICK.time).alias("start_ms"),
            F.max(CLICK.time).alias("end_ms"),
            F.count_distinct(CLICK.time).alias("clicks"),
        )
        request_window = Window.partitionBy(JOIN_KEY).orderBy("start_ms")
        starts_new_run = (
            F.col("start_ms") - F.lag("end_ms").over(request_window) >= self._gap_ms
        )
        return (
            partial_runs.select(*self._open_runs.columns)
            .unionByName(self.open_runs())
            .withColumn("run", F.count_if(starts_new_run).over(request_window))
            .groupBy(JOIN_KEY, "run")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("clicks").alias("clicks"),
            )
            .drop("run")
        )

    def open_runs(self) -> DataFrame:
        return self.state.read(self._open_runs)

    def closed_bursts(self) -> DataFrame:
        return self.state.read(self._bursts)

    def bursts(self) -> DataFrame:
        """Return the closed bursts plus partial results for those still open."""
        return self.closed_bursts().unionByName(
            self._extend_runs(self.state.read(self._times)).filter(self._is_burst)
        )
