"""Streaming monitoring jobs that process all available stored input and stop. Reruns process only new data.

An event is *on time* if it arrives between its event time and `lateness_ms` after it, inclusive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import CLICK, IMPRESSION
from adstitch.operators.keyed import union_all
from adstitch.operators.resends import DEDUP_WINDOW_MS
from adstitch.operators.retries import RETRY_INTERVAL_MS
from adstitch.sources.folders import Location, resolve_job_folder
from adstitch.sources.replay import Replay
from adstitch.sources.tables import FEEDS, TOPICS, stream_table
from adstitch.streaming import bursts, monitors, windows
from adstitch.streaming.events import MAX_LATENESS_MS, from_feeds
from adstitch.streaming.intervals import (
    MATCH_WINDOW_MS,
    IntervalJob,
    UnclickedJob,
    WindowedMatchJob,
)
from adstitch.streaming.resends import DedupeJob


def stream_micro_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval_ms: int = RETRY_INTERVAL_MS,
) -> DataFrame:
    """Log record and byte counts per topic and batch interval."""
    job = monitors.ThroughputJob(resolve_job_folder(spark, output), interval_ms)
    topic_streams = [
        stream_table(spark, data_dir, table).withColumn("topic", F.lit(event_type.name))
        for event_type, table in TOPICS.items()
    ]
    job.start(union_all(topic_streams)).awaitTermination()
    return job.progress()


def stream_intake_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    alert_threshold: float = monitors.ALERT_SHARE,
) -> DataFrame:
    """Count intake outcomes per hour and alert when the rejection rate exceeds `alert_threshold`."""
    job = monitors.IntakeErrorsJob(resolve_job_folder(spark, output), alert_threshold)
    job.start(stream_table(spark, data_dir, "http_requests")).awaitTermination()
    return job.hours()


def stream_trending_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    window_hours: int = monitors.TRENDING_HOURS,
    top_n: int = monitors.TRENDING_TOP_N,
) -> DataFrame:
    """Rank the most clicked ads in the Ad stream over a window of `window_hours` that slides hourly."""
    job = monitors.TrendingJob(resolve_job_folder(spark, output), window_hours, top_n)
    job.start(stream_table(spark, data_dir, "ad_index")).awaitTermination()
    return job.leaders()


def stream_windowed_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    window_ms: int = MATCH_WINDOW_MS,
    lateness_ms: int = MAX_LATENESS_MS,
) -> DataFrame:
    """Match each on-time click to the latest impression in the preceding `window_ms`, with bounded state."""
    return _run_interval_job(
        WindowedMatchJob,
        resolve_job_folder(spark, output),
        data_dir,
        window_ms,
        lateness_ms,
    )


def stream_unclicked_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    window_ms: int = MATCH_WINDOW_MS,
    lateness_ms: int = MAX_LATENESS_MS,
) -> DataFrame:
    """Emit on-time impressions that have no on-time click within `window_ms`."""
    return _run_interval_job(
        UnclickedJob,
        resolve_job_folder(spark, output),
        data_dir,
        window_ms,
        lateness_ms,
    )


def _run_interval_job(
    job_type: type[IntervalJob],
    folder: Location,
    data_dir: str,
    window_ms: int,
    lateness_ms: int,
) -> DataFrame:
    replay = Replay.of_tables(folder, data_dir, FEEDS.values())
    job = job_type(folder, window_ms, lateness_ms)
    events_df = from_feeds(
        {event_type: replay.stream(table) for event_type, table in FEEDS.items()}
    )
    replay.play(lambda: job.start(events_df))
    return job.results_so_far()


def stream_dedupe_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    memory_ms: int = DEDUP_WINDOW_MS,
) -> DataFrame:
    """Deduplicate clicks, dropping any that arrive less than `memory_ms` after an identical retained click."""
    folder = resolve_job_folder(spark, output)
    replay = Replay.of_tables(folder, data_dir, [FEEDS[CLICK]])
    job = DedupeJob(folder, memory_ms)
    replay.play(lambda: job.start(replay.stream(FEEDS[CLICK])))
    return job.clean_clicks()


def stream_app_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    lateness_ms: int = MAX_LATENESS_MS,
) -> DataFrame:
    """Aggregate on-time impressions per app and event-time hour, and route the rest to a side table."""
    folder = resolve_job_folder(spark, output)
    replay = Replay.of_tables(folder, data_dir, [FEEDS[IMPRESSION]])
    job = windows.AppWindowsJob(folder, lateness_ms)
    impressions_df = replay.stream(FEEDS[IMPRESSION])
    replay.play(
        lambda: job.start(impressions_df), lambda: job.start_side_table(impressions_df)
    )
    return job.hours()


def stream_click_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    gap_ms: int = bursts.BURST_GAP_MS,
    min_clicks: int = bursts.BURST_MIN_CLICKS,
    lateness_ms: int = MAX_LATENESS_MS,
) -> DataFrame:
    """Detect click spam: bursts of at least `min_clicks` click timestamps on one request, less than `gap_ms` apart."""
    folder = resolve_job_folder(spark, output)
    replay = Replay.of_tables(folder, data_dir, [FEEDS[CLICK]])
    job = bursts.ClickBurstsJob(folder, gap_ms, min_clicks, lateness_ms)
    replay.play(lambda: job.start(replay.stream(FEEDS[CLICK])))
    return job.bursts()
