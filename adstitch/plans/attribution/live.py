"""Streaming attribution jobs that process all available stored input. Reruns pick up newly added data.

`adstitch.services` runs the wall-clock job on live sources. In each job, `output` holds the checkpoint
and the durable tables, and `ttl_ms` is how long a click may stay pending after its event time. Jobs that upsert
full impressions or Ads finish by writing `<output>/impressions` or `<output>/ads` as plain Parquet.
"""

import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import (
    ARRIVAL_ORDER,
    CLICK,
    IMPRESSION,
    JOIN_KEY,
    EVENT_TYPES,
    EventType,
)
from adstitch.operators.attribution import CLICK_TTL_MS
from adstitch.operators.retries import (
    RETRY_INTERVAL_MS,
    RetryPolicy,
    ReleaseOnArrival,
    RetryEveryBatch,
    RetryEverySlot,
)
from adstitch.plans.inputs import ad_index, impression_store, estimate_store_buckets
from adstitch.sources.bucketed import estimate_bucket_count
from adstitch.sources.endpoints import Endpoint
from adstitch.sources.folders import Location, resolve_job_folder
from adstitch.sources.ledger import LoadLedger
from adstitch.sources.replay import Replay
from adstitch.sources.tables import (
    FEEDS,
    RECORD_SCHEMA,
    TOPICS,
    get_table_location,
    stream_table,
)
from adstitch.streaming.attribution import AttributionJob, MatchingJob
from adstitch.streaming.events import from_feeds, from_topics, with_clock_ticks
from adstitch.streaming.intake import QUARANTINE, IntakeJob
from adstitch.streaming.job import stop_when_idle
from adstitch.streaming.spend import SpendJob
from adstitch.streaming.wall_clock import WallClockJob

RESTART_MS = 1_741_564_800_000  # 2025-03-10

Job = TypeVar("Job", bound=MatchingJob)


def store_impressions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the impression topic into a copy of the impression table. The last write wins."""
    buckets = estimate_store_buckets(
        spark, data_dir, "impression_store", TOPICS[IMPRESSION]
    )
    job = AttributionJob(resolve_job_folder(spark, output), buckets=buckets)
    job.seed(impression_store(spark, data_dir))
    job.start(_stream_topic_events(spark, data_dir, IMPRESSION)).awaitTermination()
    return job.publish(["impressions"])["impressions"]


def index_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Join the click topic to the existing impression table and upsert Ads into a copy of the index."""
    buckets = estimate_store_buckets(spark, data_dir, "impression_store")
    job = AttributionJob(
        resolve_job_folder(spark, output), RetryEveryBatch(ttl_ms), buckets=buckets
    )
    job.seed(impression_store(spark, data_dir), ad_index(spark, data_dir))
    job.start(_stream_topic_events(spark, data_dir, CLICK)).awaitTermination()
    return job.publish(["ads"])["ads"]


def stream_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    impression_topic: str | None = None,
    click_topic: str | None = None,
    impression_sink: str | None = None,
    ad_sink: str | None = None,
    interval_ms: int = RETRY_INTERVAL_MS,
    ttl_ms: int = CLICK_TTL_MS,
    keep_running: bool = False,
) -> DataFrame:
    """Run streaming attribution on both topics, seeded with the existing tables, and return the Ad index.

    Every `interval_ms` of arrival time, the job stores impressions and looks up new and pending clicks.
    The topics are Parquet logs, read from `data_dir` by default. Each sink, given in `Endpoint.parse`
    format, receives a copy of every final upsert. With `keep_running`, the job tails the topics until
    interrupted, processing up to the arrival time that both have reached.
    """
    folder = resolve_job_folder(spark, output)
    topic_paths = {TOPICS[IMPRESSION]: impression_topic, TOPICS[CLICK]: click_topic}
    logs = {
        name: (
            Location(spark, path) if path else get_table_location(spark, data_dir, name)
        )
        for name, path in topic_paths.items()
    }
    sinks = {"impressions": impression_sink, "ads": ad_sink}
    table_bytes = (
        get_table_location(spark, data_dir, "impression_store").size()
        + logs[TOPICS[IMPRESSION]].size()
    )
    job = AttributionJob(
        folder,
        RetryEverySlot(interval_ms, ttl_ms),
        buckets=estimate_bucket_count(spark, table_bytes),
        mirrors={
            table: Endpoint.parse(sink).upsert for table, sink in sinks.items() if sink
        },
    )
    job.seed(impression_store(spark, data_dir), ad_index(spark, data_dir))
    while True:
        topics = {
            name: spark.read.schema(RECORD_SCHEMA).parquet(log.path)
            for name, log in logs.items()
        }
        before_ms = LoadLedger(folder).reached_by_all(topics) if keep_running else None
        job.play(Replay(folder, topics, before_ms=before_ms), _read_topic_events)
        if not keep_running:
            return job.publish()["ads"]
        time.sleep(interval_ms / 1000)


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    restart_ms: int = RESTART_MS,
) -> DataFrame:
    """Stop streaming attribution at `restart_ms`, restart it, and return one outcome per click record.

    The second job recovers solely from the first job's saved state, and its result matches an uninterrupted run.
    """
    folder = resolve_job_folder(spark, output)

    def run_until(stop_ms: int | None) -> AttributionJob:
        job = AttributionJob(
            folder,
            buckets=estimate_store_buckets(
                spark, data_dir, "impression_store", TOPICS[IMPRESSION]
            ),
        )
        job.seed(impression_store(spark, data_dir))
        job.play(
            Replay.of_tables(folder, data_dir, TOPICS.values(), before_ms=stop_ms),
            _read_topic_events,
        )
        return job

    run_until(restart_ms)
    job = run_until(None)
    job.publish()
    rejected = (
        job.quarantine()
        .filter(F.col("kind") == CLICK.name)
        .select("seq", F.lit("rejected").alias("outcome"))
    )
    return (
        job.clicks()
        .select("seq", "outcome", "impression_time")
        .unionByName(rejected, allowMissingColumns=True)
    )


def stream_retry_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval_ms: int = RETRY_INTERVAL_MS,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Retry each streamed click's lookup every `interval_ms` until it matches or expires, counting attempts."""
    job = _replay_feeds(
        MatchingJob,
        resolve_job_folder(spark, output),
        data_dir,
        RetryEverySlot(interval_ms, ttl_ms),
    )
    return job.clicks().select(
        "seq", *CLICK.columns, "outcome", "attempts", "impression_seq"
    )


def stream_cached_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Buffer early clicks, emit them as soon as their impression arrives, and report their wait times."""
    job = _replay_feeds(
        MatchingJob,
        resolve_job_folder(spark, output),
        data_dir,
        ReleaseOnArrival(ttl_ms),
    )
    wait_ms = F.col("impression_arrival_ms") - F.least(
        "arrival_ms", "impression_arrival_ms"
    )
    return job.clicks().select(
        "seq", JOIN_KEY, "outcome", "impression_seq", wait_ms.alias("wait_ms")
    )


def stream_ad_spend(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Keep spend per ad in sync with the Ad index, retracting an Ad's cost when a later click replaces it."""
    return _replay_feeds(
        SpendJob, resolve_job_folder(spark, output), data_dir, RetryEverySlot()
    ).spend()


def requests_to_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval_ms: int = RETRY_INTERVAL_MS,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Run the pipeline end to end: ingest HTTP requests, publish the logs, attribute clicks and return Ads."""
    folder = resolve_job_folder(spark, output)
    intake = IntakeJob(folder / "intake")
    intake.start(stream_table(spark, data_dir, "http_requests")).awaitTermination()

    def read_events(read: Callable[[str], DataFrame]) -> DataFrame:
        return with_clock_ticks(_read_topic_events(read), read(QUARANTINE))

    logs = {name: intake.published(kind) for kind, name in TOPICS.items()} | {
        QUARANTINE: intake.rejections()
    }
    buckets = estimate_store_buckets(spark, data_dir, "http_requests")
    attribution = AttributionJob(
        folder, RetryEverySlot(interval_ms, ttl_ms), buckets=buckets
    )
    attribution.play(
        Replay(folder, logs, columns=[*ARRIVAL_ORDER, "payload"]), read_events
    )
    return attribution.publish()["ads"]


def stream_attribution_wall_clock(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval_ms: int = RETRY_INTERVAL_MS,
    ttl_ms: int = CLICK_TTL_MS,
    keep_running: bool = False,
) -> DataFrame:
    """Run attribution as a service with a micro-batch every `interval_ms` of wall-clock time; return the Ad index.

    Retries and expiry continue even when no input arrives. Unless `keep_running` is set, the service
    stops after its first empty batch.
    """
    job = WallClockJob(resolve_job_folder(spark, output), ttl_ms)
    job.seed(impression_store(spark, data_dir), ad_index(spark, data_dir))
    query = job.start(_stream_topic_events(spark, data_dir, *EVENT_TYPES), interval_ms)
    if keep_running:
        query.awaitTermination()
    else:
        stop_when_idle(query)
    return job.publish()["ads"]


def _stream_topic_events(
    spark: SparkSession, data_dir: str, *kinds: EventType
) -> DataFrame:
    return from_topics(
        {kind: stream_table(spark, data_dir, TOPICS[kind]) for kind in kinds}
    )


def _read_topic_events(read: Callable[[str], DataFrame]) -> DataFrame:
    return from_topics({kind: read(name) for kind, name in TOPICS.items()})


def _replay_feeds(
    job_type: type[Job], folder: Location, data_dir: str, policy: RetryPolicy
) -> Job:
    job = job_type(
        folder,
        policy,
        buckets=estimate_store_buckets(folder.spark, data_dir, FEEDS[IMPRESSION]),
    )
    replay = Replay.of_tables(
        folder, data_dir, FEEDS.values(), columns=job_type.input_columns()
    )
    job.play(
        replay,
        lambda read: from_feeds({kind: read(name) for kind, name in FEEDS.items()}),
    )
    return job
