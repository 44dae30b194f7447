"""Load, retention, compaction and archival jobs for the stored tables and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, CLICK, IMPRESSION, JOIN_KEY, EVENT_TYPES
from adstitch.functions.times import DAY
from adstitch.functions.values import billable_cost, sum_if
from adstitch.operators import versions
from adstitch.operators.attribution import CLICK_TTL_MS, is_causal
from adstitch.operators.intake import get_rejected_records
from adstitch.operators.keyed import union_all
from adstitch.operators.skew import lookup
from adstitch.plans import inputs
from adstitch.session import cached
from adstitch.sources.archive import Archive
from adstitch.sources.folders import resolve_job_folder
from adstitch.sources.ledger import LoadLedger
from adstitch.sources.outputs import Output
from adstitch.sources.tables import FEEDS
from adstitch.streaming.nightly import NightlyJob

RETENTION_AS_OF_MS = 1_740_960_000_000  # 2025-03-03
SECOND_LOAD_MS = 1_741_564_800_000  # 2025-03-10


def merge_impression_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert a bulk load of impressions into a new copy of the impression table, and report the changes."""
    merged_df = versions.merge(
        inputs.impression_store(spark, data_dir),
        inputs.read_usable_impressions(spark, data_dir),
    )
    return Output(spark, output).write("impressions", merged_df)


def backfill_ad_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    before_ms: int | None = None,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Backfill attribution on top of the existing tables, committing one arrival day at a time.

    A rerun resumes after the last completed day, the latest that both feeds have advanced past. Rows that
    arrive for a completed day go to `late_rows`. Pass the current time as `before_ms` to exclude today
    entirely. Returns the Ad index with the day each row was written.
    """
    job_folder = resolve_job_folder(spark, output)
    num_buckets = inputs.estimate_store_buckets(
        spark, data_dir, "impression_store", FEEDS[IMPRESSION]
    )
    job = NightlyJob(job_folder, ttl_ms, buckets=num_buckets)
    job.seed(inputs.impression_store(spark, data_dir), inputs.ad_index(spark, data_dir))
    feeds = {kind: inputs.read_raw_feed(spark, data_dir, kind) for kind in EVENT_TYPES}
    ledger = LoadLedger(job_folder)
    if load := ledger.next_load({FEEDS[kind]: df for kind, df in feeds.items()}):
        ledger.record(load, late_before_ms=job.unfinished_from_ms())
    job.catch_up(feeds, before_ms)
    return job.publish()["ads"]


def build_impression_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the full version history of the impression table to support point-in-time queries."""
    return Output(spark, output).write(
        "history", versions.history(inputs.read_usable_impressions(spark, data_dir))
    )


def archive_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    second_load_ms: int = SECOND_LOAD_MS,
) -> DataFrame:
    """Archive both feeds by event day, and return the archive inventory.

    The events are loaded in two batches, split by arrival time at `second_load_ms`. Late-arriving
    rows in the second batch are added to the day partitions written by the first.
    """
    archive = Archive(resolve_job_folder(spark, output))
    feeds = {kind: inputs.read_raw_feed(spark, data_dir, kind) for kind in EVENT_TYPES}
    archive.load(feeds, before_ms=second_load_ms)
    archive.load(feeds)
    return archive.inventory()


def expire_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of_ms: int = RETENTION_AS_OF_MS,
    retention_days: int = 7,
) -> DataFrame:
    """Write the impression table without expired rows, and count the clicks this leaves unmatched per app."""
    store_df = inputs.impression_store(spark, data_dir)
    is_expired = F.col("impression_time") < as_of_ms - retention_days * DAY
    Output(spark, output).write("impressions", store_df.filter(~is_expired))

    def count_clicks_per_request(joined_df: DataFrame) -> DataFrame:
        by_request = joined_df.filter(is_causal()).groupBy(
            JOIN_KEY, "app_id", "advertiser_cost"
        )
        return by_request.agg(F.count_distinct("seq").alias("clicks"))

    lost_click_counts = lookup(
        inputs.read_usable_clicks(spark, data_dir),
        store_df.filter(is_expired),
        then=count_clicks_per_request,
    )
    was_clicked = F.col("clicks").isNotNull()
    return (
        union_all(
            [store_df.select("app_id", is_expired.alias("too_old")), lost_click_counts]
        )
        .groupBy("app_id")
        .agg(
            F.count_if(~F.col("too_old")).alias("kept"),
            F.count_if("too_old").alias("removed"),
            sum_if(was_clicked, "clicks").alias("lost_clicks"),
            F.count("clicks").alias("lost_ads"),
            sum_if(was_clicked, billable_cost()).alias("lost_spend"),
        )
    )


def compact_click_topic(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate retries in the click log, keeping each click's first record with its payload unchanged.

    Returns each click's record count and the time between its first and last arrival.
    """
    with cached(inputs.read_decoded_topic(spark, data_dir, CLICK)) as records:
        deduplicated_clicks = (
            records.filter("rejected IS NULL")
            .groupBy(*CLICK.columns)
            .agg(
                F.min_by(
                    F.struct("seq", "arrival_ms", "payload"), F.struct(*ARRIVAL_ORDER)
                ).alias("first"),
                F.count("*").alias("copies"),
                (F.max("arrival_ms") - F.min("arrival_ms")).alias("circulated_ms"),
            )
            .select(*CLICK.columns, "first.*", "copies", "circulated_ms")
        )
        written_tables = Output(spark, output).write_all(
            click_log=deduplicated_clicks,
            quarantine=get_rejected_records(records).hint("rebalance"),
        )
    return written_tables["click_log"].drop("payload")
