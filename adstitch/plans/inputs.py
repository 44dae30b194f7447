"""Shared helpers for reading and preparing job input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import CLICK, IMPRESSION, EVENT_TYPES, EventType
from adstitch.functions.times import HOUR, period_start
from adstitch.operators.intake import decode_records
from adstitch.operators.keyed import union_all, filter_usable_rows, with_defaults
from adstitch.operators.requests import requests, with_click_labels
from adstitch.sources.bucketed import estimate_bucket_count
from adstitch.sources.tables import FEEDS, TOPICS, get_table_location, read_table


def read_raw_feed(spark: SparkSession, data_dir: str, kind: EventType) -> DataFrame:
    return read_table(spark, data_dir, FEEDS[kind])


def read_combined_feeds(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, EventType], DataFrame],
) -> DataFrame:
    """Apply `transform` to each raw feed and union the results, with the event type in a `kind` column."""
    transformed_feeds = {
        kind: transform(read_raw_feed(spark, data_dir, kind), kind)
        for kind in EVENT_TYPES
    }
    return union_all(
        df.withColumn("kind", F.lit(kind.name))
        for kind, df in transformed_feeds.items()
    )


def read_usable_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(read_raw_feed(spark, data_dir, IMPRESSION))


def read_usable_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(read_raw_feed(spark, data_dir, CLICK))


def read_decoded_topic(
    spark: SparkSession, data_dir: str, kind: EventType
) -> DataFrame:
    return decode_records(read_table(spark, data_dir, TOPICS[kind]), kind)


def impression_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_defaults(read_table(spark, data_dir, "impression_store"))


def ad_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_defaults(read_table(spark, data_dir, "ad_index"))


def read_labelled_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return every request with `columns` and its click labels; see `operators.requests`."""
    return with_click_labels(
        requests(read_usable_impressions(spark, data_dir), *columns),
        read_usable_clicks(spark, data_dir),
    )


def estimate_store_buckets(
    spark: SparkSession, data_dir: str, *table_names: str
) -> int:
    """Estimate the bucket count for a new impression table from the total size of its input tables."""
    return estimate_bucket_count(
        spark,
        sum(get_table_location(spark, data_dir, name).size() for name in table_names),
    )


def get_last_arrival_ms(
    spark: SparkSession, data_dir: str, table_names: dict[EventType, str]
) -> int:
    """Return the latest arrival time of any row, usable or not. Batch jobs use it as the current time."""
    arrivals = union_all(
        read_table(spark, data_dir, name).select("arrival_ms")
        for name in table_names.values()
    )
    return arrivals.agg(F.max("arrival_ms")).first()[0] or 0


def count_hourly_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct `impressions` per `app_id` and arrival hour (`hour_ms`), including unusable rows."""
    impressions = with_defaults(read_raw_feed(spark, data_dir, IMPRESSION))
    by_app_and_hour = impressions.groupBy(
        "app_id", period_start("arrival_ms", HOUR).alias("hour_ms")
    )
    return by_app_and_hour.agg(F.count_distinct("seq").alias("impressions"))
