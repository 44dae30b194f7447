"""Data quality audits for schema drift, missing values, duplicates and suspicious clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import IMPRESSION, JOIN_KEY, EventType
from adstitch.functions import json_format
from adstitch.functions.times import utc_day
from adstitch.functions.values import null_if_default
from adstitch.operators.intake import value_by_kind, route, with_json_members
from adstitch.operators.requests import MIN_HUMAN_DELAY_MS, click_delay, requests
from adstitch.operators.skew import find_hot_keys, lookup
from adstitch.plans.inputs import (
    read_combined_feeds,
    read_usable_clicks,
    read_usable_impressions,
)
from adstitch.sources.tables import read_table


def audit_body_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift at intake by listing the JSON field names and types clients send, and when they were seen."""
    routed = route(read_table(spark, data_dir, "http_requests")).filter(
        "kind IS NOT NULL"
    )
    name = F.col("name")
    is_known = value_by_kind(
        lambda kind: F.col("member").isin([field.json_name for field in kind.fields])
    )
    return (
        with_json_members(routed)
        .withColumn("name", F.explode(F.array_distinct("members.names")))
        .withColumn("value", json_format.get_last_value(F.col("members"), name))
        .groupBy(
            "kind",
            json_format.token_text(name).alias("member"),
            json_format.token_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("bodies"),
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
        )
        .select(
            "kind",
            "member",
            "json_type",
            is_known.alias("known"),
            "bodies",
            "first_ms",
            "last_ms",
        )
    )


def audit_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event field by arrival day to expose missing values that defaults would hide.

    Record counts need deduplication but not field values, while distinct value counts need the
    opposite. Computing them separately avoids shuffling full rows.
    """
    day = utc_day("arrival_ms").alias("day")

    def count_records(events: DataFrame, kind: EventType) -> DataFrame:
        default_flags = [
            (F.col(field.name) == field.default).alias(field.name)
            for field in kind.fields
        ]
        profiles = [
            F.struct(
                F.lit(name).alias("field"),
                F.count("*").alias("records"),
                F.count_if(F.isnull(name)).alias("missing"),
                F.count_if(name).alias("defaults"),
            )
            for name in kind.columns
        ]
        by_day = events.select("seq", day, *default_flags).distinct().groupBy("day")
        return by_day.agg(F.array(*profiles).alias("profiles")).select(
            "day", F.inline("profiles")
        )

    def count_distinct_values(events: DataFrame, kind: EventType) -> DataFrame:
        string_df = events.select(
            day,
            *[
                null_if_default(field).cast("string").alias(field.name)
                for field in kind.fields
            ]
        )
        unpivoted_df = string_df.unpivot("day", kind.columns, "field", "value")
        return unpivoted_df.groupBy("day", "field").agg(
            F.count_distinct("value").alias("distinct_values")
        )

    record_counts = read_combined_feeds(spark, data_dir, count_records)
    distinct_counts = read_combined_feeds(spark, data_dir, count_distinct_values)
    return record_counts.join(distinct_counts, ["kind", "day", "field"])


def audit_repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what last-write-wins discards: request ids that were replayed, resent, revised or reused.

    Counts are rolled up from records to versions, placements and requests, so each step
    partially aggregates a hot key's rows before the shuffle.
    """
    total_rows, total_records, total_versions = (
        F.sum(name).alias(name) for name in ("row_count", "records", "versions")
    )
    verdict = (
        F.when(F.col("placements") > 1, "reused")
        .when(F.col("versions") > 1, "revised")
        .when(F.col("records") > 1, "resent")
        .otherwise("replayed")
    )

    impressions = read_usable_impressions(spark, data_dir)
    duplicate_ids = (
        impressions.groupBy(F.col(JOIN_KEY).alias("repeated_id"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    # Hot keys are already known to repeat, so give their rows synthetic join keys to avoid skew.
    is_hot = F.col(JOIN_KEY).isin(find_hot_keys(impressions))
    return (
        impressions.withColumn(
            "route",
            F.when(is_hot, F.spark_partition_id().cast("string")).otherwise(
                F.col(JOIN_KEY)
            ),
        )
        .join(duplicate_ids, F.col("route") == F.col("repeated_id"), "left")
        .filter(is_hot | F.col("repeated_id").isNotNull())
        .groupBy(*IMPRESSION.columns)
        .agg(F.count("*").alias("row_count"), F.count_distinct("seq").alias("records"))
        .groupBy(JOIN_KEY, "ad_id", "app_id")
        .agg(total_rows, total_records, F.count("*").alias("versions"))
        .groupBy(JOIN_KEY)
        .agg(
            total_rows, total_records, total_versions, F.count("*").alias("placements")
        )
        .withColumn("verdict", verdict)
    )


def audit_app_click_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each app's clicks for signs of invalid traffic: early, instant and repeated clicks."""

    def count_clicks_per_request(joined: DataFrame) -> DataFrame:
        delay = click_delay()
        return (
            joined.distinct()
            .groupBy(JOIN_KEY, "app_id")
            .agg(
                F.count("seq").alias("clicks"),
                F.count_if(delay < 0).alias("early"),
                F.count_if((delay >= 0) & (delay < MIN_HUMAN_DELAY_MS)).alias(
                    "instant"
                ),
            )
        )

    clicks = read_usable_clicks(spark, data_dir).drop("arrival_ms")
    impressions = requests(read_usable_impressions(spark, data_dir), "app_id")
    return (
        lookup(clicks, impressions, "right", then=count_clicks_per_request)
        .groupBy("app_id")
        .agg(
            F.count("*").alias("requests"),
            F.sum("clicks").alias("clicks"),
            F.sum("early").alias("early_clicks"),
            F.sum("instant").alias("instant_clicks"),
            F.expr("sum(greatest(clicks - 1, 0)) AS repeat_clicks"),
            F.max("clicks").alias("max_clicks"),
            F.expr("try_divide(sum(early + instant), sum(clicks)) AS suspect_share"),
        )
    )
