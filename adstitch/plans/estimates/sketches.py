"""Approximate aggregations using bounded-size sketches that are built per partition and then merged."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import CLICK, IMPRESSION, JOIN_KEY, EVENT_TYPES
from adstitch.functions.times import utc_day
from adstitch.operators.keyed import filter_usable_rows
from adstitch.operators.requests import requests, with_click_delay
from adstitch.plans.inputs import (
    read_combined_feeds,
    read_usable_clicks,
    read_usable_impressions,
)
from adstitch.sources.outputs import Output, materialize

# 2^14 entries give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 1_000
_MAX_EXACT_DOUBLE_INT = 2**53
# For low-cardinality groupings, per-task sketches are merged into this many salt buckets before the final merge.
_SALT_BUCKETS = 512


def approx_ad_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate each ad's distinct requests and apps from daily HyperLogLog sketches.

    The sketches are written to `daily_reach`; `merge_reach_sketches` combines them for any date range.
    """
    by_ad_and_day = read_usable_impressions(spark, data_dir).groupBy(
        "ad_id", utc_day("arrival_ms").alias("day")
    )
    daily_sketches = by_ad_and_day.agg(
        F.hll_sketch_agg(JOIN_KEY, _SKETCH_BITS).alias("requests"),
        F.hll_sketch_agg(F.expr("nullif(app_id, '')"), _SKETCH_BITS).alias("apps"),
    )
    return merge_reach_sketches(
        Output(spark, output).write("daily_reach", daily_sketches)
    )


def merge_reach_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge `daily_sketches` per ad, returning the day count and estimated distinct requests and apps."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("requests", "apps")
    ]
    return daily_sketches.groupBy("ad_id").agg(F.count("*").alias("days"), *estimates)


def approx_click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate click delay quantiles per app, with a rank error of at most 0.1%."""
    delays = with_click_delay(
        requests(read_usable_impressions(spark, data_dir), "app_id"),
        read_usable_clicks(spark, data_dir),
    )
    delays = materialize(delays.select("app_id", "delay_ms"))
    delay_ms = F.col("delay_ms")
    quantiles = F.percentile_approx(
        delay_ms.cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    estimates = delays.groupBy("app_id").agg(
        F.count("*").alias("clicked"), *quantile_cols
    )
    # The sketch uses doubles, which lose precision on large values. Map rounded estimates back to observed delays.
    exact_delay_lookup = (
        delays.filter(delay_ms >= _MAX_EXACT_DOUBLE_INT)
        .groupBy("app_id", delay_ms.cast("double"))
        .agg(F.min(delay_ms))
    )
    for name in _QUANTILES:
        joined_df = estimates.join(
            exact_delay_lookup.toDF("app_id", name, "real"), ["app_id", name], "left"
        )
        estimates = joined_df.withColumn(
            name, F.coalesce("real", F.col(name).cast("bigint"))
        ).drop("real")
    return estimates.select("app_id", "clicked", *_QUANTILES)


def approx_hot_requests(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find each feed's heavy-hitter request ids, using a frequent-items sketch instead of a count per id.

    Every id with more than `share` of its feed's rows is reported, and none with less than `share` / 2.
    The sketch error is at most `share` / 8, and the threshold is set midway between those two bounds.
    """
    max_items_tracked = math.ceil(32 / share)
    top_k = math.ceil(2 / share)
    return (
        _read_salted_events(spark, data_dir)
        .groupBy("kind", "lane")
        .agg(
            F.expr(
                f"approx_top_k_accumulate({JOIN_KEY}, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "kind",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({JOIN_KEY}, estimate)",
            "total",
        )
        .filter(F.col("estimate") > 0.75 * share * F.col("total"))
    )


def approx_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the request id overlap between the two feeds per arrival day, using theta sketches."""
    sketch_aggs = [
        F.theta_sketch_agg(
            F.when(F.col("kind") == kind.name, F.col(JOIN_KEY)), _SKETCH_BITS
        ).alias(kind.name)
        for kind in EVENT_TYPES
    ]
    partial_sketches = (
        _read_salted_events(spark, data_dir)
        .groupBy(utc_day("arrival_ms").alias("day"), "lane")
        .agg(*sketch_aggs)
    )
    impression_id_count = F.theta_sketch_estimate(IMPRESSION.name)
    click_id_count = F.theta_sketch_estimate(CLICK.name)
    shared_id_count = F.theta_sketch_estimate(
        F.theta_intersection(IMPRESSION.name, CLICK.name)
    )
    return (
        partial_sketches.groupBy("day")
        .agg(
            *[
                F.theta_union_agg(kind.name, _SKETCH_BITS).alias(kind.name)
                for kind in EVENT_TYPES
            ]
        )
        .select(
            "day",
            impression_id_count.alias("impression_ids"),
            click_id_count.alias("click_ids"),
            F.least(shared_id_count, impression_id_count, click_id_count).alias(
                "shared_ids"
            ),
        )
        .withColumn("match_rate", F.try_divide("shared_ids", "click_ids"))
    )


def _read_salted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_combined_feeds(
        spark,
        data_dir,
        lambda df, _: filter_usable_rows(df).select(JOIN_KEY, "arrival_ms"),
    )
    return events.withColumn(
        "lane", F.pmod(F.spark_partition_id(), F.lit(_SALT_BUCKETS))
    )
