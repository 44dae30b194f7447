"""What-if analyses of attribution settings, based on historical data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstitch.events import JOIN_KEY
from adstitch.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK, period
from adstitch.functions.values import billable_cost, sum_if
from adstitch.operators.attribution import CLICK_TTL_MS
from adstitch.operators.requests import requests, with_click_delay
from adstitch.operators.retries import RETRY_INTERVAL_MS, RetryEverySlot
from adstitch.operators.skew import lookup
from adstitch.plans.inputs import (
    get_last_arrival_ms,
    read_usable_clicks,
    read_usable_impressions,
)
from adstitch.sources.tables import FEEDS

TTLS_MS = (0, 3 * SECOND, 30 * SECOND, 5 * MINUTE, HOUR, DAY)
WINDOWS_MS = (SECOND, 5 * SECOND, MINUTE, 5 * MINUTE, HOUR, DAY, WEEK)


def retry_ttl_sweep(
    spark: SparkSession, data_dir: str, *, ttls_ms: Sequence[int] = TTLS_MS
) -> DataFrame:
    """Count click outcomes and the lookups required for each candidate retry TTL."""
    ttl_col = F.explode(F.lit(list(ttls_ms)).cast("array<bigint>")).alias("ttl_ms")
    clicks = _build_retry_schedules(spark, data_dir, ttl_col)
    counts = clicks.groupBy("ttl_ms").agg(
        F.count_if("found").alias("matched"),
        F.expr("count_if(found AND attempts > 1) AS matched_on_retry"),
        F.expr("count_if(NOT found AND NOT waits) AS expired"),
        F.count_if("waits").alias("pending"),
        F.sum("attempts").alias("lookups"),
    )
    return spark.range(1).select(ttl_col).join(counts, "ttl_ms", "left").fillna(0)


def measure_retry_backlog(
    spark: SparkSession, data_dir: str, *, ttl_ms: int = CLICK_TTL_MS
) -> DataFrame:
    """Compute the hourly requeue count and peak backlog, for sizing the retry queue.

    Each wait interval becomes one increment and one decrement per hour it overlaps, instead of one row per slot.
    """
    slots_per_hour = HOUR // RETRY_INTERVAL_MS
    wait_intervals = (
        _build_retry_schedules(spark, data_dir, F.lit(ttl_ms).alias("ttl_ms"))
        .selectExpr(
            "own_slot AS first", "own_slot + attempts - if(waits, 1, 2) AS last"
        )
        .filter("last >= first")
        .groupBy("first", "last")
        .agg(F.count("*").alias("clicks"))
    )
    hours = F.sequence(period("first", slots_per_hour), period("last", slots_per_hour))
    backlog_deltas = (
        wait_intervals.withColumn("hour", F.explode(hours))
        .withColumn("first", F.greatest("first", F.col("hour") * slots_per_hour))
        .withColumn(
            "after", F.least(F.col("last") + 1, (F.col("hour") + 1) * slots_per_hour)
        )
        .selectExpr("hour", "stack(2, first, clicks, after, -clicks) AS (slot, step)")
        .groupBy("hour", "slot")
        .agg(F.sum("step").alias("step"))
    )
    backlog = F.sum("step").over(Window.partitionBy("hour").orderBy("slot"))
    duration_slots = F.lead("slot").over(
        Window.partitionBy("hour").orderBy("slot")
    ) - F.col("slot")
    return (
        backlog_deltas.withColumns({"backlog": backlog, "slots": duration_slots})
        .groupBy("hour")
        .agg(
            F.sum(F.col("backlog") * F.col("slots")).alias("requeues"),
            F.max("backlog").alias("peak_backlog"),
            (
                F.min_by("slot", F.struct(-F.col("backlog"), "slot"))
                * RETRY_INTERVAL_MS
            ).alias("peak_ms"),
        )
        .select(
            (F.col("hour") * HOUR).alias("hour_ms"),
            "requeues",
            "peak_backlog",
            "peak_ms",
        )
    )


def _build_retry_schedules(
    spark: SparkSession, data_dir: str, ttl_col: Column
) -> DataFrame:
    """Return the retry schedule of each distinct click for every TTL that `ttl_col` produces."""
    first_arrivals = (
        read_usable_impressions(spark, data_dir)
        .groupBy(JOIN_KEY)
        .agg(F.min("arrival_ms").alias("stored_ms"))
    )
    clicks = lookup(
        read_usable_clicks(spark, data_dir),
        first_arrivals,
        "left",
        then=lambda df: df.distinct(),
    )
    policy = RetryEverySlot(ttl_ms=F.col("ttl_ms"))
    closed_slot = get_last_arrival_ms(spark, data_dir, FEEDS) // policy.slot_ms
    return policy.schedule(
        clicks.select("*", ttl_col), policy.slot("stored_ms"), closed_slot
    )


def sweep_attribution_windows(
    spark: SparkSession, data_dir: str, *, windows_ms: Sequence[int] = WINDOWS_MS
) -> DataFrame:
    """Compute the Ad count and spend per app for each candidate attribution window."""
    impressions = requests(
        read_usable_impressions(spark, data_dir), "app_id", "advertiser_cost"
    )
    window_totals = [
        F.struct(
            F.lit(window_ms).cast("bigint").alias("window_ms"),
            F.count_if(F.col("delay_ms") <= window_ms).alias("ads"),
            sum_if(F.col("delay_ms") <= window_ms, billable_cost()).alias("spend"),
        )
        for window_ms in windows_ms
    ]
    return (
        with_click_delay(impressions, read_usable_clicks(spark, data_dir))
        .groupBy("app_id")
        .agg(F.count("*").alias("clicked"), F.array(*window_totals).alias("windows"))
        .select("app_id", "clicked", F.inline("windows"))
        .selectExpr("app_id", "window_ms", "ads", "spend", "ads / clicked AS share")
    )
