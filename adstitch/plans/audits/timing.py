"""Audits of event arrival timing: ordering, latency, request rates and outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstitch.events import (
    ARRIVAL_ORDER,
    CLICK,
    IMPRESSION,
    JOIN_KEY,
    EVENT_TYPES,
    EventType,
)
from adstitch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    period,
    period_start,
    utc_day,
)
from adstitch.operators.attribution import CLICK_TTL_MS
from adstitch.operators.keyed import filter_usable_rows
from adstitch.operators.timeline import Timeline
from adstitch.plans.inputs import (
    read_combined_feeds,
    count_hourly_impressions,
    read_raw_feed,
)

# Expected delay range between a request's first and second events in healthy traffic.
USUAL_DELAY_MS = (SECOND, 5 * SECOND)


def _classify_request_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's `pairing` from the earliest arrival of each event type."""
    first_arrivals = [
        F.min(F.when(F.col("kind") == kind.name, F.col("arrival_ms"))).alias(kind.name)
        for kind in EVENT_TYPES
    ]
    impression_ms = F.col(IMPRESSION.name)
    click_ms = F.col(CLICK.name)
    pairing = (
        F.when(click_ms.isNull(), "impression_only")
        .when(impression_ms.isNull(), "click_only")
        .when(click_ms < impression_ms, "click_first")
        .otherwise("in_order")
    )
    requests = (
        read_combined_feeds(spark, data_dir, lambda df, _: filter_usable_rows(df))
        .groupBy(JOIN_KEY)
        .agg(*first_arrivals)
    )
    return requests.select(
        pairing.alias("pairing"),
        F.least(impression_ms, click_ms).alias("first_ms"),
        F.abs(impression_ms - click_ms).alias("delay_ms"),
    )


def audit_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that arrive in order, click first, or with one of their two events missing."""
    counts = (
        _classify_request_pairings(spark, data_dir)
        .groupBy("pairing")
        .agg(F.count("*").alias("requests"))
    )
    return counts.withColumn(
        "share", F.col("requests") / counts.agg(F.sum("requests")).scalar()
    )


def audit_completion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay between a request's first and second events."""
    complete_requests = _classify_request_pairings(spark, data_dir).filter(
        "delay_ms IS NOT NULL"
    )
    return complete_requests.groupBy("pairing").agg(
        F.count("*").alias("requests"),
        F.min("delay_ms").alias("min_ms"),
        F.avg("delay_ms").alias("mean_ms"),
        F.max("delay_ms").alias("max_ms"),
        F.count_if(F.col("delay_ms").between(*USUAL_DELAY_MS)).alias("usual_requests"),
    )


def audit_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure new requests per second in one-minute windows. A request's first event may be its click."""
    by_minute = _classify_request_pairings(spark, data_dir).groupBy(
        period_start("first_ms", MINUTE).alias("minute_ms")
    )
    return by_minute.agg(
        F.count("*").alias("requests"),
        (F.count("*") / (MINUTE // SECOND)).alias("per_second"),
    )


def audit_event_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per feed and day, how far events lag their feed's running maximum event time.

    This is the delay that a watermark must allow. Missing and future timestamps are excluded.
    """

    def select_valid_event_times(events: DataFrame, kind: EventType) -> DataFrame:
        event_time = F.col(kind.time)
        return events.filter(
            (event_time > 0) & (event_time <= F.col("arrival_ms"))
        ).select(*ARRIVAL_ORDER, event_time.alias("time_ms"))

    events = read_combined_feeds(spark, data_dir, select_valid_event_times)
    timeline = Timeline(events, "kind", ARRIVAL_ORDER)
    events = timeline.scan(
        events,
        newest_ms=timeline.running_max(F.col("time_ms")),
        is_copy=timeline.is_copy(),
    )
    lag_ms = F.col("newest_ms") - F.col("time_ms")
    return (
        events.filter("NOT is_copy")
        .groupBy("kind", utc_day("arrival_ms").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag_ms > 0).alias("behind"),
            F.count_if(lag_ms > 3 * SECOND).alias("behind_3s"),
            F.count_if(lag_ms > 5 * MINUTE).alias("behind_5m"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )


def audit_feed_outages(
    spark: SparkSession, data_dir: str, *, silence_ms: int = CLICK_TTL_MS
) -> DataFrame:
    """Find gaps longer than `silence_ms` in either feed, and count the other feed's records during each.

    Such a gap cannot fit inside a period of length `silence_ms`, so each period is reduced to its first and
    last arrival and only the periods are sorted. Their number scales with the time range, not with traffic.
    """
    events = read_combined_feeds(
        spark, data_dir, lambda df, _: df.select(*ARRIVAL_ORDER)
    )
    events = events.withColumn("period", period("arrival_ms", silence_ms))
    outages = (
        events.groupBy("kind", "period")
        .agg(F.min("arrival_ms").alias("end_ms"), F.max("arrival_ms").alias("last_ms"))
        .withColumn(
            "start_ms",
            F.lag("last_ms").over(Window.partitionBy("kind").orderBy("period")),
        )
        .selectExpr("kind", "start_ms", "end_ms", "end_ms - start_ms AS silent_ms")
        .filter(F.col("silent_ms") > silence_ms)
    )
    outage_periods = F.explode(
        F.sequence(period("start_ms", silence_ms), period("end_ms", silence_ms))
    )
    # A feed has no arrivals during its own outage, so any matching event comes from the other feed.
    events_during_outages = (
        events.drop("kind")
        .join(outages.withColumn("period", outage_periods), "period")
        .filter("start_ms < arrival_ms AND arrival_ms < end_ms")
    )
    return (
        events_during_outages.unionByName(outages, allowMissingColumns=True)
        .groupBy(*outages.columns)
        .agg(F.count_distinct("seq").alias("other_records"))
    )


def audit_traffic_anomalies(
    spark: SparkSession, data_dir: str, *, factor: int = 4, min_impressions: int = 10
) -> DataFrame:
    """Flag the hours in which an app's impression count is far above or below its baseline.

    The baseline is the median of the same hour over the previous seven days, so the first week is skipped.
    """
    arrival_hour = period_start("arrival_ms", HOUR)
    first_ms, last_ms = (
        read_raw_feed(spark, data_dir, IMPRESSION)
        .agg(F.min(arrival_hour) + WEEK, F.max(arrival_hour))
        .first()
    )
    # Explode each count to its own hour and those using it as a baseline. Hours with no rows cannot be flagged.
    days_back = range(WEEK // DAY + 1)
    current_count, *prior_counts = [
        F.expr(f"sum(if(days_back = {days}, impressions, 0))") for days in days_back
    ]
    hourly_counts = (
        count_hourly_impressions(spark, data_dir)
        .withColumn("days_back", F.explode(F.lit(list(days_back))))
        .withColumn("hour_ms", F.col("hour_ms") + F.col("days_back") * DAY)
        .filter(F.col("hour_ms").between(first_ms, last_ms))
        .groupBy("app_id", "hour_ms")
        .agg(
            current_count.alias("impressions"),
            F.sort_array(F.array(*prior_counts))[len(prior_counts) // 2].alias("usual"),
        )
    )

    def exceeds_by_factor(high_col: str, low_col: str) -> Column:
        return (F.col(high_col) >= min_impressions) & (
            F.col(high_col) > factor * F.col(low_col)
        )

    direction = F.when(exceeds_by_factor("impressions", "usual"), "surge").when(
        exceeds_by_factor("usual", "impressions"), "drop"
    )
    return hourly_counts.withColumn("direction", direction).filter(
        "direction IS NOT NULL"
    )
