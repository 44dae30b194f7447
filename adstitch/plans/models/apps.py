"""App segmentation and next-day traffic forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.functions.times import DAY, HOUR, SECOND, WEEK, elapsed_ms, period
from adstitch.functions.values import sum_if
from adstitch.operators.clustering import assign_clusters
from adstitch.plans.inputs import count_hourly_impressions, read_labelled_requests
from adstitch.sources.outputs import materialize

FORECAST_FROM_MS = 1_742_083_200_000  # 2025-03-16
LATE_ARRIVAL_MS = 3 * SECOND


def segment_apps(
    spark: SparkSession, data_dir: str, *, segments: int = 4, min_requests: int = 20
) -> DataFrame:
    """Cluster apps by click-through rate, early click rate and late impression rate.

    Uses k-means, with each feature scaled to unit variance.
    """
    feature_conditions = {
        "ctr": F.col("clicked"),
        "early_share": F.col("fastest_click_ms") < 0,
        "late_share": elapsed_ms("impression_time", "arrival_ms") > LATE_ARRIVAL_MS,
    }
    feature_aggs = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in feature_conditions.items()
    ]
    app_features = (
        read_labelled_requests(spark, data_dir, "app_id", "arrival_ms")
        .filter("app_id != ''")
        .groupBy("app_id")
        .agg(F.count("*").alias("requests"), *feature_aggs)
    )
    app_features = materialize(
        app_features.filter(F.col("requests") >= min_requests).drop("requests")
    )
    stddevs = app_features.agg(
        *[F.stddev_pop(name) for name in feature_conditions]
    ).first()
    scaled_features = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(feature_conditions, stddevs)
    ]
    return assign_clusters(
        app_features, F.array(*scaled_features), segments, "segment", tries=3
    )


def forecast_app_traffic(
    spark: SparkSession, data_dir: str, *, from_ms: int = FORECAST_FROM_MS
) -> DataFrame:
    """Forecast each app's hourly impressions for the 24 hours starting at `from_ms`, alongside the actuals.

    Per-app hourly counts are too noisy to extrapolate, so total traffic is forecast by hour of day and
    weekday, then allocated to apps by their historical share.
    """
    traffic = materialize(
        count_hourly_impressions(spark, data_dir).filter(
            F.col("hour_ms") < from_ms + DAY
        )
    )
    history = traffic.filter(F.col("hour_ms") < from_ms)
    actuals = traffic.filter(F.col("hour_ms") >= from_ms)
    forecasts = (
        history.groupBy("app_id")
        .agg(F.sum("impressions").alias("past"))
        .select(
            "app_id",
            "past",
            F.posexplode(F.lit(_forecast_hourly_fractions(history, from_ms))).alias(
                "hour", "part"
            ),
        )
        .selectExpr(
            "app_id",
            f"{from_ms}L + hour * {HOUR} AS hour_ms",
            "past * part AS forecast",
        )
    )
    return forecasts.join(actuals, ["app_id", "hour_ms"], "left").selectExpr(
        "app_id", "hour_ms", "coalesce(impressions, 0) AS actual", "forecast"
    )


def _forecast_hourly_fractions(history: DataFrame, from_ms: int) -> list[float]:
    """Forecast traffic for each of the next 24 hours, as a fraction of all traffic in `history`.

    The daily total is the mean of the overall daily average and the average for the same weekday.
    """
    offset_ms = F.col("hour_ms") - from_ms
    hourly_sums = [
        sum_if(F.pmod(offset_ms, F.lit(DAY)) == start_ms, "impressions")
        for start_ms in range(0, DAY, HOUR)
    ]
    daily_traffic = history.groupBy(period(offset_ms, DAY).alias("day")).agg(
        F.sum("impressions").alias("total"), F.array(*hourly_sums).alias("hours")
    )
    same_weekday_avg = F.avg(
        F.when(F.pmod("day", F.lit(WEEK // DAY)) == 0, F.col("total"))
    )
    next_day_fraction = (
        (F.avg("total") + F.coalesce(same_weekday_avg, F.avg("total")))
        / 2
        / F.sum("total")
    )
    hourly_fractions = daily_traffic.agg(
        *[
            next_day_fraction * F.sum(F.col("hours")[hour]) / F.sum("total")
            for hour in range(len(hourly_sums))
        ]
    )
    return [fraction or 0.0 for fraction in hourly_fractions.first()]
