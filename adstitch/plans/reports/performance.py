"""Traffic, click-through rates and spend by ad, app and time.

The reports count requests. A request is the latest impression for a request id, and counts as clicked if
it has a click at or after the impression time. Duplicate clicks never inflate counts or sums.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstitch.functions.times import utc_day, utc_hour, utc_weekday
from adstitch.functions.values import billable_cost, sum_if
from adstitch.operators.requests import click_rate, has_placement, request_counts
from adstitch.plans.inputs import ad_index, read_labelled_requests
from adstitch.sources.outputs import Output, materialize


def _spend() -> Column:
    return sum_if("clicked", billable_cost()).alias("spend")


def ad_daily_performance(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the advertiser report: requests, clicks, click-through rate, distinct apps and spend per ad and day."""
    report_df = (
        read_labelled_requests(spark, data_dir, "ad_id", "app_id", "advertiser_cost")
        .groupBy("ad_id", utc_day("impression_time").alias("day"))
        .agg(
            *request_counts(),
            F.expr("count(DISTINCT nullif(app_id, '')) AS apps"),
            _spend()
        )
        .select(
            "ad_id",
            "day",
            "requests",
            "clicked",
            click_rate().alias("ctr"),
            "apps",
            "spend",
        )
    )
    return Output(spark, output).write(
        "ad_daily_performance", report_df.hint("rebalance", "day"), ["day"]
    )


def app_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the publisher report: daily and cumulative earnings and rolling 7-day click-through rate per app."""
    cumulative_window = Window.partitionBy("app_id").orderBy(F.unix_date("day"))
    rolling_7d_window = cumulative_window.rangeBetween(-6, 0)
    return (
        read_labelled_requests(spark, data_dir, "app_id", "advertiser_cost")
        .groupBy("app_id", utc_day("impression_time").alias("day"))
        .agg(*request_counts(), _spend())
        .withColumn(
            "ctr_7d",
            F.sum("clicked").over(rolling_7d_window)
            / F.sum("requests").over(rolling_7d_window),
        )
        .withColumn("spend_to_date", F.sum("spend").over(cumulative_window))
    )


def top_ads_per_app(spark: SparkSession, data_dir: str, *, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most clicked ads per app, breaking ties by fewest requests."""
    ad_counts_df = (
        read_labelled_requests(spark, data_dir, "ad_id", "app_id")
        .filter(has_placement())
        .groupBy("app_id", "ad_id")
        .agg(*request_counts())
        .filter("clicked > 0")
    )
    ad_counts_df = materialize(ad_counts_df)
    # Join the totals after ranking so that each task shuffles only its local top N.
    rank_window = Window.partitionBy("app_id").orderBy(
        F.desc("clicked"), "requests", "ad_id"
    )
    top_ads_df = ad_counts_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    app_totals_df = ad_counts_df.groupBy("app_id").agg(F.sum("clicked").alias("total"))
    return top_ads_df.join(app_totals_df, "app_id").selectExpr(
        "app_id",
        "place",
        "ad_id",
        "requests",
        "clicked",
        "clicked / total AS click_share",
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, click-through rate and cost per click by weekday and hour, for ad scheduling."""
    hourly_df = (
        read_labelled_requests(spark, data_dir, "advertiser_cost")
        .filter("impression_time > 0")
        .groupBy(
            utc_weekday("impression_time").alias("weekday"),
            utc_hour("impression_time").alias("hour"),
        )
        .agg(*request_counts(), _spend())
    )
    hourly_df = materialize(hourly_df)
    return hourly_df.withColumns(
        {
            "ctr": click_rate(),
            "traffic_share": F.col("requests")
            / hourly_df.agg(F.sum("requests")).scalar(),
            "cost_per_click": F.try_divide("spend", "clicked"),
        }
    ).drop("spend")


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad retention and click-through rate decay by launch-day cohort and age in days."""
    ad_daily_df = (
        read_labelled_requests(spark, data_dir, "ad_id", "arrival_ms")
        .filter("ad_id != ''")
        .groupBy("ad_id", utc_day("arrival_ms").alias("day"))
        .agg(*request_counts())
        .withColumn("launch_day", F.min("day").over(Window.partitionBy("ad_id")))
    )
    cohorts_df = ad_daily_df.groupBy(
        "launch_day", F.datediff("day", "launch_day").alias("age_days")
    ).agg(
        F.count("*").alias("active_ads"),
        F.sum("requests").alias("requests"),
        F.sum("clicked").alias("clicked"),
    )
    # Every ad in a cohort is active at age 0, so the maximum is the cohort size.
    active_share = F.col("active_ads") / F.max("active_ads").over(
        Window.partitionBy("launch_day")
    )
    return cohorts_df.withColumns(
        {"active_share": active_share, "ctr": click_rate()}
    ).select(
        "launch_day",
        "age_days",
        "active_ads",
        "active_share",
        "requests",
        "clicked",
        "ctr",
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Ad index into dashboard totals for every combination of click day, app and ad.

    A null dimension means "all". `rolled_up` is a bitmask of those dimensions: 4 for day, 2 for app, 1 for ad.
    """
    ads_df = ad_index(spark, data_dir).withColumn("day", utc_day("click_time"))
    cube_df = ads_df.cube("day", "app_id", "ad_id").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("ads"),
        F.sum(billable_cost()).alias("spend"),
    )
    return cube_df.selectExpr(
        "rolled_up",
        "day",
        "app_id",
        "ad_id",
        "ads",
        "spend",
        "spend / ads AS mean_cost",
    )
