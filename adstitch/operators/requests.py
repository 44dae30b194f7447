"""Build requests, the grain of all reports: the latest impression per request id and its click metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, JOIN_KEY
from adstitch.functions.times import SECOND, elapsed_ms
from adstitch.operators.attribution import is_causal
from adstitch.operators.keyed import latest
from adstitch.operators.skew import lookup

# Minimum plausible human reaction time to an ad.
MIN_HUMAN_DELAY_MS = SECOND


def click_delay() -> Column:
    return elapsed_ms("impression_time", "click_time")


def has_placement() -> Column:
    """Check that both `ad_id` and `app_id` are non-empty."""
    return (F.col("ad_id") != "") & (F.col("app_id") != "")


def requests(impressions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with `impression_time` and `columns`, pruning unused columns before the shuffle."""
    output_columns = list(dict.fromkeys([JOIN_KEY, "impression_time", *columns]))
    return latest(
        impressions.select(*dict.fromkeys([*output_columns, *ARRIVAL_ORDER]))
    ).select(*output_columns)


def with_click_labels(requests: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add `clicked` (whether the request has a valid click) and `fastest_click_ms` (the earliest click's delay).

    The delay is negative if a click is timestamped before the impression, and null if there are no clicks.
    """
    click_range = clicks.groupBy(JOIN_KEY).agg(
        F.min("click_time").alias("first"), F.max("click_time").alias("last")
    )
    return requests.join(click_range, JOIN_KEY, "left").select(
        *requests.columns,
        (F.col("last") >= F.col("impression_time")).eqNullSafe(True).alias("clicked"),
        elapsed_ms("impression_time", "first").alias("fastest_click_ms"),
    )


def with_click_delay(requests: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return only clicked requests, each with the `delay_ms` until its first valid click."""

    def compute_min_delay(joined: DataFrame) -> DataFrame:
        valid_clicks = joined.filter(is_causal())
        return valid_clicks.groupBy(*requests.columns).agg(
            F.min(click_delay()).alias("delay_ms")
        )

    return lookup(
        clicks.select(JOIN_KEY, "click_time"), requests, then=compute_min_delay
    )


def request_counts() -> list[Column]:
    """Return aggregate expressions that count all `requests` and `clicked` requests."""
    return [F.count("*").alias("requests"), F.count_if("clicked").alias("clicked")]


def click_rate() -> Column:
    return F.col("clicked") / F.col("requests")
