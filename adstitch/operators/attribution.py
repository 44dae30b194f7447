"""Join clicks to their impressions and convert the valid pairs to Ads.

All inputs must be valid events, with a request id and no nulls. A `store` has one impression per
request, while `impressions` may have any number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import AD_COLUMNS, ARRIVAL_ORDER, IMPRESSION, JOIN_KEY
from adstitch.functions.times import MINUTE
from adstitch.operators.keyed import latest
from adstitch.operators.skew import lookup, lookup_once

ATTRIBUTED = "attributed"
INVALID = "invalid"
PENDING = "pending"
EXPIRED = "expired"

# How long a click can wait for its impression, measured from `click_time`.
CLICK_TTL_MS = 5 * MINUTE


def is_causal() -> Column:
    """Return whether a click occurred at or after its impression. There is no maximum delay."""
    return F.col("click_time") >= F.col("impression_time")


def is_within_ttl(now_ms: int, ttl_ms: int) -> Column:
    """Return whether an unmatched click is within its TTL. A click exactly at its deadline is expired."""
    return F.col("click_time") > now_ms - ttl_ms


def outcome(within_ttl: Column) -> Column:
    """Classify a click after the impression lookup, where a null `impression_time` means no match.

    The TTL applies only to unmatched clicks, and invalid clicks are never retried.
    """
    return (
        F.when(is_causal(), ATTRIBUTED)
        .when(F.col("impression_time").isNotNull(), INVALID)
        .when(within_ttl, PENDING)
        .otherwise(EXPIRED)
    )


def rename_impression_envelope(impressions: DataFrame) -> DataFrame:
    """Prefix the impression envelope columns so they do not collide with the click's in a join."""
    return impressions.withColumnsRenamed(
        {name: f"impression_{name}" for name in ARRIVAL_ORDER}
    )


def build_impression_store(impressions: DataFrame) -> DataFrame:
    """Build the impression table, keeping the last write per request regardless of impression time."""
    return latest(impressions).select(*IMPRESSION.columns)


def latest_ads(pairs: DataFrame) -> DataFrame:
    """Return one Ad per request from click-impression pairs, using the last valid click to arrive.

    The click's envelope is kept so this write can be ordered against later ones.
    """
    return latest(pairs.filter(is_causal()).select("seq", "arrival_ms", *AD_COLUMNS))


def attribute(clicks: DataFrame, store: DataFrame) -> DataFrame:
    """Join `clicks` to the impression table and return the attributed Ads."""
    return lookup_once(clicks, store, then=latest_ads).select(*AD_COLUMNS)


def label_clicks(
    clicks: DataFrame,
    store: DataFrame,
    now_ms: int,
    ttl_ms: int = CLICK_TTL_MS,
    hot_keys: list | None = None,
) -> DataFrame:
    """Return deduplicated clicks with their stored impression's columns and their `outcome` as of `now_ms`."""
    joined = lookup(
        clicks,
        rename_impression_envelope(store),
        "left",
        then=lambda pairs: pairs.distinct(),
        hot=hot_keys,
    )
    return joined.withColumn("outcome", outcome(is_within_ttl(now_ms, ttl_ms)))


def find_unmatched_clicks(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return clicks whose request has no impression, including duplicates."""
    return lookup(clicks, impressions.select(JOIN_KEY).distinct(), "left_anti")
