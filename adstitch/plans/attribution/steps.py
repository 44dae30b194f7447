"""Individual attribution steps, for debugging why a click did not produce an Ad.

The steps join typed clicks to the existing impression table and write no output.
"""

from pyspark.sql import DataFrame, SparkSession

from adstitch.events import AD_COLUMNS, CLICK
from adstitch.operators.attribution import (
    CLICK_TTL_MS,
    build_impression_store,
    is_within_ttl,
    is_causal,
    find_unmatched_clicks,
)
from adstitch.operators.keyed import latest, union_all
from adstitch.operators.requests import click_delay
from adstitch.operators.skew import lookup
from adstitch.plans import inputs
from adstitch.sources.tables import FEEDS


def upsert_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression table as it would be after upserting the typed impressions."""
    sources = [
        inputs.impression_store(spark, data_dir),
        inputs.read_usable_impressions(spark, data_dir),
    ]
    return build_impression_store(union_all(sources))


def _join_clicks_to_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup(
        inputs.read_usable_clicks(spark, data_dir),
        inputs.impression_store(spark, data_dir),
    )


def match_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join clicks to their stored impressions."""
    return _join_clicks_to_impressions(spark, data_dir).select(
        "seq", "arrival_ms", *AD_COLUMNS
    )


def get_causal_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched clicks that do not predate their impression, with their click delay."""
    valid_clicks = _join_clicks_to_impressions(spark, data_dir).filter(is_causal())
    return valid_clicks.select(
        "seq", *CLICK.columns, "impression_time", click_delay().alias("delay_ms")
    )


def project_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Ad each valid click would write to the index, before later clicks overwrite it."""
    return match_clicks(spark, data_dir).filter(is_causal())


def upsert_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Ad index as it would be after upserting the output of `project_ads`."""
    return latest(
        union_all([inputs.ad_index(spark, data_dir), project_ads(spark, data_dir)])
    ).select(*AD_COLUMNS)


def unmatched_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with no stored impression, including duplicates."""
    unmatched = find_unmatched_clicks(
        inputs.read_usable_clicks(spark, data_dir),
        inputs.impression_store(spark, data_dir),
    )
    return unmatched.select("seq", "arrival_ms", *CLICK.columns)


def get_retryable_clicks(
    spark: SparkSession, data_dir: str, *, ttl_ms: int = CLICK_TTL_MS
) -> DataFrame:
    """Return unmatched clicks that are still within their TTL as of the last arrival."""
    return unmatched_clicks(spark, data_dir).filter(
        is_within_ttl(inputs.get_last_arrival_ms(spark, data_dir, FEEDS), ttl_ms)
    )


def get_expired_clicks(
    spark: SparkSession, data_dir: str, *, ttl_ms: int = CLICK_TTL_MS
) -> DataFrame:
    """Return unmatched clicks whose TTL has expired as of the last arrival."""
    return unmatched_clicks(spark, data_dir).filter(
        ~is_within_ttl(inputs.get_last_arrival_ms(spark, data_dir, FEEDS), ttl_ms)
    )
