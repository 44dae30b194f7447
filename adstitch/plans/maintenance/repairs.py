"""Jobs that recover clicks missed by the streaming job and reconcile tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import (
    AD_COLUMNS,
    ARRIVAL_ORDER,
    IMPRESSION_VALUE_COLUMNS,
    JOIN_KEY,
)
from adstitch.functions.values import changed_fields
from adstitch.operators.attribution import (
    ATTRIBUTED,
    CLICK_TTL_MS,
    rename_impression_envelope,
    is_causal,
)
from adstitch.operators.keyed import earliest
from adstitch.operators.retries import Backlog, RetryEverySlot
from adstitch.operators.skew import lookup_once
from adstitch.operators.versions import pack_impression_struct
from adstitch.plans import inputs
from adstitch.sources.outputs import Output
from adstitch.sources.tables import FEEDS


def recover_expired_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Find valid clicks that expired in the streaming job because their first impression arrived too late."""
    retry_policy = RetryEverySlot(ttl_ms=ttl_ms)
    first_impressions = rename_impression_envelope(
        earliest(inputs.read_usable_impressions(spark, data_dir))
    )
    is_recoverable = is_causal() & (
        retry_policy.slot("impression_arrival_ms") > retry_policy.last_slot()
    )
    clicks = inputs.read_usable_clicks(spark, data_dir)
    recovered_clicks = lookup_once(
        clicks,
        first_impressions,
        then=lambda joined_df: joined_df.filter(is_recoverable).distinct(),
    )
    expired_at_ms = (retry_policy.last_slot() + 1) * retry_policy.slot_ms
    missed_by_ms = (F.col("impression_arrival_ms") - expired_at_ms).alias(
        "missed_by_ms"
    )
    return Output(spark, output).write(
        "corrections", recovered_clicks.select("seq", *AD_COLUMNS, missed_by_ms)
    )


def reconcile_live_and_batch(
    spark: SparkSession, data_dir: str, *, ttl_ms: int = CLICK_TTL_MS
) -> DataFrame:
    """List the requests for which streaming attribution and a batch rerun produce different Ads.

    Streaming joins a click to the impression stored at that moment and expires it if the impression
    is too late, while batch sees only each request's final impression. Both results come from one
    timeline per request, so the events are shuffled only once.
    """
    clicks = inputs.read_usable_clicks(spark, data_dir)
    impressions = inputs.read_usable_impressions(spark, data_dir).select(
        JOIN_KEY, *ARRIVAL_ORDER, "impression_time"
    )
    backlog = Backlog(
        clicks,
        impressions,
        inputs.get_last_arrival_ms(spark, data_dir, FEEDS),
        with_final=True,
    )

    def get_latest_valid_pair(is_valid: Column, impression_seq_col: str) -> Column:
        pair = F.struct(
            "arrival_ms",
            F.col("seq").alias("click_seq"),
            F.col(impression_seq_col).alias("impression_seq"),
        )
        return F.max(F.when(is_valid, pair))

    live_pair = get_latest_valid_pair(
        F.col("outcome") == ATTRIBUTED, "impression_seq"
    ).alias("live")
    batch_pair = get_latest_valid_pair(
        F.col("click_time") >= F.col("final.impression_time"), "final.seq"
    ).alias("batch")
    ads = (
        RetryEverySlot(ttl_ms=ttl_ms)
        .settle(backlog)
        .groupBy(JOIN_KEY)
        .agg(live_pair, batch_pair)
    )
    mismatch_type = (
        F.when(F.isnull("batch"), "live_only")
        .when(F.isnull("live"), "batch_only")
        .otherwise("other_pair")
    )
    seq_cols = [
        F.col(f"{side}.{kind}_seq").alias(f"{side}_{kind}_seq")
        for side in ("live", "batch")
        for kind in ("impression", "click")
    ]
    return ads.filter("NOT live <=> batch").select(
        JOIN_KEY, mismatch_type.alias("difference"), *seq_cols
    )


def reconcile_index_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Ads whose impression is missing from the impression table or no longer matches it."""
    index_df = pack_impression_struct(
        inputs.ad_index(spark, data_dir), "indexed", "click_time"
    )
    store_df = pack_impression_struct(
        inputs.impression_store(spark, data_dir), "stored"
    )
    changes = changed_fields(
        F.col("indexed"), F.col("stored"), IMPRESSION_VALUE_COLUMNS
    )
    mismatch_type = (
        F.when(F.isnull("stored"), "no_impression")
        .when(
            F.col("click_time") < F.col("stored.impression_time"),
            "click_before_impression",
        )
        .when(changes != "", "stale")
    )
    return (
        index_df.join(store_df, JOIN_KEY, "left")
        .select(
            JOIN_KEY,
            mismatch_type.alias("problem"),
            F.when(F.isnotnull("stored"), changes).alias("changed_fields"),
        )
        .filter("problem IS NOT NULL")
    )
