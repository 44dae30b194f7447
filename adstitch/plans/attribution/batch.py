"""Batch attribution over bounded history. Clicks are joined to the final impression of their request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import (
    AD_COLUMNS,
    ARRIVAL_ORDER,
    CLICK,
    IMPRESSION,
    IMPRESSION_VALUE_COLUMNS,
    JOIN_KEY,
    EVENT_TYPES,
)
from adstitch.functions.binary_format import to_hex, encode
from adstitch.functions.times import elapsed_ms
from adstitch.operators.as_of import as_of_join
from adstitch.operators.attribution import (
    CLICK_TTL_MS,
    EXPIRED,
    attribute,
    build_impression_store,
    is_within_ttl,
    is_causal,
    label_clicks,
    latest_ads,
    find_unmatched_clicks,
)
from adstitch.operators.intake import get_rejected_records, get_valid_events
from adstitch.operators.keyed import filter_missing_key_rows, union_all
from adstitch.operators.requests import requests
from adstitch.operators.skew import find_hot_keys, lookup, lookup_once
from adstitch.plans import inputs
from adstitch.session import cached
from adstitch.sources.bucketed import (
    estimate_bucket_count,
    read_bucketed,
    write_bucketed,
)
from adstitch.sources.outputs import Output
from adstitch.sources.tables import FEEDS, TOPICS, get_table_location


def attribute_clicks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Attribute clicks to impressions, producing one Ad per clicked request.

    An Ad joins the request's latest impression with the latest click that does not predate it.
    Writes `ads` and a `quarantine` table of events with no request id.
    """
    store = build_impression_store(inputs.read_usable_impressions(spark, data_dir))
    tables = Output(spark, output).write_all(
        ads=attribute(inputs.read_usable_clicks(spark, data_dir), store),
        quarantine=inputs.read_combined_feeds(
            spark, data_dir, lambda df, _: filter_missing_key_rows(df)
        ).hint("rebalance"),
    )
    return tables["ads"]


def replay_topics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the impression table and the Ad index using only the two binary logs.

    Also writes `invalid_clicks`, `unmatched_clicks` and `quarantine`. Returns the impression
    table with the `click_time` of each request's Ad, or null if the request has no Ad.
    """
    decoded = union_all(
        inputs.read_decoded_topic(spark, data_dir, kind) for kind in EVENT_TYPES
    )
    rejected_payload = F.when(F.col("rejected").isNotNull(), F.col("payload"))
    writer = Output(spark, output)
    with cached(decoded.withColumn("payload", rejected_payload)) as records:
        store = writer.write_all(
            impressions=build_impression_store(get_valid_events(records, IMPRESSION)),
            quarantine=get_rejected_records(records).hint("rebalance"),
        )["impressions"]
        clicks = get_valid_events(records, CLICK)
        with cached(lookup(clicks, store, "left")) as joined:
            ads = writer.write_all(
                ads=latest_ads(joined).select(*AD_COLUMNS),
                invalid_clicks=joined.filter(~is_causal()).hint("rebalance"),
                unmatched_clicks=joined.filter("impression_time IS NULL")
                .select(*clicks.columns)
                .hint("rebalance"),
            )["ads"]
    return store.join(ads.select(*CLICK.columns), JOIN_KEY, "left")


def classify_click_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Classify each click as attributed, invalid, pending or expired, as of the last arrival."""
    store = requests(inputs.read_usable_impressions(spark, data_dir), "seq")
    now_ms = inputs.get_last_arrival_ms(spark, data_dir, FEEDS)
    clicks = label_clicks(
        inputs.read_usable_clicks(spark, data_dir), store, now_ms, ttl_ms
    )
    clicks = clicks.select("seq", *CLICK.columns, "outcome", "impression_seq")
    return Output(spark, output).write("clicks", clicks, ["outcome"])


def invalid_clicks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the clicks that predate their stored impression, for further analysis.

    `fits_other_version` flags clicks that were valid for an impression that was later overwritten.
    """
    versions = inputs.read_usable_impressions(spark, data_dir).groupBy(JOIN_KEY)
    store = versions.agg(
        F.max_by(F.struct(*IMPRESSION_VALUE_COLUMNS), F.struct(*ARRIVAL_ORDER)).alias(
            "stored"
        ),
        F.min("impression_time").alias("earliest_time"),
    ).select(JOIN_KEY, "stored.*", "earliest_time")
    clicks = inputs.read_usable_clicks(spark, data_dir)
    early_clicks = lookup_once(
        clicks, store, then=lambda joined: joined.filter(~is_causal()).distinct()
    ).select(
        "seq",
        *AD_COLUMNS,
        elapsed_ms("click_time", "impression_time").alias("early_ms"),
        (F.col("earliest_time") <= F.col("click_time")).alias("fits_other_version"),
    )
    return Output(spark, output).write("invalid_clicks", early_clicks)


def requeue_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ttl_ms: int = CLICK_TTL_MS,
) -> DataFrame:
    """Requeue logged clicks that have no logged or stored impression, or mark them as expired.

    The `action=retry` partition is a binary log separate from the input; `action=expired` is a side table.
    """
    logged_impressions = get_valid_events(
        inputs.read_decoded_topic(spark, data_dir, IMPRESSION), IMPRESSION
    )
    known_keys = logged_impressions.select(JOIN_KEY).union(
        inputs.impression_store(spark, data_dir).select(JOIN_KEY)
    )
    is_retryable = is_within_ttl(
        inputs.get_last_arrival_ms(spark, data_dir, TOPICS), ttl_ms
    )
    with cached(
        get_valid_events(inputs.read_decoded_topic(spark, data_dir, CLICK), CLICK)
    ) as clicks, cached(known_keys):
        unmatched = find_unmatched_clicks(clicks, known_keys).withColumns(
            {
                "action": F.when(is_retryable, "retry").otherwise(EXPIRED),
                "payload": encode(CLICK, where=is_retryable),
            }
        )
        result = Output(spark, output).write("unmatched_clicks", unmatched, ["action"])
    return result.select(
        "seq", *CLICK.columns, "action", to_hex("payload").alias("payload_hex")
    )


def match_clicks_bucketed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the impression table by request id and join clicks to it, shuffling only the clicks.

    Returns one row per click with a stored impression; timestamps are not compared. Downstream jobs
    can read the written `impressions` table with `sources.bucketed.read_bucketed`.
    """
    table_location = Output(spark, output).folder / "impressions"
    buckets = buckets or estimate_bucket_count(
        spark, get_table_location(spark, data_dir, "impression_store").size()
    )
    write_bucketed(
        inputs.impression_store(spark, data_dir).repartition(buckets, JOIN_KEY),
        table_location,
        buckets,
    )
    clicks = inputs.read_usable_clicks(spark, data_dir)
    # The merge hint prevents Spark from broadcasting the table, however small it is.
    return lookup(
        clicks.hint("merge"), read_bucketed(table_location), hot=find_hot_keys(clicks)
    ).select("seq", *AD_COLUMNS)


def attribute_clicks_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the impression version in effect at click time, using an as-of join.

    If a request id is reused for another ad, earlier clicks are therefore not credited to the new ad.
    """
    detail_cols = ["ad_id", "app_id", "advertiser_cost"]
    versions = inputs.read_usable_impressions(spark, data_dir).select(
        JOIN_KEY, *ARRIVAL_ORDER, *detail_cols, "impression_time"
    )
    clicks = inputs.read_usable_clicks(spark, data_dir)
    return as_of_join(
        clicks, versions, F.col("click_time"), F.col("impression_time")
    ).select(
        "seq",
        *CLICK.columns,
        F.col("match.seq").alias("impression_seq"),
        *[f"match.{name}" for name in detail_cols],
        elapsed_ms("match.impression_time", "click_time").alias("delay_ms"),
    )
