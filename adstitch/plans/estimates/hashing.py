"""Hash-based membership tests, sampling and similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import IMPRESSION, JOIN_KEY, EVENT_TYPES
from adstitch.operators import bloom
from adstitch.operators.keyed import union_all
from adstitch.operators.requests import has_placement
from adstitch.operators.similarity import find_similar_sets
from adstitch.plans import inputs
from adstitch.sources.outputs import Output


def approx_known_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Check clicked request ids against a Bloom filter of known ids, so definite orphans can skip the lookup.

    The filter is written to `known_requests` and can be reused with `operators.bloom.probe_filter`.
    """
    impression_dfs = [
        inputs.read_usable_impressions(spark, data_dir),
        inputs.impression_store(spark, data_dir),
    ]
    bloom_filter = bloom.build_filter(
        union_all(df.select(JOIN_KEY) for df in impression_dfs)
    )
    click_counts = (
        inputs.read_usable_clicks(spark, data_dir)
        .groupBy(JOIN_KEY)
        .agg(F.count("*").alias("clicks"))
    )
    return bloom.probe_filter(
        click_counts, Output(spark, output).write("known_requests", bloom_filter)
    )


def sample_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a deterministic sample of requests from both feeds, and return row counts per sampled request.

    Sampling depends only on a hash of the request id, so an impression and its clicks always stay together.
    """
    normalized_hash = F.xxhash64(JOIN_KEY) / 2.0**64 + 0.5
    is_sampled = (F.col(JOIN_KEY) != "") & (normalized_hash < fraction)
    samples = {
        f"{kind.name}s": inputs.read_raw_feed(spark, data_dir, kind).filter(is_sampled)
        for kind in EVENT_TYPES
    }
    written_tables = Output(spark, output).write_all(**samples)
    sampled_events = union_all(
        sample.select(JOIN_KEY, F.lit(True).alias(name))
        for name, sample in written_tables.items()
    )
    return sampled_events.groupBy(JOIN_KEY).agg(
        *[F.count(name).alias(name) for name in written_tables]
    )


def approx_lookalike_apps(
    spark: SparkSession, data_dir: str, *, min_percent: int = 70, min_ads: int = 5
) -> DataFrame:
    """Find app pairs whose ad sets have a Jaccard similarity of at least `min_percent`, a sign of cloning.

    Reported values are exact. The false negative rate is about 1% for pairs right at the threshold.
    """
    impressions = inputs.read_raw_feed(spark, data_dir, IMPRESSION).filter(
        has_placement()
    )
    pairs = find_similar_sets(
        impressions.selectExpr("app_id AS owner", "ad_id AS member"),
        min_percent,
        min_ads,
    )
    return pairs.toDF("app_a", "app_b", "shared_ads", "similarity")
