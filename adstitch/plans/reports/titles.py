"""Reports on ad and app titles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, IMPRESSION, JOIN_KEY
from adstitch.functions.text import normalize_title, terms
from adstitch.operators.components import connected_components
from adstitch.operators.keyed import with_defaults
from adstitch.operators.requests import click_rate, request_counts
from adstitch.operators.skew import lookup
from adstitch.plans.inputs import ad_index, read_labelled_requests, read_raw_feed
from adstitch.sources.outputs import Output, materialize

SAVED_SEARCHES = ("winter boots", "free trial", "smart camera sale")
# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75


def build_title_catalog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build lookup tables with the latest title of each ad and app, since the feeds provide no such tables."""
    impressions_df = with_defaults(read_raw_feed(spark, data_dir, IMPRESSION))
    entity_keys = ["entity", "entity_id"]
    activity_df = (
        impressions_df.select(*ARRIVAL_ORDER, "ad_id", "app_id")
        .distinct()
        .selectExpr(
            "arrival_ms", "stack(2, 'ad', ad_id, 'app', app_id) AS (entity, entity_id)"
        )
        .groupBy(*entity_keys)
        .agg(
            F.count("*").alias("impressions"),
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
        )
    )
    # Duplicates do not affect titles, so skip deduplication and aggregate map-side to keep the shuffle small.
    titles_df = (
        impressions_df.selectExpr(
            *ARRIVAL_ORDER,
            "stack(2, 'ad', ad_id, ad_title, 'app', app_id, app_title) AS (entity, entity_id, title)"
        )
        .filter("title != ''")
        .groupBy("entity_id", "entity", "title")
        .agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("last_seen"))
        .groupBy(*entity_keys)
        .agg(
            F.max_by("title", "last_seen").alias("title"), F.count("*").alias("titles")
        )
    )
    catalog_df = (
        titles_df.join(activity_df, entity_keys, "right")
        .filter("entity_id != ''")
        .fillna({"title": "", "titles": 0})
    )
    return Output(spark, output).write("titles", catalog_df, ["entity"])


def title_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ad title terms associated with higher or lower click-through rates.

    `lift` is the ratio of a term's rate to the overall rate. Each title is tokenized once per ad.
    """
    requests_df = read_labelled_requests(spark, data_dir, "ad_id", "ad_title")
    title_counts_df = materialize(
        requests_df.groupBy("ad_id", "ad_title").agg(*request_counts())
    )
    overall_ctr = title_counts_df.agg(F.sum("clicked") / F.sum("requests")).scalar()
    return (
        title_counts_df.withColumn(
            "term", F.explode(F.array_distinct(terms("ad_title")))
        )
        .groupBy("term")
        .agg(
            F.count_distinct("ad_id").alias("ads"),
            F.sum("requests").alias("requests"),
            F.sum("clicked").alias("clicked"),
        )
        .withColumns(
            {"ctr": click_rate(), "lift": F.try_divide(click_rate(), overall_ctr)}
        )
    )


def search_ads(
    spark: SparkSession, data_dir: str, *, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Run saved keyword searches over the titles in the Ad index, scored by BM25."""
    search_terms_df = spark.range(1).select(
        F.explode(F.array_distinct(F.lit(list(searches)))).alias("search")
    )
    search_terms_df = search_terms_df.withColumn(
        "term", F.explode(F.array_distinct(terms("search")))
    )
    documents_df = ad_index(spark, data_dir).select(
        JOIN_KEY, F.explode(F.array(terms("ad_title"))).alias("terms")
    )
    documents_df = documents_df.withColumn("length", F.size("terms")).filter(
        "length > 0"
    )
    num_docs, avg_doc_length = documents_df.agg(F.count("*"), F.avg("length")).first()

    matches_df = documents_df.withColumn(
        "term", F.explode(F.array_intersect("terms", terms(F.lit(" ".join(searches)))))
    )
    matches_df = matches_df.selectExpr(
        JOIN_KEY,
        "term",
        "length",
        "length - size(array_remove(terms, term)) AS repeats",
    )
    idf = F.log(1 + (num_docs - F.col("count") + 0.5) / (F.col("count") + 0.5))
    # One row per search and term, so this is small enough to broadcast.
    weights_df = (
        matches_df.groupBy("term")
        .count()
        .join(search_terms_df, "term")
        .select("search", "term", idf.alias("weight"))
    )
    length_norm = _K1 * (1 - _B + _B * F.col("length") / F.lit(avg_doc_length))
    score = (
        F.col("weight")
        * (_K1 + 1)
        * F.col("repeats")
        / (F.col("repeats") + length_norm)
    )
    return (
        matches_df.join(F.broadcast(weights_df), "term")
        .groupBy("search", JOIN_KEY)
        .agg(
            F.count("*").cast("int").alias("matched_terms"), F.sum(score).alias("score")
        )
    )


def group_ad_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed or re-uploaded versions of a creative using connected components over shared titles.

    Each ad is linked only to the minimum ad id for each of its titles, so a common title adds one edge
    per ad rather than one per pair. `family_id` is the minimum ad id in the component.
    """
    ad_titles_df = (
        read_raw_feed(spark, data_dir, IMPRESSION)
        .filter("ad_id != ''")
        .select("ad_id", "ad_title")
        .distinct()
    )
    ad_titles_df = materialize(
        ad_titles_df.select(
            F.col("ad_id").alias("node"), normalize_title("ad_title").alias("title")
        )
    )
    valid_titles_df = ad_titles_df.filter("title IS NOT NULL")
    edges_df = lookup(
        valid_titles_df,
        valid_titles_df.groupBy("title").agg(F.min("node").alias("parent")),
        key="title",
    )
    components_df = connected_components(
        edges_df.filter("parent < node").select("node", "parent")
    )
    families_df = (
        ad_titles_df.select("node").distinct().join(components_df, "node", "left")
    )
    families_df = materialize(
        families_df.selectExpr("node AS ad_id", "coalesce(parent, node) AS family_id")
    )
    family_sizes_df = families_df.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return lookup(families_df, family_sizes_df, key="family_id").select(
        "ad_id", "family_id", "family_size"
    )
