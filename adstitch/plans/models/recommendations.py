"""Ad recommendations for apps.

Scoring every ad for every app would require a cross join. Instead, each cluster of similar apps shares one
ad ranking, and each app reads only as many top ranks as it needs to find enough new ads.
"""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstitch.operators.clustering import assign_clusters
from adstitch.operators.requests import has_placement
from adstitch.operators.skew import lookup
from adstitch.operators.timeline import Timeline
from adstitch.plans.inputs import read_labelled_requests
from adstitch.plans.models.effects import TRAIN_BEFORE_MS
from adstitch.session import SHUFFLE_PARTITIONS_SETTING
from adstitch.sources.outputs import materialize

_RANKS_PER_CHUNK = 1000
# Sentinel cluster id for the global ranking of all ads.
_GLOBAL_CLUSTER_ID = -1


def recommend_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before_ms: int = TRAIN_BEFORE_MS,
    top_n: int = 5,
    num_clusters: int | None = None,
    num_blocks: int = 4,
) -> DataFrame:
    """Recommend to each app the top ads that have clicks in similar apps but none in that app yet.

    Apps are clustered by their clicked ads. An ad is scored by its log-scaled click counts within
    the app's cluster; its global score breaks ties and ranks ads that have no clicks in the cluster.

    `num_clusters` defaults to the square root of the number of apps. Training is split into `num_blocks`
    blocks; use one for every few million app-ad pairs. The result depends on these settings, but not
    on file layout, partitioning or the Spark cluster.
    """
    requests_df = read_labelled_requests(
        spark, data_dir, "ad_id", "app_id", "arrival_ms"
    )
    clicked_df = requests_df.filter(
        F.col("clicked") & has_placement() & (F.col("arrival_ms") < train_before_ms)
    )
    # Use decimals so that sums do not depend on row order.
    click_score = F.log2(1 + F.count("*")).cast("decimal(8, 6)").alias("success")
    interactions_df = materialize(
        clicked_df.groupBy("app_id", "ad_id").agg(click_score)
    )
    apps_df = materialize(_cluster_apps(interactions_df, num_clusters, num_blocks))
    rankings_df = _rank_ads_by_cluster(lookup(interactions_df, apps_df, key="app_id"))

    # At most `known` ads are excluded per app, so its best new ads are in the top `known + top_n` of either ranking.
    max_rank = F.col("known") + top_n
    chunk_start = F.col("first")
    chunks_df = apps_df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK)))
    )
    ranks = F.sequence(
        chunk_start, F.least(chunk_start + _RANKS_PER_CHUNK - 1, max_rank)
    )
    candidates_df = (
        chunks_df.repartition(
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), "app_id", "first"
        )
        .withColumn("taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER_ID))))
        .select("app_id", "taste", F.explode(ranks).alias("rank"))
        .join(rankings_df, ["taste", "rank"])
        .groupBy("app_id", "ad_id")
        .agg(F.max("score").alias("score"))
        .join(interactions_df, ["app_id", "ad_id"], "left_anti")
    )
    rank_in_app = F.row_number().over(
        Window.partitionBy("app_id").orderBy(F.desc("score"), "ad_id")
    )
    return candidates_df.select(
        "app_id", rank_in_app.alias("place"), "ad_id", "score"
    ).filter(F.col("place") <= top_n)


def _cluster_apps(
    interactions_df: DataFrame, num_clusters: int | None, num_blocks: int
) -> DataFrame:
    """Cluster apps by normalized ALS factors. Return each app's cluster (`taste`) and clicked ad count (`known`).

    ALS requires 32-bit ids, so ids are hashed. A rare collision only makes an app's cluster less accurate.
    ALS and clustering both draw random numbers per partition, so their input is partitioned and sorted deterministically.
    """
    apps_df = interactions_df.groupBy("app_id").agg(F.count("*").alias("known"))
    if interactions_df.isEmpty():
        return apps_df.withColumn("taste", F.lit(0))
    ratings_df = interactions_df.select(
        F.hash("app_id").alias("user"),
        F.hash("ad_id").alias("item"),
        F.lit(1.0).alias("rating"),
    )
    ratings_df = ratings_df.repartition(
        num_blocks, "user", "item"
    ).sortWithinPartitions("user", "item")
    als = ALS(
        rank=12, maxIter=4, regParam=0.05, alpha=2.0, implicitPrefs=True, seed=1
    ).setNumBlocks(num_blocks)
    factors_df = als.fit(ratings_df).userFactors.withColumnRenamed(
        "features", "factors"
    )
    factors_df = factors_df.repartition(num_blocks, "id").sortWithinPartitions("id")
    l2_norm = F.sqrt(
        F.aggregate("factors", F.lit(1e-30), lambda acc, factor: acc + factor * factor)
    )
    normalized_factors = F.transform("factors", lambda factor: factor / F.col("length"))
    num_clusters = max(2, num_clusters or math.isqrt(factors_df.count()))
    clusters_df = assign_clusters(
        factors_df.withColumn("length", l2_norm),
        normalized_factors,
        num_clusters,
        "taste",
    )
    return apps_df.join(clusters_df, F.hash("app_id") == F.col("id")).select(
        "app_id", "known", "taste"
    )


def _rank_ads_by_cluster(interactions_df: DataFrame) -> DataFrame:
    """Return the `rank` and `score` of each ad, both per cluster and globally."""
    cluster_totals_df = interactions_df.groupBy("ad_id", "taste").agg(
        F.sum("success").alias("success")
    )
    global_score = F.sum("success").over(Window.partitionBy("ad_id")).cast("double")
    scores_df = materialize(
        cluster_totals_df.withColumn("tie_break", global_score / (global_score + 1))
        .selectExpr(
            "ad_id",
            f"stack(2, taste, success + tie_break, {_GLOBAL_CLUSTER_ID}, tie_break) AS (taste, score)",
        )
        .groupBy("ad_id", "taste")
        .agg(F.max("score").alias("score"), (-F.max("score")).alias("descending"))
    )
    by_score_desc = Timeline(scores_df, "taste", ["descending", "ad_id"])
    return by_score_desc.scan(scores_df, rank=by_score_desc.rank()).select(
        "taste", "rank", "ad_id", "score"
    )
