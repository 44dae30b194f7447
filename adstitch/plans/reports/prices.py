"""Price distribution reports. Prices are not validated at intake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.functions.values import has_valid_cost, sum_if
from adstitch.operators.requests import requests
from adstitch.operators.skew import lookup
from adstitch.operators.timeline import Timeline
from adstitch.plans.inputs import read_usable_impressions
from adstitch.sources.outputs import materialize

PERCENTILES = (50, 90, 99)


def app_cost_percentiles(
    spark: SparkSession, data_dir: str, *, outlier_factor: float = 20.0
) -> DataFrame:
    """Compute exact price percentiles per app, with counts of invalid costs and outliers far above the median.

    Percentiles are derived from cumulative counts over each app's distinct prices, so no single task
    has to hold all the costs of a large app.
    """
    price = F.when(has_valid_cost(), F.col("advertiser_cost")).alias("price")
    requests_df = requests(
        read_usable_impressions(spark, data_dir), "app_id", "advertiser_cost"
    )
    price_counts_df = materialize(
        requests_df.groupBy("app_id", price).agg(
            F.count_if(has_valid_cost()).alias("priced"),
            F.count_if(~has_valid_cost()).alias("unpriced"),
        )
    )

    by_price = Timeline(price_counts_df, "app_id", ["price"])
    priced_count = F.col("priced")
    cumulative_df = by_price.scan(
        price_counts_df,
        so_far=by_price.running_sum(priced_count),
        total=by_price.total(priced_count),
    )
    percentile_cols = [f"p{q}" for q in PERCENTILES]
    percentiles_df = cumulative_df.groupBy("app_id").agg(
        *[
            F.expr(f"min(if(100 * so_far >= {q} * total, price, NULL)) AS p{q}")
            for q in PERCENTILES
        ]
    )

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy("app_id").agg(
            F.sum("priced").alias("priced"),
            F.sum("unpriced").alias("unpriced"),
            *[F.min(name).alias(name) for name in percentile_cols],
            sum_if(F.col("price") > outlier_factor * F.col("p50"), priced_count).alias(
                "outliers"
            ),
        )

    return lookup(price_counts_df, percentiles_df, key="app_id", then=summarize)
