"""Models that separate ad effects from the effects of the apps that serve the ads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import JOIN_KEY
from adstitch.functions.values import has_valid_cost
from adstitch.operators.effects import EffectsModel, fit_ctr_model, fit_price_model
from adstitch.operators.placements import APP, PlacementTotals
from adstitch.operators.requests import MIN_HUMAN_DELAY_MS, has_placement, requests
from adstitch.plans.inputs import read_labelled_requests, read_usable_impressions
from adstitch.sources.outputs import Output, materialize

TRAIN_BEFORE_MS = 1_741_910_400_000  # 2025-03-14
PASSES = 10
_PREDICTION_PASSES = 3
_MIN_PROBABILITY = 1e-6
_PRICE_RANGE = (1e-300, 1e300)


def fit_ad_app_click_effects(
    spark: SparkSession, data_dir: str, *, passes: int = PASSES
) -> DataFrame:
    """Estimate separate ad and app effects on click-through rate.

    Each effect is a multiplier on the overall click-through rate.
    """
    model = fit_ctr_model(
        read_labelled_requests(spark, data_dir, "ad_id", "app_id").filter(
            has_placement()
        ),
        passes,
    )
    return model.table.filter("entity != 'base'").select(
        "entity", "entity_id", "requests", "clicked", "effect"
    )


def predict_clicks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    train_before_ms: int = TRAIN_BEFORE_MS,
    model: str | None = None,
    max_probability: float = 0.95,
) -> DataFrame:
    """Train on requests that arrived before `train_before_ms` and predict click probability for the rest.

    The fitted model is written to the `model` table. Pass that table's path as `model` to skip training.
    The product of the ad and app effects can exceed 1, so predictions are capped at `max_probability`.
    """
    requests_df = read_labelled_requests(
        spark, data_dir, "ad_id", "app_id", "arrival_ms"
    )
    train_df, test_df = _split_train_test(
        requests_df.select(JOIN_KEY, "ad_id", "app_id", "arrival_ms", "clicked"),
        train_before_ms,
    )
    effects_model = _load_or_fit_model(
        spark, model, output, lambda: fit_ctr_model(train_df, _PREDICTION_PASSES)
    )
    predictions_df = effects_model.predict(
        test_df, "probability", _MIN_PROBABILITY, max_probability
    )
    return predictions_df.select(JOIN_KEY, "clicked", "probability")


def predict_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    train_before_ms: int = TRAIN_BEFORE_MS,
    model: str | None = None,
) -> DataFrame:
    """Predict the expected cost per ad and app, to impute missing costs and detect mispriced impressions.

    The fitted model is written to the `model` table. Pass that table's path as `model` to skip training.
    """
    requests_df = requests(
        read_usable_impressions(spark, data_dir),
        "ad_id",
        "app_id",
        "advertiser_cost",
        "arrival_ms",
    )
    train_df, test_df = _split_train_test(
        requests_df.drop("impression_time"), train_before_ms
    )
    effects_model = _load_or_fit_model(
        spark,
        model,
        output,
        lambda: fit_price_model(train_df.filter(has_valid_cost()), _PREDICTION_PASSES),
    )
    return effects_model.predict(test_df, "expected_cost", *_PRICE_RANGE).select(
        JOIN_KEY, "advertiser_cost", "expected_cost"
    )


def _split_train_test(
    requests_df: DataFrame, cutoff_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the requests and split them by arrival time at `cutoff_ms`. Training rows get null request ids."""
    is_test = F.col("arrival_ms") >= cutoff_ms
    flagged_df = requests_df.withColumns(
        {"is_later": is_test, JOIN_KEY: F.when(is_test, F.col(JOIN_KEY))}
    )
    flagged_df = materialize(flagged_df.drop("arrival_ms"))
    return flagged_df.filter("NOT is_later"), flagged_df.filter("is_later")


def _load_or_fit_model(
    spark: SparkSession,
    model_path: str | None,
    output: str | None,
    fit: Callable[[], EffectsModel],
) -> EffectsModel:
    return EffectsModel(
        spark.read.parquet(model_path)
        if model_path
        else Output(spark, output).write("model", fit().table)
    )


def propagate_app_risk(
    spark: SparkSession, data_dir: str, *, passes: int = PASSES
) -> DataFrame:
    """Propagate fraud risk from apps with implausibly fast clicks to apps that serve the same ads.

    An ad's risk is the mean risk of its apps. An app's risk is the average of its own suspicious request
    rate and the mean risk of its ads. Means over ads and apps are weighted by request count.
    """
    requests_df = read_labelled_requests(spark, data_dir, "ad_id", "app_id").filter(
        has_placement()
    )
    suspect_count = F.count_if(F.col("fastest_click_ms") < MIN_HUMAN_DELAY_MS).alias(
        "suspect"
    )
    placements = PlacementTotals(
        requests_df.groupBy("ad_id", "app_id").agg(
            F.count("*").alias("requests"), suspect_count
        )
    )
    own_risk = F.sum("suspect") / F.sum("requests")

    def weighted_mean(risk: Column) -> Column:
        return F.sum(risk * F.col("requests")) / F.sum("requests")

    apps_df = placements.rows.groupBy(APP).agg(
        F.sum("requests").alias("requests"), own_risk.alias("own_risk")
    )
    initial_risks_df = apps_df.selectExpr(APP, "own_risk AS value")
    _, risks_df = placements.alternate(
        initial_risks_df,
        weighted_mean,
        lambda risk: (own_risk + weighted_mean(risk)) / 2,
        passes,
    )
    return apps_df.join(risks_df.withColumnRenamed("value", "risk"), APP)
