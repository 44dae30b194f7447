"""Fit multiplicative models of the form `base * ad effect * app effect` and store them as tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.operators.keyed import union_all
from adstitch.operators.placements import AD, APP, PlacementTotals
from adstitch.operators.requests import request_counts
from adstitch.operators.skew import find_hot_keys, lookup

# Smoothing prior, added to both the observed and the expected clicks of every ad and app.
PRIOR_CLICKS = 5
_MEDIAN_ACCURACY = 200
_ENTITIES = {"ad": AD, "app": APP}


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. `table` has one `effect` per `entity` ('ad', 'app' or a single 'base') and `entity_id`."""

    table: DataFrame

    def predict(
        self, df: DataFrame, output_col: str, min_value: float, max_value: float
    ) -> DataFrame:
        """Add the prediction as `output_col`, clamped to the given range. Unseen ads and apps have effect 1.

        A model fitted on empty input predicts the geometric mean of the bounds.
        """
        base = self.table.filter("entity = 'base'").agg(F.max("effect")).scalar()
        prediction = F.coalesce(base, F.lit((min_value * max_value) ** 0.5))
        joined = df
        for entity, id_col in _ENTITIES.items():
            effects = self.table.filter(F.col("entity") == entity)
            effects = effects.selectExpr(
                f"entity_id AS {id_col}", f"effect AS {entity}_effect"
            )
            joined = lookup(
                joined, effects, "left", key=id_col, hot=find_hot_keys(df, id_col)
            )
            prediction *= F.coalesce(f"{entity}_effect", F.lit(1.0))
        return joined.select(
            *df.columns,
            F.least(F.greatest(prediction, F.lit(min_value)), F.lit(max_value)).alias(
                output_col
            ),
        )


def fit_ctr_model(requests: DataFrame, iterations: int) -> EffectsModel:
    """Fit click-through rates by alternately setting ad and app effects to observed / expected clicks."""
    placements = PlacementTotals(requests.groupBy(AD, APP).agg(*request_counts()))
    base = F.lit(
        placements.rows.agg(F.sum("clicked") / F.sum("requests")).first()[0]
    ).cast("double")

    def estimate_effect(other_effect: Column) -> Column:
        return (F.sum("clicked") + PRIOR_CLICKS) / (
            base * F.sum(F.col("requests") * other_effect) + PRIOR_CLICKS
        )

    return _fit_effects_model(
        placements, base, estimate_effect, iterations, totals=["requests", "clicked"]
    )


def fit_price_model(priced_df: DataFrame, iterations: int) -> EffectsModel:
    """Fit prices by median polish on log prices, which is robust to outliers."""
    placements = PlacementTotals(
        priced_df.groupBy(AD, APP).agg(
            F.avg(F.log("advertiser_cost")).alias("log_price")
        )
    )

    def approx_median(value: Column) -> Column:
        return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)

    log_base = F.lit(
        placements.rows.agg(approx_median(F.col("log_price"))).first()[0]
    ).cast("double")

    def estimate_effect(other_effect: Column) -> Column:
        return F.exp(approx_median(F.col("log_price") - log_base - F.log(other_effect)))

    return _fit_effects_model(placements, F.exp(log_base), estimate_effect, iterations)


def _fit_effects_model(
    placements: PlacementTotals,
    base: Column,
    effect_fn: Callable[[Column], Column],
    iterations: int,
    totals: Sequence[str] = (),
) -> EffectsModel:
    initial_app_effects = (
        placements.rows.select(APP).distinct().withColumn("value", F.lit(1.0))
    )
    fitted = placements.alternate(initial_app_effects, effect_fn, effect_fn, iterations)
    parts = [
        placements.rows.sparkSession.range(1).select(
            F.lit("base").alias("entity"), base.alias("effect")
        )
    ]
    for (entity, id_col), effects in zip(_ENTITIES.items(), fitted):
        if totals:
            effects = effects.join(
                placements.rows.groupBy(id_col).agg(
                    *[F.sum(n).alias(n) for n in totals]
                ),
                id_col,
            )
        parts.append(
            effects.selectExpr(
                f"'{entity}' AS entity",
                f"{id_col} AS entity_id",
                "value AS effect",
                *totals,
            )
        )
    return EffectsModel(union_all(parts))
