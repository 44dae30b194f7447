"""Live spend per ad, kept consistent with the Ad index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.events import JOIN_KEY
from adstitch.functions.values import billable_cost
from adstitch.operators.keyed import union_all
from adstitch.sources.state import StateTable
from adstitch.streaming.attribution import AttributionJob, ClickedRequests

_DIGITS_PER_MAGNITUDE = 6
_MIN_MAGNITUDE = -300


def _to_scaled_amounts(deltas: DataFrame) -> DataFrame:
    """Express `cost * ads` as `amount * 10^magnitude`, scaled so the decimal preserves the cost's precision."""
    magnitude_bucket = F.floor(F.log10(F.abs("cost")) / _DIGITS_PER_MAGNITUDE) - 1
    magnitude = F.greatest(
        magnitude_bucket * _DIGITS_PER_MAGNITUDE, F.lit(_MIN_MAGNITUDE)
    ).cast("int")
    amount = (F.col("cost") * F.col("ads") / F.pow(10, "magnitude")).cast(
        "decimal(38,12)"
    )
    return deltas.withColumn("magnitude", magnitude).withColumn("amount", amount)


def _merge_spend_totals(totals: DataFrame) -> DataFrame:
    merged = totals.groupBy("ad_id", "magnitude").agg(
        F.sum("ads").alias("ads"), F.sum("amount").alias("amount")
    )
    return merged.filter("ads != 0 OR amount != 0")


class SpendJob(AttributionJob):
    """An attribution job that also maintains `spend` per ad, in the same commit as the Ad index.

    Retracting a cost from a sum of doubles leaves a rounding error, which can dominate the total after
    an extreme outlier. Costs are therefore summed as decimals, with one subtotal per magnitude bucket.
    """

    details = ("ad_id", "advertiser_cost", "impression_time")
    _spend = StateTable(
        "spend",
        "ad_id string, magnitude int, ads bigint, amount decimal(38,12)",
        _merge_spend_totals,
    )

    def on_attributed(
        self, attributed: DataFrame, clicked: ClickedRequests
    ) -> dict[StateTable, DataFrame]:
        return super().on_attributed(attributed, clicked) | {
            self._spend: self.changes(attributed, clicked)
        }

    def changes(self, attributed: DataFrame, clicked: ClickedRequests) -> DataFrame:
        """Compute the spend additions and retractions for these clicks. The index is read in place, unmerged."""
        ad_versions = union_all(
            [
                attributed.select(*self._ads.columns, F.lit(False).alias("indexed")),
                clicked.narrow(
                    self.state.unmerged(self._ads), self._ads.buckets
                ).withColumn("indexed", F.lit(True)),
            ]
        )
        ad = F.struct("arrival_ms", "seq", "ad_id", billable_cost().alias("cost"))
        deltas = (
            ad_versions.groupBy(JOIN_KEY)
            .agg(
                F.max(F.when(F.col("indexed"), ad)).alias("old"), F.max(ad).alias("new")
            )
            .filter("NOT old <=> new")
            .selectExpr(
                "stack(2, new.ad_id, new.cost, 1L, old.ad_id, old.cost, -1L) AS (ad_id, cost, ads)"
            )
            .filter("ad_id IS NOT NULL")
        )
        return _to_scaled_amounts(deltas).select(*self._spend.columns)

    def spend(self) -> DataFrame:
        """Return the Ad record count and total cost for each `ad_id` with at least one record."""
        unscaled_amount = F.col("amount").cast("double") * F.pow(10, "magnitude")
        provisional_ads = self._provisional_ads()
        deltas = self.changes(provisional_ads, ClickedRequests.measure(provisional_ads))
        totals = _merge_spend_totals(
            self.state.unmerged(self._spend).union(deltas)
        ).groupBy("ad_id")
        return totals.agg(
            F.sum("ads").alias("ads"), F.sum(unscaled_amount).alias("spend")
        )
