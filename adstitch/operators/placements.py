"""Compute per-ad and per-app values by alternating updates over placement totals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.operators.skew import fits_broadcast, find_hot_keys, lookup
from adstitch.sources.outputs import materialize

AD, APP = "ad_id", "app_id"
# Safety margin for error in the approximate distinct count of ids.
_ESTIMATE_MARGIN = 1.2


class PlacementTotals:
    """Materialized totals for iterative algorithms, with one row per (`ad_id`, `app_id`).

    Events are read once, and every iteration runs on this much smaller table. Ad and app values
    are broadcast if their estimated size is small enough; otherwise a shuffle join is used.
    """

    def __init__(self, totals: DataFrame):
        self.rows = materialize(totals)
        id_stats = self.rows.agg(
            *[
                F.struct(F.approx_count_distinct(id_col), F.max(F.octet_length(id_col)))
                for id_col in (AD, APP)
            ]
        ).first()
        self._hot_ids = {
            id_col: find_hot_keys(self.rows, id_col)
            for id_col, (id_count, max_id_bytes) in zip((AD, APP), id_stats)
            if not fits_broadcast(
                self.rows,
                int(id_count * _ESTIMATE_MARGIN),
                id_count * (max_id_bytes or 0),
            )
        }

    def alternate(
        self,
        initial_values: DataFrame,
        ad_agg: Callable[[Column], Column],
        app_agg: Callable[[Column], Column],
        iterations: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `value` of each ad and each app after iterating from the per-app `initial_values`.

        Each iteration updates the ads and then the apps. `ad_agg` aggregates an ad's rows given
        each row's app value; `app_agg` does the reverse.
        """
        ad_values, app_values = None, initial_values
        for _ in range(iterations):
            ad_values = self._gather(app_values, APP, AD, ad_agg)
            app_values = materialize(self._gather(ad_values, AD, APP, app_agg))
        return ad_values, app_values

    def _gather(
        self,
        values: DataFrame,
        join_key: str,
        group_key: str,
        agg_fn: Callable[[Column], Column],
    ) -> DataFrame:
        if join_key in self._hot_ids:
            joined = lookup(
                self.rows, values, key=join_key, hot=self._hot_ids[join_key]
            )
        else:
            joined = self.rows.join(F.broadcast(values), join_key)
        return joined.groupBy(group_key).agg(agg_fn(F.col("value")).alias("value"))
