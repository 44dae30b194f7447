"""Skew-tolerant window functions that avoid sending all rows of a hot key to a single task.

Each hot key is range-partitioned into slices using sampled boundaries, so the slices are of similar
size even when rows are clustered in time. Window functions run within each slice and are then
combined with carry values computed from a summary with one row per slice. Other keys have one
slice each and go through the same single shuffle.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from adstitch.operators.skew import draw, find_frequent_keys
from adstitch.session import SHUFFLE_PARTITIONS_SETTING

_SLICE = "slice"
_CUTS = "slice_cuts"
_POSITION = "slice_position"
_SLICES_PER_PARTITION = 8
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice."""

    within: Column  # Window function evaluated within one slice
    summary: Column  # Per-slice aggregate
    carry: Callable[[Column], Column]  # Window function over a key's slice summaries
    merge: Callable[
        [Column, Column], Column
    ]  # Combines `within` and `carry`; the carry may be null


def _add_carry(within: Column, carry: Column) -> Column:
    return within + F.coalesce(carry, F.lit(0))


def _cuts(sample: list[Row], num_slices: int) -> dict[Any, list[Row]]:
    """Return evenly spaced boundary rows per hot key, targeting about `num_slices` across the sample."""
    stride = max(1, len(sample) // num_slices)
    rows_by_key = {key: [] for key in find_frequent_keys(row[0] for row in sample)}
    for row in sorted(
        sample, key=lambda row: [(value is not None, value) for value in row]
    ):
        rows_by_key.get(row[0], []).append(row)
    return {
        key: rows[stride::stride]
        for key, rows in rows_by_key.items()
        if len(rows) > stride
    }


class Timeline:
    """Defines the sort order and slice boundaries for the rows of each `key`.

    Rows with equal `key` and `order` values must be exact duplicates. `df` is only used for sampling,
    so `scan` also accepts other DataFrames, such as a filtered or extended version of it.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        row_count: int | None = None,
    ):
        self._key, self._order = key, tuple(order)
        positions = df.select(key, *order)
        sample = draw(positions, row_count)
        num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
        boundaries = _cuts(sample, _SLICES_PER_PARTITION * num_partitions)
        self._is_hot = F.col(key).isin(list(boundaries))
        self._search_steps = max(map(len, boundaries.values()), default=0).bit_length()
        self._flooded_with_copies = bool(find_frequent_keys(sample))

        # Comparing only the first sort column is much faster, and is sufficient unless it has many ties.
        if find_frequent_keys(row[:2] for row in sample):
            self._position = F.struct(*order)
            position_type = StructType(positions.schema.fields[1:])
            values = {
                hot_key: [row.asDict() for row in rows]
                for hot_key, rows in boundaries.items()
            }
        else:
            self._position = F.col(order[0])
            position_type = positions.schema[1].dataType
            values = {
                hot_key: [row[1] for row in rows]
                for hot_key, rows in boundaries.items()
            }
        self._cuts = F.from_json(
            F.lit(json.dumps(values)), MapType(StringType(), ArrayType(position_type))
        )

        self._inside = Window.partitionBy(key, _SLICE).orderBy(*order)
        self._so_far = self._inside.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._slices = Window.partitionBy(key).orderBy(_SLICE)
        self._earlier_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries at or before the row for a hot key, otherwise 0.

        The binary search is unrolled into one projection per step, since a loop would not use codegen.
        """
        # A boundary cannot separate identical rows, so deduplicate heavily duplicated input up front.
        df = (df.distinct() if self._flooded_with_copies else df).withColumn(
            _SLICE, F.lit(0)
        )
        if not self._search_steps:
            return df
        key_boundaries = F.when(
            self._is_hot, F.try_element_at(self._cuts, F.col(self._key).cast("string"))
        )
        df = df.withColumns({_CUTS: key_boundaries, _POSITION: self._position})
        for step in [2**power for power in reversed(range(self._search_steps))]:
            reached_boundary = F.col(_POSITION) >= F.get(
                _CUTS, F.col(_SLICE) + (step - 1)
            )
            df = df.withColumn(
                _SLICE, F.col(_SLICE) + F.when(reached_boundary, step).otherwise(0)
            )
        return df.drop(_CUTS, _POSITION)

    def scan(self, df: DataFrame, **measures: WindowMeasure | Column) -> DataFrame:
        """Add one column to `df` for each measure built by the methods below.

        The result also includes the `slice` column, so scanning it again needs no additional shuffle.
        """
        sorted_df = df
        if _SLICE not in df.columns:
            df = self._sliced(df)
            # Shuffle and sort explicitly; the window's own shuffle and sort would include every measure's argument.
            sorted_df = df.repartition(self._key, _SLICE).sortWithinPartitions(
                self._key, _SLICE, *self._order
            )
        split_measures = {
            name: m for name, m in measures.items() if isinstance(m, WindowMeasure)
        }
        windowed_df = sorted_df.withColumns(
            {**measures, **{name: m.within for name, m in split_measures.items()}}
        )
        if not (self._search_steps and split_measures):
            return windowed_df
        carry_cols = {name: f"{name}_carried" for name in split_measures}
        # One row per slice of a hot key, so the row count is roughly bounded by the sample size.
        carry_df = (
            df.filter(self._is_hot)
            .groupBy(_SLICE, self._key)
            .agg(*[m.summary.alias(name) for name, m in split_measures.items()])
            .select(
                self._key,
                _SLICE,
                *[
                    m.carry(F.col(n)).alias(carry_cols[n])
                    for n, m in split_measures.items()
                ],
            )
        )
        return (
            windowed_df.join(F.broadcast(carry_df), [self._key, _SLICE], "left")
            .withColumns(
                {
                    n: m.merge(F.col(n), F.col(carry_cols[n]))
                    for n, m in split_measures.items()
                }
            )
            .drop(*carry_cols.values())
        )

    def is_copy(self) -> Column:
        """Flag duplicates: true for all but the first row with the same key and sort values."""
        position = F.struct(*self._order)
        return F.lag(position).over(self._inside).eqNullSafe(position)

    def rank(self) -> WindowMeasure:
        """Return the row's dense rank within its key, starting at 1. Duplicates share a rank."""
        return WindowMeasure(
            F.dense_rank().over(self._inside).cast("bigint"),
            F.count_distinct(F.struct(*self._order)),
            lambda slice_count: F.sum(slice_count).over(self._earlier_slices),
            _add_carry,
        )

    def running_sum(self, value: Column) -> WindowMeasure:
        return WindowMeasure(
            F.sum(value).over(self._so_far),
            F.sum(value),
            lambda slice_sum: F.sum(slice_sum).over(self._earlier_slices),
            _add_carry,
        )

    def running_max(self, value: Column) -> WindowMeasure:
        return WindowMeasure(
            F.max(value).over(self._so_far),
            F.max(value),
            lambda slice_max: F.max(slice_max).over(self._earlier_slices),
            F.greatest,
        )

    def last_known(self, value: Column) -> WindowMeasure:
        """Return the last non-null value up to and including the current row (forward fill)."""
        return WindowMeasure(
            F.last(value, ignorenulls=True).over(self._so_far),
            F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order))),
            lambda slice_last: F.last(slice_last, ignorenulls=True).over(
                self._earlier_slices
            ),
            F.coalesce,
        )

    def previous(self, value: Column) -> WindowMeasure:
        """Return `value` from the key's previous row (lag). `value` must never be null."""
        return WindowMeasure(
            F.lag(value).over(self._inside),
            F.max_by(value, F.struct(*self._order)),
            lambda slice_last: F.lag(slice_last).over(self._slices),
            F.coalesce,
        )

    def following(self, value: Column) -> WindowMeasure:
        """Return `value` from the key's next row (lead). `value` must never be null."""
        return WindowMeasure(
            F.lead(value).over(self._inside),
            F.min_by(value, F.struct(*self._order)),
            lambda slice_first: F.lead(slice_first).over(self._slices),
            F.coalesce,
        )

    def total(self, value: Column) -> WindowMeasure:
        """Return the sum of `value` over all rows of the key."""
        return WindowMeasure(
            F.sum(value).over(self._inside.rowsBetween(*_UNBOUNDED_FRAME)),
            F.sum(value),
            lambda slice_sum: F.sum(slice_sum).over(
                self._slices.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            lambda within, carry: F.coalesce(carry, within),
        )

    def least_by(self, value: Column, order: Column) -> WindowMeasure:
        """Return `value` from the key's row with the smallest non-null `order`."""
        return WindowMeasure(
            F.min_by(value, order).over(self._inside.rowsBetween(*_UNBOUNDED_FRAME)),
            F.struct(
                F.min_by(value, order).alias("value"), F.min(order).alias("order")
            ),
            lambda slice_min: F.min_by(slice_min, slice_min["order"]).over(
                self._slices.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            lambda within, carry: F.when(carry.isNull(), within).otherwise(
                carry["value"]
            ),
        )
