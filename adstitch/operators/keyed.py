"""Clean events and deduplicate them by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.events import AD_FIELDS, ARRIVAL_ORDER, JOIN_KEY
from adstitch.functions.values import default_if_null


def with_defaults(rows: DataFrame) -> DataFrame:
    """Replace nulls with defaults in the event fields present in `rows`."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {f.name: default_if_null(f) for f in AD_FIELDS if f.name in existing_columns}
    )


def filter_usable_rows(rows: DataFrame) -> DataFrame:
    """Return rows with a non-empty request id and fill in defaults. Whitespace-only ids are valid."""
    return with_defaults(rows.filter(F.col(JOIN_KEY) != ""))


def filter_missing_key_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that `filter_usable_rows` drops (null or empty request id), unchanged."""
    return rows.filter(F.col(JOIN_KEY).isNull() | (F.col(JOIN_KEY) == ""))


def latest(
    rows: DataFrame,
    key: Sequence[str] = (JOIN_KEY,),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the latest row for each key, by default the last write per request.

    Uses an aggregate rather than a window: each task shuffles at most one row per key, so hot
    keys do not cause skew. Select only the columns you need before calling this.
    """
    return _deduplicate_by_key(rows, key, order, F.max)


def earliest(
    rows: DataFrame,
    key: Sequence[str] = (JOIN_KEY,),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the earliest row for each key; see `latest`."""
    return _deduplicate_by_key(rows, key, order, F.min)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_fn
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*key, *order)]
    deduplicated = rows.groupBy(*key).agg(
        agg_fn(F.struct(*order, *value_columns)).alias("row")
    )
    return deduplicated.selectExpr(
        *[name if name in key else f"row.{name}" for name in rows.columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
