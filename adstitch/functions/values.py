"""Column helpers for default values, cost validation and field comparisons."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstitch.events import Field


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def default_if_null(field: Field) -> Column:
    """Replace null with the field's default ('' or 0). Unlike `fillna`, this preserves NaN."""
    return F.expr(f"coalesce({field.name}, {field.default!r})")


def null_if_default(field: Field) -> Column:
    """Replace the field's default ('' or 0) with null, since both wire formats omit defaults."""
    return F.expr(f"nullif({field.name}, {field.default!r})")


def is_finite(number: Column | str) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def billable_cost() -> Column:
    """Return the cost to aggregate. Non-finite costs become 0 and negative costs are preserved."""
    return F.when(is_finite("advertiser_cost"), F.col("advertiser_cost")).otherwise(0.0)


def has_valid_cost() -> Column:
    """Check whether the cost is finite and positive."""
    return is_finite("advertiser_cost") & (F.col("advertiser_cost") > 0)


def sum_if(condition: Column | str, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if none match."""
    return F.sum(F.when(as_column(condition), as_column(value)).otherwise(0))


def concat_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated names whose condition is true, in input order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions]
    )


def changed_fields(old: Column, new: Column, field_names: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs. NaNs compare equal."""
    return concat_matching_names(
        (name, ~old[name].eqNullSafe(new[name])) for name in field_names
    )
