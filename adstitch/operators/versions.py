"""Upserts and version history for the impression table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, IMPRESSION_VALUE_COLUMNS, JOIN_KEY
from adstitch.functions.values import changed_fields
from adstitch.operators.keyed import latest
from adstitch.operators.timeline import Timeline


def pack_impression_struct(
    impressions: DataFrame, struct_name: str, *extra_cols: str
) -> DataFrame:
    """Select the request id, `extra_cols`, and the other impression fields as a struct named `struct_name`."""
    return impressions.select(
        JOIN_KEY, *extra_cols, F.struct(*IMPRESSION_VALUE_COLUMNS).alias(struct_name)
    )


def merge(store: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return `store` with `impressions` upserted, including each row's `action` and `changed_fields`."""
    old = F.col("old")
    new = F.col("new")
    changes = F.col("changed_fields")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(changes == "", "unchanged")
        .otherwise("updated")
    )
    field_diff = F.when(old.isNull() | new.isNull(), "").otherwise(
        changed_fields(old, new, IMPRESSION_VALUE_COLUMNS)
    )
    return (
        pack_impression_struct(store, "old")
        .join(pack_impression_struct(latest(impressions), "new"), JOIN_KEY, "full")
        .withColumns({"changed_fields": field_diff, "row": F.coalesce(new, old)})
        .select(JOIN_KEY, "row.*", action.alias("action"), changes)
    )


def history(impressions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per request, collapsing consecutive records with equal fields into one version."""
    records = pack_impression_struct(impressions, "fields", *ARRIVAL_ORDER)
    timeline = Timeline(records, JOIN_KEY, ARRIVAL_ORDER)
    ranked = timeline.scan(
        records,
        number=timeline.rank(),
        fields_before=timeline.previous(F.col("fields")),
        seq_after=timeline.following(F.col("seq")),
    )
    # A version ends where the next one starts; the current version extends through the last record.
    boundaries = ranked.withColumn("starts", F.expr("NOT fields <=> fields_before"))
    boundaries = boundaries.filter("starts OR seq_after IS NULL")
    boundaries = timeline.scan(
        boundaries,
        version=timeline.running_sum(F.col("starts").cast("bigint")),
        edge=timeline.following(F.struct("starts", "number", "arrival_ms")),
    )
    return boundaries.filter("starts").selectExpr(
        JOIN_KEY,
        "fields.*",
        "version",
        "coalesce(edge.number - number + if(edge.starts, 0, 1), 1) AS records",
        "arrival_ms AS valid_from_ms",
        "if(edge.starts, edge.arrival_ms, NULL) AS valid_to_ms",
    )
