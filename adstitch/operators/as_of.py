"""As-of join: match each event to the version of its request that was in effect at a given time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, JOIN_KEY
from adstitch.operators.keyed import union_all
from adstitch.operators.timeline import Timeline


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    event_time: Column,
    version_time: Column,
    *,
    fallback_order: Column | None = None,
    standing: DataFrame | None = None,
    row_count: int | None = None,
    with_final: bool = False,
) -> DataFrame:
    """Add a `match` struct to each event: its request's latest version with `version_time <= event_time`.

    Ties between versions are broken by arrival order, and identical events are deduplicated. Both sides are
    sorted into one timeline, so cost scales with the number of rows rather than event-version pairs.

    An event that precedes all versions gets null or, given a `fallback_order` over the envelope columns,
    the first version in that order. `standing` supplies additional versions with few rows per request, such
    as a stored table, and is excluded from hot key detection. A small `row_count` for the other inputs
    skips detection entirely.

    `with_final` adds a `final` struct with the request's last version by arrival, reusing the same shuffle.
    """
    event_columns = [
        name for name in events.columns if name not in (JOIN_KEY, *ARRIVAL_ORDER)
    ]
    version_aliases = {
        name: f"version_{name}"
        for name in versions.columns
        if name not in (JOIN_KEY, *ARRIVAL_ORDER)
    }

    def to_version_rows(rows: DataFrame) -> DataFrame:
        projected = rows.select(
            JOIN_KEY,
            *ARRIVAL_ORDER,
            *version_aliases,
            version_time.alias("at"),
            F.lit(False).alias("is_event"),
        )
        return projected.withColumnsRenamed(version_aliases)

    event_rows = events.select(
        JOIN_KEY,
        *ARRIVAL_ORDER,
        *event_columns,
        event_time.alias("at"),
        F.lit(True).alias("is_event"),
    )
    rows = union_all([event_rows, to_version_rows(versions)])
    timeline = Timeline(rows, JOIN_KEY, ("at", "is_event", *ARRIVAL_ORDER), row_count)
    if standing is not None:
        rows = union_all([rows, to_version_rows(standing)])

    is_version = ~F.col("is_event")
    match = F.col("in_force")
    version = F.struct(
        *ARRIVAL_ORDER,
        *[F.col(column).alias(name) for name, column in version_aliases.items()],
    )
    measures = {
        "in_force": timeline.last_known(F.when(is_version, version)),
        "is_copy": timeline.is_copy(),
    }
    if fallback_order is not None:
        measures["fallback"] = timeline.least_by(
            version, F.when(is_version, fallback_order)
        )
        match = F.coalesce(match, "fallback")
    arrival_desc = F.when(
        is_version, F.struct(F.isnull("seq"), *map(F.bitwise_not, ARRIVAL_ORDER))
    )
    extra_measures = (
        {"final": timeline.least_by(version, arrival_desc)} if with_final else {}
    )
    scanned = timeline.scan(rows, **measures, **extra_measures).filter(
        "is_event AND NOT is_copy"
    )
    return scanned.select(*events.columns, match.alias("match"), *extra_measures)
