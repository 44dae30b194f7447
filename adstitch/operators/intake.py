"""Parse raw requests and binary records into validated events, and encode events as records.

Both event types share one schema: `kind`, the envelope and the eight Ad fields. Fields that do not
apply to a type are null. All transformations are shuffle-free and support streaming DataFrames.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.events import (
    AD_FIELDS,
    HTTP_METHOD,
    JOIN_KEY,
    EVENT_TYPES,
    Field,
    EventType,
)
from adstitch.functions import binary_format, json_format

ACCEPTED = "accepted"
UNKNOWN_ROUTE = "unknown_route"
MALFORMED = "malformed"
FUTURE = "future"
EMPTY_KEY = "empty_key"
UNDECODABLE = "undecodable"
REQUEST_OUTCOMES = (ACCEPTED, UNKNOWN_ROUTE, MALFORMED, FUTURE, EMPTY_KEY)


def value_by_kind(value_fn: Callable[[EventType], Column]) -> Column:
    """Select the result of `value_fn` for the event type in each row's `kind` column."""
    return F.coalesce(
        *[F.when(F.col("kind") == kind.name, value_fn(kind)) for kind in EVENT_TYPES]
    )


def route(requests: DataFrame) -> DataFrame:
    """Add the event `kind` based on the HTTP method and URL path, or null if no route matches."""
    route_cases = [
        F.when(F.col("url_path") == kind.url_path, kind.name) for kind in EVENT_TYPES
    ]
    return requests.withColumn(
        "kind", F.when(F.col("http_method") == HTTP_METHOD, F.coalesce(*route_cases))
    )


def with_json_members(requests: DataFrame) -> DataFrame:
    """Add the JSON `members` of each request body; see `json_format.members`."""
    # The generator blocks predicate pushdown, which would duplicate the parsing in each filter.
    parsed = requests.withColumn(
        "members", F.explode(F.array(json_format.parse_wrapped_body(F.col("body"))))
    )
    return parsed.withColumn(
        "members", F.explode(F.array(json_format.members(F.col("members"))))
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add `kind`, `well_formed` and the event fields. The fields are only meaningful if `well_formed` is true.

    Missing or null members use their defaults. An invalid value marks the request as malformed
    instead, since a bad timestamp defaulted to 0 would pass validation.
    """
    members = F.col("members")
    token_cols = {field: f"{field.name}_token" for field in AD_FIELDS}

    def is_valid_field(field: Field) -> Column:
        return F.col(token_cols[field]).isNull() | F.col(field.name).isNotNull()

    def fill_default(field: Field) -> Column:
        kinds_with_field = [kind.name for kind in EVENT_TYPES if field in kind.fields]
        return F.when(
            F.col("kind").isin(kinds_with_field),
            F.coalesce(field.name, F.lit(field.default)),
        )

    all_fields_known = members.isNotNull() & value_by_kind(
        lambda kind: json_format.has_only_fields(members, kind.fields)
    )
    return (
        with_json_members(route(requests))
        .withColumns(
            {
                token_cols[f]: json_format.get_last_value(
                    members, json_format.name_token(f.json_name)
                )
                for f in token_cols
            }
        )
        .withColumns(
            {f.name: json_format.token_text(F.col(token_cols[f])) for f in AD_FIELDS}
        )
        .withColumns(
            {f.name: json_format.parse_field_value(F.col(f.name), f) for f in AD_FIELDS}
        )
        .withColumn(
            "well_formed",
            reduce(and_, map(is_valid_field, AD_FIELDS), all_fields_known).eqNullSafe(
                True
            ),
        )
        .withColumns({f.name: fill_default(f) for f in AD_FIELDS})
        .drop("members", *token_cols.values())
    )


def verdict(event_time: Column) -> Column:
    """Return an event's validation outcome. Event time may equal arrival time, and cost is not checked."""
    return (
        F.when(F.coalesce(event_time, F.lit(0)) > F.col("arrival_ms"), FUTURE)
        .when(F.coalesce(JOIN_KEY, F.lit("")) == "", EMPTY_KEY)
        .otherwise(ACCEPTED)
    )


def validate_typed_events(events: DataFrame, kind: EventType) -> DataFrame:
    """Add `kind` and the validation `outcome` to typed events."""
    return events.withColumns(
        {"kind": F.lit(kind.name), "outcome": verdict(F.col(kind.time))}
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and set `outcome` to the first failed validation rule, or `accepted`."""
    outcome = (
        F.when(F.col("kind").isNull(), UNKNOWN_ROUTE)
        .when(~F.col("well_formed"), MALFORMED)
        .otherwise(verdict(F.coalesce(*[kind.time for kind in EVENT_TYPES])))
    )
    return parse_requests(requests).withColumn("outcome", outcome).drop("well_formed")


def with_payloads(validated: DataFrame) -> DataFrame:
    """Add the binary `payload` of each accepted event."""
    is_accepted = F.col("outcome") == ACCEPTED
    payload = binary_format.encode_by_event_type(
        {kind: is_accepted & (F.col("kind") == kind.name) for kind in EVENT_TYPES}
    )
    return validated.withColumn("payload", payload)


def encode_records(events: DataFrame, kind: EventType) -> DataFrame:
    """Encode typed events as log records with the envelope columns and a binary `payload`."""
    return events.select(
        "seq", "arrival_ms", binary_format.encode(kind).alias("payload")
    )


def decode_records(records: DataFrame, kind: EventType) -> DataFrame:
    """Add `kind`, the decoded event fields and `rejected` (the rejection reason, or null if valid)."""
    event = F.col("event")
    rejection_reason = F.when(event.isNull(), UNDECODABLE).when(
        event[JOIN_KEY] == "", EMPTY_KEY
    )
    return records.withColumn("event", binary_format.decode("payload", kind)).select(
        F.lit(kind.name).alias("kind"),
        *records.columns,
        "event.*",
        rejection_reason.alias("rejected"),
    )


def get_valid_events(decoded: DataFrame, kind: EventType) -> DataFrame:
    """Return the valid events of the given type from decoded records."""
    is_valid = F.col("rejected").isNull() & (F.col("kind") == kind.name)
    return decoded.filter(is_valid).select("seq", "arrival_ms", *kind.columns)


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the records to quarantine, including their raw payloads."""
    return decoded.filter("rejected IS NOT NULL").select(
        "kind", "seq", "arrival_ms", "rejected", "payload"
    )
