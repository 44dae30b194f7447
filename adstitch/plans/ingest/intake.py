"""Jobs that parse and validate incoming events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import AD_COLUMNS, CLICK, IMPRESSION, EVENT_TYPES
from adstitch.functions.binary_format import to_hex
from adstitch.functions.times import elapsed_ms
from adstitch.operators.intake import (
    ACCEPTED,
    FUTURE,
    MALFORMED,
    UNKNOWN_ROUTE,
    parse_requests,
    validate_typed_events,
)
from adstitch.operators.keyed import with_defaults
from adstitch.plans.inputs import read_combined_feeds
from adstitch.sources.folders import resolve_job_folder
from adstitch.sources.outputs import Output
from adstitch.sources.tables import read_table, stream_table
from adstitch.streaming.intake import QUARANTINE, IntakeJob


def receive_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    impression_topic: str = IMPRESSION.name,
    click_topic: str = CLICK.name,
) -> DataFrame:
    """Route, parse and validate a stream of HTTP requests, and publish the accepted events.

    Returns each request's topic and outcome, and the published bytes if it was accepted.
    """
    job = IntakeJob(resolve_job_folder(spark, output), impression_topic, click_topic)
    job.start(stream_table(spark, data_dir, "http_requests")).awaitTermination()
    return job.receipts().select(
        "seq", "topic", "outcome", to_hex("payload").alias("payload_hex")
    )


def parse_events_json(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse JSON request bodies into typed events, with defaults for missing fields.

    Writes one table per event type and quarantines unrouted and malformed requests. No other
    validation is applied, so future timestamps and empty ids are retained.
    """
    parsed_df = parse_requests(read_table(spark, data_dir, "http_requests"))
    parsed_df = parsed_df.withColumn(
        "outcome", F.when(F.col("kind").isNull(), UNKNOWN_ROUTE).otherwise(MALFORMED)
    )
    envelope_cols = ["seq", "arrival_ms", "kind"]
    cols_by_table = {kind.name: [*envelope_cols, *kind.columns] for kind in EVENT_TYPES}
    cols_by_table[QUARANTINE] = [
        *envelope_cols,
        "outcome",
        "http_method",
        "url_path",
        "body",
    ]
    target_table = F.when(F.col("well_formed"), F.col("kind")).otherwise(QUARANTINE)
    written_df = Output(spark, output).split(
        "events", parsed_df, target_table, cols_by_table
    )
    return written_df.filter(F.col("table") != QUARANTINE).select(
        *envelope_cols, *AD_COLUMNS
    )


def validate_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the ingestion validation rules to typed events that bypassed the intake job.

    Writes accepted events to one table per event type and quarantines the rest. Returns the
    outcome of each distinct record, and how far each future-dated event was ahead of its arrival.
    """
    events = read_combined_feeds(
        spark,
        data_dir,
        lambda df, kind: validate_typed_events(with_defaults(df).distinct(), kind),
    )
    target_table = F.when(F.col("outcome") == ACCEPTED, F.col("kind")).otherwise(
        QUARANTINE
    )
    written_df = Output(spark, output).split("events", events, target_table)
    ahead_ms = elapsed_ms("arrival_ms", F.coalesce(IMPRESSION.time, CLICK.time))
    return written_df.select(
        "kind",
        "seq",
        "outcome",
        F.when(F.col("outcome") == FUTURE, ahead_ms).alias("ahead_ms"),
    )
