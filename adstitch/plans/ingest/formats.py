"""Jobs that convert whole tables between typed columns, binary records and JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import AD_COLUMNS, CLICK, IMPRESSION, EVENT_TYPES, EventType
from adstitch.functions.binary_format import to_hex
from adstitch.functions.json_format import build_event_body, event_member_names
from adstitch.operators.documents import from_json_documents, to_json_documents
from adstitch.operators.intake import UNDECODABLE, encode_records
from adstitch.operators.keyed import union_all
from adstitch.plans.inputs import ad_index, read_combined_feeds, read_decoded_topic
from adstitch.sources.outputs import Output
from adstitch.streaming.intake import QUARANTINE

_ENVELOPE_COLUMNS = ("seq", "arrival_ms")


def decode_events_proto(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode both binary logs into typed columns, flagging corrupt records instead of failing.

    Writes one table per event type, and a quarantine table with the raw bytes of undecodable records.
    """
    decoded_df = _decode_logs(spark, data_dir, output, *EVENT_TYPES)
    return decoded_df.select(
        F.col("kind").alias("topic"), "seq", "decodable", *AD_COLUMNS
    )


def decode_impressions_proto(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode only the impression log, as in `decode_events_proto`, with rejection reasons in `rejected`."""
    return _decode_logs(spark, data_dir, output, IMPRESSION).select(
        *_ENVELOPE_COLUMNS, *IMPRESSION.columns, "rejected"
    )


def decode_clicks_proto(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode only the click log, as in `decode_events_proto`, with rejection reasons in `rejected`."""
    return _decode_logs(spark, data_dir, output, CLICK).select(
        *_ENVELOPE_COLUMNS, *CLICK.columns, "rejected"
    )


def _decode_logs(
    spark: SparkSession, data_dir: str, output: str | None, *kinds: EventType
) -> DataFrame:
    records = union_all(read_decoded_topic(spark, data_dir, kind) for kind in kinds)
    records = records.withColumn(
        "decodable", ~F.col("rejected").eqNullSafe(UNDECODABLE)
    )
    common_cols = ["kind", *_ENVELOPE_COLUMNS, "decodable", "rejected"]
    cols_by_table = {kind.name: [*common_cols, *kind.columns] for kind in kinds} | {
        QUARANTINE: [*common_cols, "payload"]
    }
    target_table = F.when(F.col("decodable"), F.col("kind")).otherwise(QUARANTINE)
    return Output(spark, output).split("events", records, target_table, cols_by_table)


def encode_events_proto(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Republish typed event history, unvalidated, as binary records in one log per topic."""
    records = read_combined_feeds(spark, data_dir, encode_records).withColumnRenamed(
        "kind", "topic"
    )
    return (
        Output(spark, output)
        .write("logs", records, ["topic"])
        .withColumns(
            {
                "payload_hex": to_hex("payload"),
                "payload_bytes": F.octet_length("payload"),
            }
        )
        .select("topic", "seq", "arrival_ms", "payload_hex", "payload_bytes")
    )


def export_events_json(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export typed event history as URL paths and JSON bodies that can be replayed through ingestion."""

    def to_http_requests(events: DataFrame, kind: EventType) -> DataFrame:
        return events.select(
            F.lit(kind.url_path).alias("url_path"),
            "seq",
            event_member_names(kind).alias("member_names"),
            build_event_body(kind).alias("body"),
        )

    return Output(spark, output).write(
        "requests", read_combined_feeds(spark, data_dir, to_http_requests).drop("kind")
    )


def export_ad_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the Ad index as camelCase JSON lines, and read them back to show the round trip is lossless."""
    documents = Output(spark, output).write(
        "documents", to_json_documents(ad_index(spark, data_dir)), format="text"
    )
    return from_json_documents(documents)
