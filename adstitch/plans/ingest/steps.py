"""Individual ingestion steps, from HTTP request to typed event, for debugging where an event was dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import CLICK, IMPRESSION, EventType
from adstitch.functions.binary_format import to_hex
from adstitch.operators import intake
from adstitch.operators.documents import rename_to_camel_case
from adstitch.operators.keyed import union_all, with_defaults
from adstitch.plans.inputs import read_combined_feeds, impression_store, read_raw_feed
from adstitch.sources.folders import resolve_job_folder
from adstitch.sources.outputs import Output
from adstitch.sources.tables import RECORD_SCHEMA, TOPICS, read_table, stream_table
from adstitch.streaming.job import build_stream_writer


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose method and path match a known route, with their event type."""
    routed_df = intake.route(read_table(spark, data_dir, "http_requests"))
    return routed_df.filter("kind IS NOT NULL").select(
        "seq", "arrival_ms", "kind", "body"
    )


def parse_impressions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse impressions from well-formed request bodies."""
    return _read_parsed_events(spark, data_dir, IMPRESSION)


def parse_clicks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse clicks from well-formed request bodies."""
    return _read_parsed_events(spark, data_dir, CLICK)


def _read_parsed_events(
    spark: SparkSession, data_dir: str, kind: EventType
) -> DataFrame:
    requests = read_table(spark, data_dir, "http_requests").filter(
        F.col("url_path") == kind.url_path
    )
    return (
        intake.parse_requests(requests)
        .filter("well_formed")
        .select("seq", "arrival_ms", *kind.columns)
    )


def preview_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return each request's outcome without publishing anything."""
    requests = read_table(spark, data_dir, "http_requests")
    return intake.validate_requests(requests).select("seq", "kind", "outcome")


def validate_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed impressions that have a request id and are not dated after their arrival."""
    return _filter_accepted_events(
        read_raw_feed(spark, data_dir, IMPRESSION), IMPRESSION
    )


def validate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed clicks that have a request id and are not dated after their arrival."""
    return _filter_accepted_events(read_raw_feed(spark, data_dir, CLICK), CLICK)


def _filter_accepted_events(events: DataFrame, kind: EventType) -> DataFrame:
    return with_defaults(
        events.filter(intake.verdict(F.col(kind.time)) == intake.ACCEPTED)
    )


def publish_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the typed events that pass ingestion validation as binary records, in one log per topic."""
    records = read_combined_feeds(
        spark,
        data_dir,
        lambda df, kind: intake.encode_records(_filter_accepted_events(df, kind), kind),
    )
    written_df = Output(spark, output).write(
        "logs", records.withColumnRenamed("kind", "topic"), ["topic"]
    )
    return _select_hex_payload(written_df, "topic")


def source_impressions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy the impression topic into a table, from its earliest record. Reruns append only new records."""
    return _copy_topic(spark, data_dir, IMPRESSION, output)


def source_clicks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy the click topic into a table, from its earliest record. Reruns append only new records."""
    return _copy_topic(spark, data_dir, CLICK, output)


def _copy_topic(
    spark: SparkSession, data_dir: str, kind: EventType, output: str | None
) -> DataFrame:
    job_folder = resolve_job_folder(spark, output)
    table_folder = job_folder / "records"
    writer = build_stream_writer(
        stream_table(spark, data_dir, TOPICS[kind]),
        "TopicCopy",
        job_folder / "checkpoint",
        None,
    )
    writer.start(table_folder.path, format="parquet").awaitTermination()
    return _select_hex_payload(
        spark.read.schema(RECORD_SCHEMA).parquet(table_folder.path)
    )


def project_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undecoded payload of every record on both topics as hex."""
    topic_dfs = [
        read_table(spark, data_dir, name).withColumn("topic", F.lit(kind.name))
        for kind, name in TOPICS.items()
    ]
    return _select_hex_payload(union_all(topic_dfs), "topic")


def _select_hex_payload(records: DataFrame, *leading_cols: str) -> DataFrame:
    return records.select(
        *leading_cols, "seq", "arrival_ms", to_hex("payload").alias("payload_hex")
    )


def map_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression table with the camelCase column names used by producers and the search index."""
    return rename_to_camel_case(impression_store(spark, data_dir))
