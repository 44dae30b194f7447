"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from adstitch.events import (
    AD_FIELDS,
    CLICK,
    ENVELOPE_SCHEMA,
    IMPRESSION,
    EventType,
    to_ddl,
)
from adstitch.sources.folders import Location

RECORD_SCHEMA = f"{ENVELOPE_SCHEMA}, payload binary"
REQUEST_SCHEMA = f"{ENVELOPE_SCHEMA}, http_method string, url_path string, body string"

SCHEMAS = {
    "ad_impressions": f"{ENVELOPE_SCHEMA}, {to_ddl(IMPRESSION.fields)}",
    "ad_clicks": f"{ENVELOPE_SCHEMA}, {to_ddl(CLICK.fields)}",
    "impression_topic": RECORD_SCHEMA,
    "click_topic": RECORD_SCHEMA,
    "http_requests": REQUEST_SCHEMA,
    "impression_store": to_ddl(IMPRESSION.fields),
    "ad_index": to_ddl(AD_FIELDS),
}
FEEDS: dict[EventType, str] = {IMPRESSION: "ad_impressions", CLICK: "ad_clicks"}
TOPICS: dict[EventType, str] = {IMPRESSION: "impression_topic", CLICK: "click_topic"}

BATCH_BYTES_SETTING = "spark.adstitch.batchBytes"
_BATCH_BYTES_PER_CORE = 512 * 2**20


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_location(spark, data_dir, name).path
    )


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes. Scales with cluster parallelism unless set in the session."""
    default = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a file stream, oldest file first.

    Suitable for jobs that tolerate out-of-order rows; use `Replay` otherwise.
    """
    table = get_table_location(spark, data_dir, name)
    # The file stream source rejects a single file path but accepts a glob that matches it.
    source = (
        get_table_location(spark, data_dir, f"{{{name}}}") if table.is_file() else table
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", get_batch_bytes(spark))
        .parquet(source.path)
    )
