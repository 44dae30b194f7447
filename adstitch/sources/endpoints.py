"""External sources and sinks, such as Kafka topics, a Cassandra table or a search index.

Each is defined by a Spark data source format and its options. Its connector must be on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.events import AD_COLUMNS, ARRIVAL_ORDER
from adstitch.operators.documents import rename_to_camel_case
from adstitch.sources.tables import RECORD_SCHEMA

_OFFSET_BITS = 48
_MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary, "
    "headers array<struct<key: string, value: binary>>"
)


@dataclass(frozen=True)
class Endpoint:
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    camel_case: bool = (
        False  # whether the sink uses camelCase column names, as in the JSON format
    )
    topic: str | None = (
        None  # the topic to read when the source is files of relayed messages
    )

    @classmethod
    def parse(cls, spec: str) -> "Endpoint":
        """Parse an endpoint from a Parquet directory path or `<format>?<option>=<value>&...`."""
        format_name, has_options, query_string = spec.partition("?")
        return (
            cls(format_name, dict(parse_qsl(query_string)))
            if has_options
            else cls(options={"path": spec})
        )

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        return (
            spark.readStream.format(self.format)
            .schema(schema)
            .options(**self.options)
            .load()
        )

    def stream_records(self, spark: SparkSession) -> DataFrame:
        """Read a topic as a stream of log records, starting from the earliest offset by default."""
        if self.format == "kafka":
            options = {
                "startingOffsets": "earliest",
                **self.options,
                "includeHeaders": "true",
            }
            return from_kafka_messages(
                spark.readStream.format("kafka").options(**options).load()
            )
        if self.topic:
            return from_kafka_messages(
                self.stream(spark, _MESSAGE_SCHEMA).filter(F.col("topic") == self.topic)
            )
        return self.stream(spark, RECORD_SCHEMA)

    def upsert(self, df: DataFrame) -> None:
        """Append the event columns of `df` to a sink that upserts by request id (last write wins)."""
        df = df.select(*[name for name in AD_COLUMNS if name in df.columns])
        df = rename_to_camel_case(df) if self.camel_case else df
        df.write.format(self.format).options(**self.options).mode("append").save()


def to_kafka_messages(records_df: DataFrame) -> DataFrame:
    """Convert log records with a `topic` to Kafka messages. Tasks send in any order, so headers store arrival order."""
    header_values = {
        name: F.col(name).cast("string").cast("binary") for name in ARRIVAL_ORDER
    }
    headers = [
        F.struct(F.lit(name).alias("key"), value.alias("value"))
        for name, value in header_values.items()
    ]
    return records_df.select(
        "topic", F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to log records.

    Without the headers from `to_kafka_messages`, ordering falls back to timestamp, partition and offset.
    """

    def get_header(name: str) -> Column:
        last_header = F.try_element_at(
            F.filter("headers", lambda header: header["key"] == name), F.lit(-1)
        )
        return last_header["value"].cast("string").try_cast("bigint")

    fallback_seq = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return messages_df.select(
        F.coalesce(get_header("seq"), fallback_seq).alias("seq"),
        F.coalesce(get_header("arrival_ms"), F.unix_millis("timestamp")).alias(
            "arrival_ms"
        ),
        F.col("value").alias("payload"),
    )
