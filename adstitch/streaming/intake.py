"""Ingest a stream of HTTP requests into one binary log per topic, quarantining rejected requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adstitch.events import CLICK, IMPRESSION, EventType
from adstitch.operators.intake import (
    ACCEPTED,
    value_by_kind,
    validate_requests,
    with_payloads,
)
from adstitch.sources.endpoints import Endpoint, to_kafka_messages
from adstitch.sources.folders import Location
from adstitch.sources.tables import REQUEST_SCHEMA
from adstitch.streaming.job import build_stream_writer

QUARANTINE = "quarantine"

_LOG_SCHEMA = (
    f"{REQUEST_SCHEMA}, topic string, outcome string, payload binary, log string"
)
_REQUEST_COLUMNS = ("http_method", "url_path", "body")


class IntakeJob:
    """Route, parse and validate requests, and publish the accepted events.

    The topics and the quarantine are `logs/log=<name>` partitions of a single file sink, so each
    body is parsed once and each batch is committed to all logs atomically and exactly once. Read
    them through this class or from the `logs` root, where Spark tracks the committed files.
    """

    def __init__(
        self,
        folder: Location,
        impression_topic: str = IMPRESSION.name,
        click_topic: str = CLICK.name,
    ):
        if len({impression_topic, click_topic, QUARANTINE}) < 3:
            raise ValueError(
                f"topic names must differ from each other and from {QUARANTINE!r}"
            )
        self._folder = folder
        self._logs = folder / "logs"
        self._topics = {IMPRESSION: impression_topic, CLICK: click_topic}

    def start(
        self, requests: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        is_accepted = F.col("outcome") == ACCEPTED
        topic = value_by_kind(lambda kind: F.lit(self._topics[kind]))
        records = with_payloads(validate_requests(requests)).select(
            "seq",
            "arrival_ms",
            *[
                F.when(~is_accepted, F.col(name)).alias(name)
                for name in _REQUEST_COLUMNS
            ],
            topic.alias("topic"),
            "outcome",
            "payload",
            F.when(is_accepted, topic).otherwise(QUARANTINE).alias("log"),
        )
        writer = build_stream_writer(
            records, type(self).__name__, self._folder / "checkpoint", interval_ms
        )
        return writer.format("parquet").partitionBy("log").start(self._logs.path)

    def start_relay(
        self, broker: Endpoint, interval_ms: int | None = None
    ) -> StreamingQuery:
        """Forward published records to a broker as unkeyed messages, with ordering metadata in the headers."""
        messages = to_kafka_messages(
            self._log_stream().filter(F.col("log") != QUARANTINE)
        )
        writer = build_stream_writer(
            messages, "IntakeRelay", self._folder / "relay_checkpoint", interval_ms
        )
        return writer.format(broker.format).options(**broker.options).start()

    def receipts(self) -> DataFrame:
        """Return one row per committed request, so no event appears as accepted before it is published."""
        return self._folder.spark.read.schema(_LOG_SCHEMA).parquet(self._logs.path)

    def topic(self, kind: EventType) -> DataFrame:
        """Stream the published records of one event type, starting from the earliest."""
        return (
            self._log_stream()
            .filter(F.col("log") == self._topics[kind])
            .select("seq", "arrival_ms", "payload")
        )

    def published(self, kind: EventType) -> DataFrame:
        """Return the receipts for records published to this event type's topic."""
        return self.receipts().filter(F.col("log") == self._topics[kind])

    def rejections(self) -> DataFrame:
        """Return the receipts for quarantined requests."""
        return self.receipts().filter(F.col("log") == QUARANTINE)

    def _log_stream(self) -> DataFrame:
        return self._folder.spark.readStream.schema(_LOG_SCHEMA).parquet(
            self._logs.path
        )
