"""Long-running intake and attribution services, configured from a TOML file.

Each section of the file holds the fields of one of the classes below; see `services.example.toml`.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adstitch.events import CLICK, IMPRESSION, EventType
from adstitch.functions.times import HOUR, SECOND
from adstitch.operators.attribution import CLICK_TTL_MS
from adstitch.operators.retries import RETRY_INTERVAL_MS
from adstitch.plans.inputs import ad_index, impression_store
from adstitch.sources.endpoints import Endpoint
from adstitch.sources.folders import Location
from adstitch.sources.tables import REQUEST_SCHEMA
from adstitch.streaming.events import from_topics
from adstitch.streaming.intake import IntakeJob
from adstitch.streaming.wall_clock import WallClockJob


@dataclass(frozen=True)
class IntakeService:
    folder: str
    requests: Endpoint
    broker: Endpoint | None = None  # receives a copy of every published record
    impression_topic: str = IMPRESSION.name
    click_topic: str = CLICK.name
    interval_ms: int = RETRY_INTERVAL_MS

    def job(self, spark: SparkSession) -> IntakeJob:
        return IntakeJob(
            Location(spark, self.folder), self.impression_topic, self.click_topic
        )

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        job = self.job(spark)
        queries = [
            job.start(self.requests.stream(spark, REQUEST_SCHEMA), self.interval_ms)
        ]
        if self.broker:
            queries.append(job.start_relay(self.broker, self.interval_ms))
        return queries


@dataclass(frozen=True)
class AttributionService:
    folder: str
    impressions: Endpoint | None = (
        None  # both source topics default to the intake service's logs
    )
    clicks: Endpoint | None = None
    impression_sink: Endpoint | None = (
        None  # each sink receives a copy of every upsert to its table
    )
    ad_sink: Endpoint | None = None
    seed_dir: str | None = (
        None  # data directory with the initial impression table and Ad index
    )
    interval_ms: int = RETRY_INTERVAL_MS
    ttl_ms: int = CLICK_TTL_MS
    publish_ms: int = (
        HOUR  # how often `<folder>/impressions` and `<folder>/ads` are rewritten
    )

    def job(self, spark: SparkSession) -> WallClockJob:
        sinks = {"impressions": self.impression_sink, "ads": self.ad_sink}
        mirrors = {table: sink.upsert for table, sink in sinks.items() if sink}
        return WallClockJob(Location(spark, self.folder), self.ttl_ms, mirrors=mirrors)

    def start(
        self, spark: SparkSession, intake: IntakeService | None = None
    ) -> list[StreamingQuery]:
        def read_topic(event_type: EventType, source: Endpoint | None) -> DataFrame:
            return (
                source.stream_records(spark)
                if source
                else intake.job(spark).topic(event_type)
            )

        job = self.job(spark)
        if self.seed_dir:
            job.seed(
                impression_store(spark, self.seed_dir), ad_index(spark, self.seed_dir)
            )
        events_df = from_topics(
            {
                IMPRESSION: read_topic(IMPRESSION, self.impressions),
                CLICK: read_topic(CLICK, self.clicks),
            }
        )
        return [job.start(events_df, self.interval_ms)]


@dataclass(frozen=True)
class Services:
    intake: IntakeService | None = None
    attribution: AttributionService | None = None

    def __post_init__(self):
        if not self.intake and not self.attribution:
            raise ValueError(
                "the settings need an [intake] or an [attribution] section"
            )
        if not self.intake and not (
            self.attribution.impressions and self.attribution.clicks
        ):
            raise ValueError(
                "without an intake, attribution needs sources for impressions and clicks"
            )

    @classmethod
    def from_toml(cls, text: str) -> "Services":
        def build_service(service_type: type, settings: Mapping):
            return service_type(
                **{
                    k: Endpoint(**v) if isinstance(v, Mapping) else v
                    for k, v in settings.items()
                }
            )

        sections = tomllib.loads(text)
        service_types = {"intake": IntakeService, "attribution": AttributionService}
        if unknown := sorted(sections.keys() - service_types.keys()):
            raise ValueError(f"unknown sections in the settings: {', '.join(unknown)}")
        return cls(
            **{
                name: build_service(service_types[name], settings)
                for name, settings in sections.items()
            }
        )

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        queries = self.intake.start(spark) if self.intake else []
        return queries + (
            self.attribution.start(spark, self.intake) if self.attribution else []
        )

    def run(self, spark: SparkSession) -> None:
        """Run until any query terminates, then stop the rest so that a failure shuts down the process."""
        queries = self.start(spark)
        try:
            if self.attribution:
                while not spark.streams.awaitAnyTermination(
                    self.attribution.publish_ms / SECOND
                ):
                    self.attribution.job(spark).publish()
            else:
                spark.streams.awaitAnyTermination()
        finally:
            for query in queries:
                query.stop()
