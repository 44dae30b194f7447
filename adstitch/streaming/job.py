"""Base classes and helpers for streaming jobs: triggers, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adstitch.session import configured
from adstitch.sources.folders import Location
from adstitch.sources.state import JobState

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_SETTING = "spark.sql.adaptive.enabled"
_POLL_SECONDS = 0.1


def build_stream_writer(
    df: DataFrame, name: str, checkpoint: Location, interval_ms: int | None
) -> DataStreamWriter:
    """Build a writer for a named query that triggers every `interval_ms`, or with `availableNow` if it is None."""
    writer = df.writeStream.queryName(f"{name} {checkpoint.path}").option(
        "checkpointLocation", checkpoint.path
    )
    if interval_ms is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval_ms} milliseconds")


def stop_when_idle(query: StreamingQuery) -> None:
    """Stop a query after a batch with no input other than clock ticks. Query failures are propagated."""

    def is_idle(progress) -> bool:
        data_sources = [
            source
            for source in progress.sources
            if not source.description.startswith("RateStream")
        ]
        return all(source.startOffset == source.endOffset for source in data_sources)

    try:
        while not query.awaitTermination(_POLL_SECONDS):
            # Skip the first batch: it may just replay an idle batch that the previous run left uncommitted.
            if (recent_progress := query.recentProgress[1:]) and is_idle(
                recent_progress[-1]
            ):
                break
    finally:
        query.stop()


class StreamingJob(ABC):
    """A streaming query that updates the tables in `folder`. A new job on the same folder resumes it."""

    output_mode = "append"

    def __init__(
        self,
        folder: Location,
        mirrors: Mapping[str, Callable[[DataFrame], None]] | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self.state = JobState(folder, mirrors)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows, ending with a single commit under `batch_id`."""

    def settings(self) -> dict[str, str]:
        """Return query-scoped SQL settings, tuned for caches that last one batch and are then written to files."""
        return {
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        }

    def start(
        self, stream_df: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        writer = build_stream_writer(
            self.prepare(stream_df), type(self).__name__, self.checkpoint, interval_ms
        )
        with configured(self.spark, self.settings()):
            return (
                writer.outputMode(self.output_mode).foreachBatch(self.run_batch).start()
            )

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch unless it is already committed, e.g. on replay after a crash just after the commit."""
        if not self.state.has_finished(batch_id):
            self.process(batch_df, batch_id)

    def advance_clock(self, batch_max_ms: int | None) -> int:
        """Return the job's monotonic clock time after a batch. `batch_max_ms` is None for an empty batch."""
        return max(self.state.last_commit().clock_ms, batch_max_ms or 0)


class AggregatingJob(StreamingJob):
    """A job whose `prepare` step runs a stateful aggregation backed by Spark's state store."""

    def settings(self) -> dict[str, str]:
        """Default to the off-heap RocksDB state store unless the session overrides it."""
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        return super().settings() | settings

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.state.has_finished(batch_id):
            # Force evaluation with a no-op write, since the state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        # Spark disables AQE for stateful queries, but processing their output can still use it.
        with configured(
            batch_df.sparkSession, {_AQE_SETTING: self.spark.conf.get(_AQE_SETTING)}
        ):
            self.process(batch_df, batch_id)

    def has_started(self) -> bool:
        return self.state.last_commit().batch_id is not None

    def open_groups(self) -> DataFrame:
        """Read the grouping keys and partial aggregates from the state store as of the last commit.

        Spark's state reader cannot open a checkpoint whose path contains a space.
        """
        state_df = self.spark.read.load(
            self.checkpoint.path,
            "statestore",
            batchId=self.state.last_commit().batch_id,
        )
        key_columns, value_columns = (
            state_df.schema[field].dataType.names for field in ("key", "value")
        )
        return state_df.select(
            "key.*",
            *[f"value.{name}" for name in value_columns if name not in key_columns],
        )
