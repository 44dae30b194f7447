"""Attribution as a long-running streaming service."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, CLICK, JOIN_KEY
from adstitch.operators.attribution import CLICK_TTL_MS
from adstitch.operators.keyed import union_all
from adstitch.operators.retries import RetryEveryBatch
from adstitch.sources.folders import Location
from adstitch.streaming.attribution import AttributionJob, ClickedRequests
from adstitch.streaming.job import AggregatingJob

_STORED = "stored"


class WallClockJob(AttributionJob, AggregatingJob):
    """Run attribution on wall-clock time, with a per-batch cost independent of the impression table's size.

    Scanning that table every few seconds is too expensive, so the state store also holds the latest
    impression per request. An update-mode aggregation emits it only for requests in the current batch,
    which acts as a key lookup. Hot keys are partially aggregated before the shuffle like any other key.
    """

    output_mode = "update"
    # This job's tables are never joined, and bucketing would multiply the small files written per batch.
    is_bucketed = False

    def __init__(
        self,
        folder: Location,
        ttl_ms: int = CLICK_TTL_MS,
        *,
        mirrors: Mapping[str, Callable[[DataFrame], None]] | None = None,
    ):
        super().__init__(folder, RetryEveryBatch(ttl_ms), mirrors=mirrors)

    def settings(self) -> dict[str, str]:
        """Enable changelog checkpointing so each batch persists only its state store changes."""
        return super().settings() | {
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        state_input = union_all(
            [
                stream_df.filter("rejected IS NULL"),
                *self.state.stream_seed(self._impressions),
            ]
        )
        version = F.when(
            ~F.col("kind").eqNullSafe(CLICK.name),
            F.struct(*ARRIVAL_ORDER, *self.details),
        )
        latest_df = (
            state_input.groupBy(JOIN_KEY)
            .agg(F.max(version).alias("version"))
            .filter("version IS NOT NULL")
            .select(JOIN_KEY, "version.*", F.lit(_STORED).alias("kind"))
        )
        # Clock ticks keep triggering batches so that clicks still expire when no events arrive.
        ticks = (
            self.spark.readStream.format("rate")
            .options(rowsPerSecond=1, numPartitions=1)
            .load()
            .select()
        )
        # `current_timestamp` is the checkpointed batch timestamp, so a replayed batch sees the same clock.
        return union_all([stream_df, latest_df, ticks]).withColumn(
            "clock_ms", F.unix_millis(F.current_timestamp())
        )

    def expiry_clock(self, now_ms: int, first_impression_ms: int | None) -> int:
        """Cap the expiry clock at the impression stream's progress, since clicks can run ahead during a backlog.

        A batch with no impressions means that source is caught up, so wall-clock time applies.
        """
        return (
            now_ms if first_impression_ms is None else min(now_ms, first_impression_ms)
        )

    def stored_impressions(
        self, events: DataFrame, clicked: ClickedRequests
    ) -> DataFrame:
        return clicked.narrow(
            events.filter(F.col("kind") == _STORED).select(*self._impressions.columns)
        )
