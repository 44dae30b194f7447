"""Streaming deduplication of clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.events import CLICK, ENVELOPE_SCHEMA, to_ddl
from adstitch.operators.keyed import filter_usable_rows
from adstitch.operators.resends import DEDUP_WINDOW_MS, deduplicate_clicks
from adstitch.session import cached
from adstitch.sources.folders import Location
from adstitch.sources.state import StateTable
from adstitch.streaming.job import StreamingJob


class DedupeJob(StreamingJob):
    """Append deduplicated clicks to `clean_clicks`, retaining each in the `memory` state table for `memory_ms`.

    `dropDuplicatesWithinWatermark` only evicts state at the end of a batch, so its output would
    depend on batch boundaries. This job's output does not, provided clicks are in arrival order.
    """

    _clean = StateTable("clean_clicks", f"{ENVELOPE_SCHEMA}, {to_ddl(CLICK.fields)}")
    _memory = StateTable("memory", _clean.schema)

    def __init__(self, folder: Location, memory_ms: int = DEDUP_WINDOW_MS):
        super().__init__(folder)
        self._memory_ms = memory_ms

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        now_ms = self.advance_clock(batch_df.agg(F.max("arrival_ms")).first()[0])
        seen_clicks = self.memory()
        with cached(
            deduplicate_clicks(
                filter_usable_rows(batch_df), self._memory_ms, seen_clicks
            )
        ) as deduped:
            unexpired = deduped.unionByName(seen_clicks).filter(
                F.col("arrival_ms") + self._memory_ms > now_ms
            )
            self.state.commit(
                batch_id,
                add={self._clean: deduped},
                replace={self._memory: unexpired},
                clock_ms=now_ms,
            )

    def clean_clicks(self) -> DataFrame:
        return self.state.read(self._clean)

    def memory(self) -> DataFrame:
        return self.state.read(self._memory)
