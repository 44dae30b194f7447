"""Replay stored tables, including rows appended later, to a streaming job in arrival order."""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adstitch.operators.keyed import union_all
from adstitch.session import run_concurrently
from adstitch.sources.folders import Location, OwnedLocation
from adstitch.sources.ledger import LoadLedger, IncrementalLoad
from adstitch.sources.tables import get_batch_bytes, read_table

# Small row groups let all cores read a delivery, even if few tasks wrote it.
_ROW_GROUP_BYTES = 4 * 2**20


class Replay:
    """Expose input tables as file streams synchronized on arrival time.

    Source files may be unordered, so each new `Replay` on a `folder` range-partitions the unprocessed rows by
    arrival time into batches ("deliveries") of about `get_batch_bytes` bytes, in one pass without a shuffle.
    Deliveries are moved into the streams' source directories one at a time. A row older than a previously
    loaded row cannot be delivered in order and is written to `<folder>/late_rows`.
    """

    def __init__(
        self,
        folder: Location,
        tables: Mapping[str, DataFrame],
        *,
        columns: Collection[str] | None = None,
        before_ms: int | None = None,
    ):
        """Stage new rows, limited to `columns`. Rows arriving at or after `before_ms` are left for a later replay."""
        self._folder = folder / "replay"
        self._schemas = {
            name: df.select(
                *[
                    column
                    for column in df.columns
                    if columns is None or column in columns
                ]
            ).schema
            for name, df in tables.items()
        }
        self._own_copy: OwnedLocation | None = None
        ledger = LoadLedger(folder)
        if load := ledger.next_load(tables, before_ms):
            watermark_ms = max(
                (manifest["last_ms"] for manifest in ledger.receipts()),
                default=load.first_ms,
            )
            num_deliveries = self._stage(load, watermark_ms)
            ledger.record(
                load,
                late_before_ms=watermark_ms,
                copy=self._own_copy.name,
                deliveries=num_deliveries,
            )
        deliveries = [
            (m["copy"], partition)
            for m in ledger.receipts()
            for partition in range(m["deliveries"])
        ]
        completed_ids = set((self._folder / "played").numbered_files(".done"))
        self._pending = {
            i: source for i, source in enumerate(deliveries) if i not in completed_ids
        }

    @classmethod
    def of_tables(
        cls, folder: Location, data_dir: str, names: Iterable[str], **kwargs
    ) -> "Replay":
        return cls(
            folder,
            {name: read_table(folder.spark, data_dir, name) for name in names},
            **kwargs,
        )

    def _stage(self, load: IncrementalLoad, watermark_ms: int) -> int:
        """Stage rows that arrived at or after `watermark_ms` and return the number of deliveries."""
        tables = {
            name: df.filter(F.col("arrival_ms") >= watermark_ms)
            for name, df in load.rows.items()
        }
        num_parts, bounds = (
            math.ceil(load.file_bytes / get_batch_bytes(self._folder.spark)),
            [],
        )
        if num_parts > 1:
            arrivals = union_all(df.select("arrival_ms") for df in tables.values())
            quantiles = [i / num_parts for i in range(1, num_parts)]
            bounds = sorted(
                set(
                    arrivals.agg(
                        F.percentile_approx("arrival_ms", quantiles, 20 * num_parts)
                    ).first()[0]
                    or []
                )
            )
        staging = self._own_copy = self._folder.new_folder("copy")

        def stage_table(name: str) -> None:
            df = tables[name].select(
                *self._schemas[name].names,
                _partition_index(bounds, 0, len(bounds)).alias("part"),
            )
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
                "part"
            ).parquet((staging / name).path)

        run_concurrently(
            self._folder.spark, *[partial(stage_table, name) for name in tables]
        )
        return len(bounds) + 1

    def _places(self, table: str, delivery_id: int) -> tuple[Location, Location]:
        """Return the staging and stream source directories for one table in a delivery."""
        staging, part = self._pending[delivery_id]
        return (
            self._folder / staging / table / f"part={part}",
            self._folder / "delivered" / table / str(delivery_id),
        )

    def stream(self, table: str) -> DataFrame:
        reader = self._folder.spark.readStream.schema(self._schemas[table])
        return reader.parquet((self._folder / "delivered" / table / "*").path)

    def pending(self) -> list[int]:
        """Return the IDs of the deliveries that have not been processed."""
        return list(self._pending)

    def upcoming(self, table: str) -> DataFrame:
        """Return the pending rows with their `delivery` ID. Evaluate the result before replay moves the files."""
        path_ids = {
            loc.path: i
            for i in self._pending
            for loc in self._places(table, i)
            if loc.exists()
        }
        df = self._folder.spark.read.schema(self._schemas[table]).parquet(*path_ids)
        map_args = [
            F.lit(item)
            for path, i in path_ids.items()
            for item in ("/".join(path.split("/")[-3:]), i)
        ]
        dir_suffix = F.regexp_extract(
            "_metadata.file_path", "([^/]+/[^/]+/[^/]+)/[^/]+$", 1
        )
        return df.withColumn(
            "delivery", F.create_map(*map_args).cast("map<string, int>")[dir_suffix]
        )

    def deliver(self) -> Iterator[int]:
        """Publish each pending delivery and yield its ID. It is marked complete when the next is requested.

        The caller must run its queries over all available input between iterations. No query runs during a
        move, so none sees a partial delivery, even on storage without atomic renames.
        """
        for delivery_id, (staging, _) in list(self._pending.items()):
            moves = [
                dirs
                for table in self._schemas
                if (dirs := self._places(table, delivery_id))[0].exists()
            ]
            for staged, delivered in moves:
                staged.move_to(delivered)
            yield delivery_id
            (self._folder / "played" / f"{delivery_id}.done").publish_text("")
            del self._pending[delivery_id]
            if self._own_copy and staging == self._own_copy.name:
                for _, delivered in moves:
                    OwnedLocation(delivered.spark, delivered.path).delete()
        if self._own_copy:
            self._own_copy.delete()

    def play(self, *stages: Callable[[], StreamingQuery]) -> None:
        """Run `stages` after each delivery. Each starts a query that processes all available input and stops."""
        for _ in self.deliver():
            for start_query in stages:
                start_query().awaitTermination()


def _partition_index(bounds: list[int], low: int, high: int) -> Column:
    """Return the number of `bounds` at or below `arrival_ms`, using binary search between `low` and `high`."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    left = _partition_index(bounds, low, mid)
    right = _partition_index(bounds, mid + 1, high)
    return F.when(F.col("arrival_ms") < bounds[mid], left).otherwise(right)
