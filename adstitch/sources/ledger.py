"""Incremental load tracking for exactly-once ingestion of growing tables.

    <folder>/loads/<number>.json                manifest of the files read by a load
    <folder>/loads/seen-<unique>/               sequence numbers of the loaded rows
    <folder>/late_rows/<table>/load=<number>/   rows that arrived too late to be applied

Fully processed files are not reopened. Sequence numbers are only needed when a new file overlaps an earlier
load's time range, to distinguish late rows from duplicates produced by a compaction or rewrite.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.operators.keyed import union_all
from adstitch.session import run_concurrently
from adstitch.sources.folders import Location

LATE = "older_than_job_clock"

_SEEN_SCHEMA = "table string, seq bigint, arrival_ms bigint"


@dataclass(frozen=True)
class IncrementalLoad:
    """The rows of each table that no previous load has ingested."""

    number: int
    rows: dict[str, DataFrame]
    files: list[int]  # IDs of files this load reads to completion
    begun: list[
        int
    ]  # IDs of partially read files, which also have rows at or after `before_ms`
    file_bytes: int
    before_ms: int | None
    first_ms: int
    last_ms: int


def _file_id() -> Column:
    """Hash a file's path, size and modification time. Spark can prune on these without opening the file."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def _is_unread(manifests: list[dict]) -> Column:
    completed = {file_id for manifest in manifests for file_id in manifest["files"]}
    cutoffs = {
        file_id: m["before_ms"]
        for m in manifests
        for file_id in m["begun"]
        if file_id not in completed
    }
    is_unread = ~_file_id().isin(completed)
    for cutoff in set(cutoffs.values()):
        is_unread &= ~_file_id().isin([f for f in cutoffs if cutoffs[f] == cutoff]) | (
            F.col("arrival_ms") >= cutoff
        )
    return is_unread


class LoadLedger:
    """Track the files and rows a job has ingested. Supports a single writer only."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._loads = folder / "loads"

    def receipts(self) -> list[dict]:
        """Return the manifests written by `record`, in load order."""
        load_ids = sorted(self._loads.numbered_files(".json"))
        return [
            json.loads((self._loads / f"{load_id}.json").read_text())
            for load_id in load_ids
        ]

    def next_load(
        self, tables: Mapping[str, DataFrame], before_ms: int | None = None
    ) -> IncrementalLoad | None:
        """Return the new rows that arrived before `before_ms`, or None if no file contains any.

        Each table must be a file scan, optionally filtered, in which rows with the same `seq` are duplicates.
        """
        manifests = self.receipts()
        arrival = F.col("arrival_ms")
        is_unread = _is_unread(manifests)
        in_range = F.lit(True) if before_ms is None else arrival < before_ms
        unread_dfs = {name: df.filter(is_unread) for name, df in tables.items()}
        file_columns = [
            _file_id().alias("id"),
            "_metadata.file_size",
            F.when(in_range, arrival).alias("due"),
        ]
        file_stats = (
            union_all(df.select(*file_columns) for df in unread_dfs.values())
            .groupBy("id", "file_size")
            .agg(
                F.min("due").alias("first_ms"),
                F.max("due").alias("last_ms"),
                F.max(F.isnull("due")).alias("goes_on"),
            )
            .filter("first_ms IS NOT NULL")
            .collect()
        )
        if not file_stats:
            return None
        first_ms = min(f.first_ms for f in file_stats)
        last_ms = max(f.last_ms for f in file_stats)
        new_dfs = {name: df.filter(in_range) for name, df in unread_dfs.items()}
        if overlapping := [
            manifest for manifest in manifests if manifest["last_ms"] >= first_ms
        ]:
            new_dfs = {
                name: self._unseen(name, df, overlapping, first_ms)
                for name, df in new_dfs.items()
            }
        completed, incomplete = (
            [f.id for f in file_stats if f.goes_on == has_more]
            for has_more in (False, True)
        )
        file_bytes = sum(f.file_size for f in file_stats)
        return IncrementalLoad(
            len(manifests),
            new_dfs,
            completed,
            incomplete,
            file_bytes,
            before_ms,
            first_ms,
            last_ms,
        )

    def reached_by_all(self, tables: Mapping[str, DataFrame]) -> int:
        """Return the minimum across tables of the latest unread arrival time, or 0 if a table has no unread rows.

        Using this watermark as the load cutoff keeps a lagging table's rows from being treated as late.
        """
        is_unread = _is_unread(self.receipts())
        return min(
            df.filter(is_unread).agg(F.max("arrival_ms")).first()[0] or 0
            for df in tables.values()
        )

    def _unseen(
        self, table: str, df: DataFrame, manifests: list[dict], first_ms: int
    ) -> DataFrame:
        seen_paths = [(self._loads / manifest["seen"]).path for manifest in manifests]
        seen_df = self._folder.spark.read.schema(_SEEN_SCHEMA).parquet(*seen_paths)
        seen_df = seen_df.filter(
            (F.col("table") == table) & (F.col("arrival_ms") >= first_ms)
        )
        return df.join(seen_df.select("seq"), "seq", "left_anti")

    def record(
        self, load: IncrementalLoad, late_before_ms: int | None = None, **metadata
    ) -> None:
        """Commit a load, quarantining rows that arrived before `late_before_ms` with a rejection reason."""
        seen_dir = self._loads.new_folder("seen")
        seq_dfs = [
            df.select(F.lit(name).alias("table"), "seq", "arrival_ms")
            for name, df in load.rows.items()
        ]
        writes = [lambda: union_all(seq_dfs).write.parquet(seen_dir.path)]
        if late_before_ms is not None and load.first_ms < late_before_ms:
            writes += [
                partial(self._set_aside, load, name, late_before_ms)
                for name in load.rows
            ]
        run_concurrently(self._folder.spark, *writes)
        manifest = {
            name: getattr(load, name)
            for name in ("files", "begun", "before_ms", "last_ms")
        }
        (self._loads / f"{load.number}.json").publish_text(
            json.dumps(manifest | {"seen": seen_dir.name} | metadata)
        )

    def _set_aside(self, load: IncrementalLoad, table: str, before_ms: int) -> None:
        late_df = (
            load.rows[table]
            .filter(F.col("arrival_ms") < before_ms)
            .withColumn("rejected", F.lit(LATE))
        )
        folder = self._folder / "late_rows" / table / f"load={load.number}"
        late_df.write.mode("overwrite").parquet(folder.path)
        if (
            count := self._folder.spark.read.schema(late_df.schema)
            .parquet(folder.path)
            .count()
        ):
            logging.getLogger(__name__).warning(
                "%d rows came too late to be applied; see %s", count, folder.path
            )
