"""Durable Parquet state tables that an incremental job updates batch by batch.

Each batch writes its changes to new directories, called parts, then publishes a small commit file
listing the parts of every table. Commits are therefore atomic across tables, partial writes from a failed
batch are invisible to readers, and the cost of an upsert scales with its rows rather than the table size.

    <folder>/commits/<version>.json
    <folder>/parts/<table>/<kind>-<unique>/*.parquet
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame

from adstitch.session import run_concurrently
from adstitch.sources.bucketed import read_bucketed, write_bucketed
from adstitch.sources.folders import Location, OwnedLocation

# Number of parts at one level that are compacted into a single part at the next. This keeps
# the part count and write amplification logarithmic in the number of batches.
MERGE_FANOUT = 16
# Number of commits retained so that in-flight readers can finish.
RETAINED_COMMITS = 200

_PLAIN, _BUCKETED = "part", "bucketed"
# Level of a part that holds a full table snapshot. It is never compacted with later changes.
_UNPARTITIONED = -1


@dataclass(frozen=True)
class StateTable:
    """A state table definition. `merge` combines rows across batches (e.g. latest per key); the default keeps all.

    If `buckets` is set, parts are bucketed by request ID, so joins on that key read them without a shuffle.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    buckets: int | None = None

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to this table's schema, filling missing columns with null, and append `extra_exprs`."""
        input_columns = set(df.columns)
        fields = [column.split() for column in self.schema.split(", ")]
        casts = [
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in fields
        ]
        return df.selectExpr(*casts, *extra_exprs)


@dataclass(frozen=True)
class Commit:
    version: int = 0
    batch_id: int | None = None
    clock_ms: int = 0
    parts: dict[str, dict[str, int]] = field(
        default_factory=dict
    )  # table -> part directory -> compaction level
    base: dict[str, dict[str, int]] | None = (
        None  # provisional commits only: the parts the commit is based on
    )

    @property
    def firm_parts(self) -> dict[str, dict[str, int]]:
        """The non-provisional parts that the next commit builds on."""
        return self.parts if self.base is None else self.base

    def includes(self, batch_id: int | None) -> bool:
        """Return whether a batch has been applied. An ID of None denotes the seed, which precedes all batches."""
        return self.batch_id is not None and (
            batch_id is None or batch_id <= self.batch_id
        )


class JobState:
    """The state tables of one job. Supports a single writer and any number of readers."""

    def __init__(
        self,
        folder: Location,
        mirrors: Mapping[str, Callable[[DataFrame], None]] | None = None,
    ):
        """`mirrors` maps table names to callbacks that replicate added rows to external systems at least once."""
        self._folder = folder / "parts"
        self._mirrors = dict(mirrors or {})
        self._last = Commit()
        self._commits = folder / "commits"
        self._own_parts: dict[str, OwnedLocation] = {}
        self._outdated: deque[list[OwnedLocation]] = deque()

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version}.json"

    def last_commit(self) -> Commit:
        version = max(self._commits.numbered_files(".json"), default=0)
        if version != self._last.version:
            self._last = Commit(**json.loads(self._commit_file(version).read_text()))
        return self._last

    def has_finished(self, batch_id: int) -> bool:
        return self.last_commit().includes(batch_id)

    def unmerged(self, table: StateTable) -> DataFrame:
        """Read all non-provisional parts without merging, so the caller can filter them first."""
        return self._scan(table, self.last_commit().firm_parts.get(table.name, {}))

    def stream_seed(self, table: StateTable) -> list[DataFrame]:
        """Return the table's seed snapshot, if any, as a stream that emits it once."""
        parts = self.last_commit().parts.get(table.name, {})
        reader = self._folder.spark.readStream
        seeds = [
            self._folder / table.name / part
            for part, level in parts.items()
            if level == _UNPARTITIONED
        ]
        return [reader.schema(table.schema).parquet(seed.path) for seed in seeds]

    def read(self, table: StateTable) -> DataFrame:
        parts = self.last_commit().parts.get(table.name, {})
        df = self._scan(table, parts)
        return table.merge(df) if len(parts) > 1 else df

    def commit(
        self,
        batch_id: int | None,
        *,
        add: Mapping[StateTable, DataFrame] | None = None,
        replace: Mapping[StateTable, DataFrame] | None = None,
        clock_ms: int = 0,
        provisional: bool = False,
    ) -> None:
        """Atomically append to the `add` tables and overwrite the `replace` tables. Idempotent per batch.

        A `provisional` commit is visible to readers but does not complete its batch; the next commit rolls it back.
        """
        add, replace, previous = add or {}, replace or {}, self.last_commit()
        if previous.includes(batch_id):
            return
        base = previous.firm_parts
        writes = [
            partial(self._add, table, df, base.get(table.name, {}))
            for table, df in add.items()
        ]
        writes += [
            partial(self._write, table, df, level=_UNPARTITIONED)
            for table, df in replace.items()
        ]
        written = run_concurrently(self._folder.spark, *writes)
        parts = base | {
            table.name: new_parts for table, new_parts in zip([*add, *replace], written)
        }
        if provisional:
            commit = Commit(
                previous.version + 1, previous.batch_id, previous.clock_ms, parts, base
            )
        else:
            commit = Commit(previous.version + 1, batch_id, clock_ms, parts)
        commit_file = self._commit_file(commit.version).publish_text(
            json.dumps(asdict(commit))
        )
        self._last = commit
        self._clean_up(commit_file)

    def _scan(self, table: StateTable, parts: Collection[str]) -> DataFrame:
        spark = self._folder.spark
        folder = self._folder / table.name
        if not parts:
            return table.conform(spark.range(1).limit(0))
        scans = []
        if bucketed_dirs := [
            folder / part for part in parts if part.startswith(_BUCKETED)
        ]:
            scans.append(read_bucketed(*bucketed_dirs))
        if unbucketed_paths := [
            (folder / part).path for part in parts if part.startswith(_PLAIN)
        ]:
            scans.append(spark.read.schema(table.schema).parquet(*unbucketed_paths))
        return reduce(lambda left, right: left.union(right), scans)

    def _write(self, table: StateTable, df: DataFrame, level: int) -> dict[str, int]:
        part = (self._folder / table.name).new_folder(
            _BUCKETED if table.buckets else _PLAIN
        )
        self._own_parts[part.name] = part
        if table.buckets:
            write_bucketed(table.conform(df), part, table.buckets)
        else:
            table.conform(df).write.parquet(part.path)
        return {part.name: level}

    def _add(
        self, table: StateTable, df: DataFrame, parts: dict[str, int]
    ) -> dict[str, int]:
        added = self._write(table, table.merge(df.select(*table.columns)), level=0)
        if table.name in self._mirrors:
            self._mirrors[table.name](self._scan(table, added))
        parts, level = parts | added, 0
        while (
            len(level_parts := [name for name in parts if parts[name] == level])
            >= MERGE_FANOUT
        ):
            level += 1
            compacted = self._write(
                table, table.merge(self._scan(table, level_parts)), level
            )
            parts = {
                name: parts[name] for name in parts if name not in level_parts
            } | compacted
        return parts

    def _clean_up(self, commit_file: OwnedLocation) -> None:
        """Delete superseded commit files and parts written by this process once they exceed the retention limit."""
        active_parts = {name for parts in self._last.parts.values() for name in parts}
        superseded_parts = [
            self._own_parts.pop(name) for name in self._own_parts.keys() - active_parts
        ]
        self._outdated.append([commit_file, *superseded_parts])
        if len(self._outdated) > RETAINED_COMMITS:
            for expired in self._outdated.popleft():
                expired.delete()
