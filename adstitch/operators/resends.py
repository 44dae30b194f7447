"""Deduplicate resent clicks within a bounded time window.

A click is dropped if an identical *kept* click arrived less than `window_ms` before it. Each decision
depends on the previous kept click, which window functions cannot express, so tasks scan sorted rows.

Hot keys (clicks with very many duplicates) are split into arrival-time blocks and scanned in parallel.
Each block first computes its last kept click for every possible starting click, and these summaries
are chained to get each block's initial state.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.events import ARRIVAL_ORDER, CLICK, to_ddl
from adstitch.functions.times import MINUTE, period
from adstitch.operators.keyed import union_all
from adstitch.operators.skew import find_hot_keys

DEDUP_WINDOW_MS = 5 * MINUTE

_CLICK_COLUMNS = CLICK.columns
_WINDOWS_PER_BLOCK = 24


def deduplicate_clicks(
    clicks: DataFrame,
    window_ms: int = DEDUP_WINDOW_MS,
    previous_state: DataFrame | None = None,
) -> DataFrame:
    """Drop duplicate clicks. `previous_state` holds the last kept copies, which must predate all of `clicks`."""
    rows = clicks.select("seq", "arrival_ms", *_CLICK_COLUMNS)
    click_hash = F.xxhash64(*_CLICK_COLUMNS)
    hot_keys = find_hot_keys(rows.select(click_hash.alias("click")), "click")
    if previous_state is not None:
        # Rows with a null `seq` seed the deduplication state but are excluded from the output.
        rows = union_all([rows, previous_state.select("arrival_ms", *_CLICK_COLUMNS)])

    parts = [
        rows.where(~click_hash.isin(hot_keys)).withColumn(
            "block", F.lit(0).cast("bigint")
        )
    ]
    if hot_keys:
        # Keep one row per click and millisecond to bound the block size.
        hot_clicks = rows.where(click_hash.isin(hot_keys)).groupBy(
            *_CLICK_COLUMNS, "arrival_ms"
        )
        hot_clicks = hot_clicks.agg(
            F.when(F.every(F.col("seq").isNotNull()), F.min("seq")).alias("seq")
        )
        hot_clicks = hot_clicks.withColumn(
            "block", period("arrival_ms", window_ms * _WINDOWS_PER_BLOCK)
        )
        parts += [hot_clicks, _get_last_kept_before_blocks(hot_clicks, window_ms)]

    sorted_df = (
        union_all(parts)
        .repartition(*_CLICK_COLUMNS, "block")
        .sortWithinPartitions(*_CLICK_COLUMNS, "block", *ARRIVAL_ORDER)
    )
    return (
        _deduplicate_sorted_partitions(sorted_df, window_ms)
        .where("seq IS NOT NULL")
        .drop("block")
    )


def _deduplicate_sorted_partitions(sorted_df: DataFrame, window_ms: int) -> DataFrame:
    group_columns = [*_CLICK_COLUMNS, "block"]

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, window_end_ms = None, 0
        for batch in batches:
            keys = zip(
                *[
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in group_columns
                ]
            )
            keep_indices = []
            for index, (key, arrival_ms) in enumerate(
                zip(keys, batch["arrival_ms"].to_numpy().tolist())
            ):
                if key != current_key or arrival_ms >= window_end_ms:
                    current_key = key
                    window_end_ms = arrival_ms + window_ms
                    keep_indices.append(index)
            yield batch.take(pa.array(keep_indices, pa.int64()))

    return sorted_df.mapInArrow(deduplicate_partition, sorted_df.schema)


def _get_last_kept_before_blocks(hot_clicks: DataFrame, window_ms: int) -> DataFrame:
    """Return the arrival time of the last copy kept before each block, skipping each click's first block."""
    max_steps = _WINDOWS_PER_BLOCK

    def summarize_block(block: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(block["arrival_ms"].to_numpy())
        successor = np.searchsorted(times, times + window_ms)
        end_indices = np.arange(min(successor[0] + 1, len(times)))
        for _ in range(max_steps):
            end_indices = np.where(
                successor[end_indices] < len(times), successor[end_indices], end_indices
            )
        # Scans that reach the same row are identical from there on, so only the latest start per end is needed.
        start_indices = np.flatnonzero(np.diff(end_indices, append=len(times)))
        return (
            block.head(1)
            .drop(columns="arrival_ms")
            .assign(
                entries=[times[start_indices]], ends=[times[end_indices[start_indices]]]
            )
        )

    def propagate_state(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("block")
        last_kept = []
        for start_times, end_times in zip(summaries["entries"], summaries["ends"]):
            index = (
                np.searchsorted(start_times, last_kept[-1] + window_ms)
                if last_kept
                else 0
            )
            last_kept.append(
                end_times[index] if index < len(end_times) else last_kept[-1]
            )
        return (
            summaries.iloc[1:]
            .drop(columns=["entries", "ends"])
            .assign(arrival_ms=last_kept[:-1])
        )

    key_schema = f"{to_ddl(CLICK.fields)}, block bigint"
    blocks = hot_clicks.drop("seq").groupBy(*_CLICK_COLUMNS, "block")
    summaries = blocks.applyInPandas(
        summarize_block, f"{key_schema}, entries array<bigint>, ends array<bigint>"
    )
    return summaries.groupBy(*_CLICK_COLUMNS).applyInPandas(
        propagate_state, f"{key_schema}, arrival_ms bigint"
    )
