"""Skew-aware joins for data in which one key accounts for a large share of the rows.

A faulty client can send a third of all events under one request id. Adaptive query execution does
not split such a key when the other side of the join is an aggregate or a bucketed table, which is
the usual case here, so hot keys are detected up front by sampling. The sample only affects where
rows are processed: every row is processed, and the result does not depend on the sample.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adstitch.events import JOIN_KEY
from adstitch.sources.outputs import materialize

# Sample one in this many rows, downsampling further if the result exceeds `_MAX_SAMPLES`.
ROWS_PER_SAMPLE_SETTING = "spark.adstitch.rowsPerDraw"
_ROWS_PER_SAMPLE = 10_000
_MAX_SAMPLES = 20_000
_DOWNSAMPLING_TASKS = 8
# Input that yields fewer samples than this fits in one task, regardless of skew.
_MIN_SAMPLES = 16
_HOT_KEY_SAMPLE_THRESHOLD = 5

BROADCAST_SETTING = "spark.adstitch.broadcastBytes"
_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 48

TASK_BYTES_SETTING = "spark.adstitch.taskBytes"
_TASK_BYTES = 64 * 2**20
_FIELD_BYTES = 8


def draw(rows: DataFrame, row_count: int | None = None) -> list[Row]:
    """Collect a bounded uniform sample in one scan; empty if `rows` is too small for skew to matter.

    Pass `row_count`, if known, to skip the scan for small input.
    """
    rows_per_sample = int(
        rows.sparkSession.conf.get(ROWS_PER_SAMPLE_SETTING, str(_ROWS_PER_SAMPLE))
    )
    if row_count is not None and row_count < _MIN_SAMPLES * rows_per_sample:
        return []
    # Downsample in only a few tasks, because each task can return up to `_MAX_SAMPLES` rows.
    sample_df = (
        rows.sample(1 / rows_per_sample, seed=1)
        .repartition(_DOWNSAMPLING_TASKS)
        .orderBy(F.rand(seed=2))
        .limit(_MAX_SAMPLES)
    )
    samples = sample_df.collect()
    return samples if len(samples) >= _MIN_SAMPLES else []


def needs_sample(spark: SparkSession, row_count: int) -> bool:
    """Check whether `draw` scans input of this size, causing it to be computed more than once."""
    return row_count >= _MIN_SAMPLES * int(
        spark.conf.get(ROWS_PER_SAMPLE_SETTING, str(_ROWS_PER_SAMPLE))
    )


def find_frequent_keys(sampled_keys: Iterable) -> list:
    """Return the keys that occur in the sample too often to be explained by chance."""
    return [
        key
        for key, count in Counter(sampled_keys).items()
        if count >= _HOT_KEY_SAMPLE_THRESHOLD
    ]


def find_hot_keys(
    rows: DataFrame, key: str = JOIN_KEY, row_count: int | None = None
) -> list:
    """Detect hot keys by sampling. Returns at most a few thousand, regardless of input size."""
    return find_frequent_keys(
        row[key] for row in draw(rows.select(key).dropna(), row_count)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    how: str = "inner",
    *,
    key: str = JOIN_KEY,
    then: Callable[[DataFrame], DataFrame] = lambda joined: joined,
    hot: list | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has at most one row per key.

    Hot keys use a broadcast join to avoid shuffling their rows, and all other keys use a shuffle
    join. The broadcast reads the table a second time; see `lookup_once`.

    `how` is any join type except full outer. `then` is a post-join transform that must not combine rows
    with different keys; applying it here reuses the join's partitioning. Pass `hot` if the hot keys are known.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return then(rows.join(table, key, how))
    is_hot = F.col(key).isin(hot)
    is_not_hot = F.col(key).isNull() | ~is_hot
    shuffle_joined = rows.filter(is_not_hot).join(table.filter(is_not_hot), key, how)
    # Every hot key occurs in `rows`, so a right join is equivalent to an inner join for these keys.
    broadcast_joined = rows.filter(is_hot).join(
        F.broadcast(table.filter(is_hot)), key, "inner" if how == "right" else how
    )
    return then(shuffle_joined).unionByName(then(broadcast_joined))


def lookup_once(
    rows: DataFrame,
    table: DataFrame,
    how: str = "inner",
    *,
    key: str = JOIN_KEY,
    then: Callable[[DataFrame], DataFrame] = lambda joined: joined,
) -> DataFrame:
    """Like `lookup`, but read `table` once. Use when recomputing it costs more than materializing the join.

    One placeholder row per hot key goes through the shuffle join to fetch that key's table row. The
    result is materialized, and its placeholder rows are then broadcast-joined to the hot rows.
    """
    hot = find_hot_keys(rows, key)
    if not hot:
        return then(rows.join(table, key, how))
    is_hot = F.col(key).isin(hot).eqNullSafe(True)
    placeholders = rows.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(hot)).alias(key)
    )
    joined = (
        rows.filter(~is_hot)
        .unionByName(placeholders, allowMissingColumns=True)
        .join(table, key, how)
    )
    materialized = materialize(
        joined.withColumn("is_stand_in", is_hot.cast("int")), ["is_stand_in"]
    )
    hot_key_lookup = materialized.filter("is_stand_in = 1").drop(
        *rows.drop(key).columns
    )
    broadcast_joined = rows.filter(is_hot).join(F.broadcast(hot_key_lookup), key)
    return then(
        materialized.filter("is_stand_in = 0")
        .unionByName(broadcast_joined)
        .drop("is_stand_in")
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def fits_broadcast(rows: DataFrame, row_count: int, text_bytes: int) -> bool:
    """Check whether `rows` is within the broadcast threshold, using the caller's size measurements."""
    return row_count * _ROW_OVERHEAD_BYTES + text_bytes <= get_broadcast_threshold(
        rows.sparkSession
    )


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `rows` in bytes."""
    string_sizes = [
        F.coalesce(F.sum(F.octet_length(name)), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return sum(string_sizes, F.count("*") * len(rows.columns) * _FIELD_BYTES)


def estimate_partition_count(rows: DataFrame, size: int | None = None) -> int:
    """Estimate the number of shuffle partitions needed to use every core and bound the data per task.

    This scans `rows` once, since compressed file size is a poor predictor of in-memory size.
    Pass a `size` computed with `estimate_total_bytes` to skip the scan.
    """
    spark = rows.sparkSession
    size = rows.agg(estimate_total_bytes(rows)).first()[0] if size is None else size
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_TASK_BYTES)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / task_bytes))
