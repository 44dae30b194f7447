"""Tables bucketed by request id, so that a lookup join shuffles only the non-bucketed side."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adstitch.events import JOIN_KEY
from adstitch.sources.folders import Location, unique_suffix

_BUCKET_BYTES = 512 * 2**20
_MAX_BUCKETS = 100_000  # Spark's own limit
_LAYOUT_FILE = "_layout.json"


def estimate_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Estimate the bucket count needed to use every core and keep each bucket within a typical task size."""
    num_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(table_bytes / _BUCKET_BYTES)
    )
    return min(num_buckets, _MAX_BUCKETS)


def get_or_init_bucket_count(folder: Location, requested_buckets: int | None) -> int:
    """Return the bucket count for the tables in a job folder. The first job stores it and later jobs reuse it."""
    layout_file = folder / _LAYOUT_FILE
    if not layout_file.exists():
        layout_file.publish_text(
            json.dumps(
                {"buckets": requested_buckets or estimate_bucket_count(folder.spark, 0)}
            )
        )
    return json.loads(layout_file.read_text())["buckets"]


def write_bucketed(df: DataFrame, folder: Location, num_buckets: int) -> None:
    """Write sorted bucket files along with the layout metadata that `read_bucketed` needs.

    Input that is already hash-partitioned by request id into `num_buckets` partitions produces one file per bucket.
    """
    writer = df.write.bucketBy(num_buckets, JOIN_KEY).sortBy(JOIN_KEY)
    with _temporary_table_name(folder.spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", mode="overwrite", path=folder.uri()
        )
    (folder / _LAYOUT_FILE).publish_text(
        json.dumps({"buckets": num_buckets, "schema": df.schema.toDDL()})
    )


def read_bucketed(folder: Location, *siblings: Location) -> DataFrame:
    """Read a table with its bucketing metadata. Works in any session, with or without a metastore.

    `siblings` are folders with the same parent and layout. They are read in the same scan, because Spark treats
    a union of bucketed scans as partitioned by key even though it only concatenates their partitions.
    """
    layout = json.loads((folder / _LAYOUT_FILE).read_text())
    path = folder.uri()
    if siblings:
        path = f"{path.removesuffix(folder.name)}{{{','.join(location.name for location in (folder, *siblings))}}}"
    path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({layout['schema']}) USING parquet CLUSTERED BY ({JOIN_KEY}) "
            f"SORTED BY ({JOIN_KEY}) INTO {layout['buckets']} BUCKETS LOCATION '{path}'"
        )
        return folder.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, since Spark reads bucketing metadata only from its catalog.

    The table is dropped on exit, which affects neither its files nor any DataFrame created from it.
    """
    table_name = f"bucketed_{unique_suffix()}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
