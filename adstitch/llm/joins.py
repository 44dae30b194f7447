"""Join helpers that handle key skew and check a table's size before broadcasting it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.session import SHUFFLE_PARTITIONS_SETTING

BROADCAST_BYTES_CONF = "spark.adstitch.corpus.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 48


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is below the threshold; otherwise its joins shuffle.

    `payload_bytes` is the size of a row's variable-length columns. Estimating the size triggers a job, so `df`
    should be materialized or cheap to compute. Materializing also lets AQE split a skewed shuffle join.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    payload = F.lit(0) if payload_bytes is None else F.coalesce(payload_bytes, F.lit(0))
    estimated_bytes = (
        df.agg(F.sum(payload.cast("long") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return F.broadcast(df) if estimated_bytes < threshold_bytes else df


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df` to `lookup_df` (many-to-one), salting the join key to handle skew.

    Rows sharing a key are distributed across partitions by a hash of `salt_by`. Each lookup row is replicated
    only for the salts that occur with its key, so a rare key never has more replicas than matching rows.
    """
    num_salts = int(skewed_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    salted_df = skewed_df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts))
    )
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def row_key(row_id: Column | str, content: Column | str) -> Column:
    """Build a join key from the id and a content hash, so results match their rows even with null or duplicate ids."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.struct(row_id.alias("id"), F.xxhash64(content).alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, *field_names: str
) -> DataFrame:
    """Evaluate `struct_expr` once and add the given fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "result")
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `results_df`, which must be unique on its `row` column.

    Returns `df` with the result added as a struct column, and the name of that column.
    """
    key_col = unique_column_name(df, "row")
    result_col = unique_column_name(df, "result")
    packed_df = results_df.select(
        F.col("row").alias(key_col),
        F.struct(*results_df.drop("row").columns).alias(result_col),
    )
    return (
        df.withColumn(key_col, join_key).join(packed_df, key_col, "left").drop(key_col),
        result_col,
    )
