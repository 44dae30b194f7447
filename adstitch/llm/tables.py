"""Read corpus tables, each stored in the data directory as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from adstitch.sources.tables import get_table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(get_table_location(spark, data_dir, name).path)
