"""Output table writers for batch jobs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.session import run_concurrently
from adstitch.sources.folders import Location, resolve_job_folder, get_shared_folder


class Output:
    """A batch job's output directory, with one subdirectory per table. Reruns overwrite the tables."""

    def __init__(self, spark: SparkSession, path: str | None):
        self.folder = resolve_job_folder(spark, path)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> DataFrame:
        """Write a table and read it back, so downstream steps do not recompute it."""
        location = self.folder / name
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).save(location.path, format)
        return _read_back(df, location, format)

    def split(
        self,
        name: str,
        df: DataFrame,
        table_col: Column,
        table_columns: Mapping[str, Sequence[str]] | None = None,
    ) -> DataFrame:
        """Partition `df` into `<name>/table=<table_col>` directories in one pass, with no cache or shuffle.

        `table_columns` maps each table to the columns it populates; its other columns are null.
        """
        cols = df.columns
        if table_columns is not None:
            col_tables = {
                c: [table for table in table_columns if c in table_columns[table]]
                for c in cols
            }
            cols = [
                F.when(F.col("table").isin(col_tables[c]), F.col(c)).alias(c)
                for c in cols
                if col_tables[c]
            ]
        return self.write(
            name, df.withColumn("table", table_col).select(*cols, "table"), ["table"]
        )

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.folder.spark, *writes)))


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write an intermediate result to shared storage and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    The table is deleted when this process exits.
    """
    location = get_shared_folder(df.sparkSession).new_folder("step")
    df.write.partitionBy(*partition_by).parquet(location.path)
    location.delete_at_exit()
    return _read_back(df, location)


def _read_back(df: DataFrame, location: Location, format: str = "parquet") -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .load(location.path, format)
        .select(*df.columns)
    )
