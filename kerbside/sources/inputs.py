"""Read input tables from a data directory. Each is stored as `NAME.parquet`, either a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import Table
from kerbside.session import limit_split_size
from kerbside.sources.streams import file_stream


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, using splits small enough for a task to sort in memory."""
    limit_split_size(spark)
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return file_stream(spark, f"{data_dir}/{{{table.name}.parquet}}", table.schema)
