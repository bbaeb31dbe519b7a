"""Utilities for starting streaming queries that can be stopped and resumed from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Approximate micro-batch size when processing a backlog. Can be overridden in the session config.
BYTES_PER_BATCH = 64 << 30
BYTES_PER_BATCH_SETTING = "spark.kerbside.stream.bytesPerBatch"


def bytes_per_batch(spark: SparkSession) -> int:
    return int(spark.conf.get(BYTES_PER_BATCH_SETTING, str(BYTES_PER_BATCH)))


def file_stream(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Stream Parquet files matching a glob pattern. Files beyond the batch size limit are deferred to the next batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch(spark))
        .parquet(pattern)
    )


def start_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its label.

    With a `trigger_interval` such as "60 seconds", the query runs until stopped. Without one, it processes
    only the input available at startup and then terminates.

    A batch that is replayed after a failure keeps its label. Batch IDs restart with a new checkpoint, so the
    label also includes the checkpoint's query ID. Otherwise new batches would be mistaken for ones that were
    already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"batch-{batch_id}-{query_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_dir)
