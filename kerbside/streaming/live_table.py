"""Base class for all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources.store import KeyedTable, StoredTable
from kerbside.sources.streams import start_batches


class LiveTable(ABC):
    """A `table` maintained by a streaming query. The table, its state and its checkpoint share one directory.

    When late data can change an earlier result, the required history is stored in Parquet alongside the
    table rather than in the state store, and each micro-batch recomputes only the affected keys.
    """

    table: KeyedTable | StoredTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the source streams into the rows passed to `absorb`."""

    @abstractmethod
    def absorb(self, batch: DataFrame, label: str) -> None:
        """Apply a micro-batch to the table. Idempotent for a given batch label."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without a `trigger_interval`, it processes the available data and stops."""
        return start_batches(
            self.prepare(*streams),
            self.absorb,
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new data in the streams and return the updated table."""
        self.start(*streams).awaitTermination()
        return self.table.read()
