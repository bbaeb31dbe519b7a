"""Topics of unkeyed JSON messages, backed by the file system or Kafka.

An outgoing message has a `payload` and `headers`, a map of integers identifying the record's source.
A received message also has the columns of `schemas.MESSAGES`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.types import MapType, StructType

from kerbside.operators.shaping import union_all
from kerbside.schemas import INTEGER, MESSAGES, TEXT, TOPICS
from kerbside.sources.scratch import workspace
from kerbside.sources.store import APPEND, StoredTable
from kerbside.sources.streams import bytes_per_batch, file_stream

_RECEIVED_SCHEMA = StructType([*MESSAGES.schema]).add("headers", MapType(TEXT, INTEGER))

# Approximate size of an arrival record. Kafka limits batches by message count, not bytes.
_MESSAGE_BYTES = 800

# `monotonically_increasing_id` starts each task's row IDs at a multiple of this value.
_IDS_PER_TASK = 1 << 33


class Topics(Protocol):
    def publish(self, topic: str, messages: DataFrame, label: str | None = None) -> int:
        """Publish a batch identified by `label` and return the number of messages sent."""

    def read(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Read all messages currently in the given topics."""

    def subscribe(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Return a single stream of the given topics, starting from the earliest offsets."""


class FolderTopics:
    """File-backed topics with one directory each. Publishing is atomic and idempotent per batch label.

    Offsets within a partition are consecutive from 0. Each task's starting offset is derived from cumulative
    per-task message counts. Each commit records the next offset of every partition.
    """

    def __init__(self, spark: SparkSession, folder: str, n_partitions: int = 4):
        self.spark = spark
        self.folder = folder
        self.n_partitions = n_partitions

    def publish(self, topic: str, messages: DataFrame, label: str | None = None) -> int:
        topic_log = self._log(topic)
        if topic_log.has(label):
            return 0
        position_columns = {
            "task": spark_partition_id(),
            "row": monotonically_increasing_id() % _IDS_PER_TASK,
        }
        with workspace(self.spark) as materialize:
            indexed_messages = materialize(messages.withColumns(position_columns))
            task_counts = Counter(
                dict(indexed_messages.groupBy("task").count().collect())
            )
            if not task_counts:
                return 0
            next_offsets = Counter(dict(topic_log.head().note or ()))
            start_offsets = []
            for task in range(max(task_counts) + 1):
                start_offsets.append(next_offsets[task % self.n_partitions])
                next_offsets[task % self.n_partitions] += task_counts[task]
            start_offsets_col = from_json(lit(str(start_offsets)), "array<long>")
            draft_path = topic_log.new_draft()
            indexed_messages.select(
                lit(topic).alias("topic"),
                (col("task") % self.n_partitions).cast("long").alias("partition_id"),
                (start_offsets_col[col("task")] + col("row")).alias("message_offset"),
                current_timestamp().alias("produced_at"),
                "payload",
                "headers",
            ).write.parquet(draft_path)
        topic_log.commit(draft_path, APPEND, label, note=list(next_offsets.items()))
        return task_counts.total()

    def read(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        return union_all(self._log(topic).read() for topic in topics)

    def subscribe(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        return file_stream(
            self.spark, f"{self.folder}/{{{','.join(topics)}}}/[0-9]*", _RECEIVED_SCHEMA
        )

    def _log(self, topic: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{topic}", _RECEIVED_SCHEMA)


class KafkaTopics:
    """Kafka-backed topics. Requires Spark's `spark-sql-kafka` package.

    Spark's Kafka sink has at-least-once semantics: a retried batch is published again with new offsets.
    Staging deduplicates by key, so downstream models are not affected.
    """

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, topic: str, messages: DataFrame, label: str | None = None) -> int:
        observation = Observation()
        records = to_kafka_records(messages, topic).observe(
            observation, count("*").alias("n")
        )
        records.write.format(self.FORMAT).options(**self.options).mode("append").save()
        return observation.get["n"]

    def read(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format=self.FORMAT, **self._subscription(topics))
        )

    def subscribe(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", bytes_per_batch(self.spark) // _MESSAGE_BYTES + 1
        )
        return from_kafka_records(
            reader.load(format=self.FORMAT, **self._subscription(topics))
        )

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }


def to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = transform(
        map_entries("headers"),
        lambda entry: struct(
            entry["key"].alias("key"),
            entry["value"].cast("string").cast("binary").alias("value"),
        ),
    )
    return messages.select(
        lit(topic).alias("topic"),
        col("payload").cast("binary").alias("value"),
        headers.alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the received message schema."""
    headers = transform(
        "headers",
        lambda entry: struct(
            entry["key"], entry["value"].cast("string").try_cast("long")
        ),
    )
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("message_offset"),
        col("timestamp").alias("produced_at"),
        col("value").cast("string").alias("payload"),
        map_from_entries(headers).alias("headers"),
    )
