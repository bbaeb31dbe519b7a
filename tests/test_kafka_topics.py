"""Tests for `KafkaTopics`, using a fake file-backed data source with the Kafka connector's columns."""

from __future__ import annotations

import pickle
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from kerbside.ingest.producer import publish, count_messages_per_poll, start_producer
from kerbside.schemas import STOPS
from kerbside.sources.topics import KafkaTopics
from tests.support import assert_matches_reference_sql, make_df


@pytest.fixture
def topics(spark, tmp_path) -> KafkaTopics:
    # Define the classes locally so that they are pickled by value when sent to tasks.
    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["kafka.bootstrap.servers"])
            self.subscribed = options.get("subscribe", "")

        def write(self, rows):
            records = [
                (row.topic, 0, offset, None, row.value, row.headers)
                for offset, row in enumerate(rows)
            ]
            (self.folder / f"{uuid.uuid4().hex}.records").write_bytes(
                pickle.dumps(records)
            )
            return WriterCommitMessage()

        def read(self, partition):
            for file in self.folder.glob("*.records"):
                yield from (
                    row
                    for row in pickle.loads(file.read_bytes())
                    if row[0] in self.subscribed.split(",")
                )

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return """topic string, partition int, offset long, timestamp timestamp, value binary,
                      headers array<struct<key: string, value: binary>>"""

        def reader(self, schema):
            return FakeKafkaReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(self.options)

    class FakeKafkaTopics(KafkaTopics):
        FORMAT = FakeKafkaDataSource.name()

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaTopics(spark, str(tmp_path))


def test_publish_returns_sent_count(spark, topics):
    assert [
        publish(make_df(spark, STOPS, [{}] * n), STOPS, topics) for n in (3, 0)
    ] == [3, 0]


def test_restarted_producer_sends_each_record_once(
    spark, topics, awkward_data, tmp_path
):
    for _ in range(2):
        start_producer(
            spark, awkward_data, topics, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert_matches_reference_sql(
        count_messages_per_poll(topics.read()), awkward_data, "producer_stream"
    )
