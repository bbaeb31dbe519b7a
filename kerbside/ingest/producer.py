"""Publish records to their topics in batch or streaming mode."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, from_json
from pyspark.sql.streaming import StreamingQuery

from kerbside.ingest.messages import encode, wire_schema
from kerbside.ingest.responses import (
    arrival_records,
    filter_tracked_lines,
    status_records,
    stop_records,
)
from kerbside.schemas import ARRIVALS, FEEDS, RESPONSES, STATUSES, STOPS, Feed
from kerbside.session import run_concurrently
from kerbside.sources.inputs import read_table, stream_table
from kerbside.sources.scratch import new_folder
from kerbside.sources.streams import start_batches
from kerbside.sources.topics import FolderTopics, Topics

log = logging.getLogger(__name__)


def publish(
    records: DataFrame, feed: Feed, topics: Topics, label: str | None = None
) -> int:
    """Publish records to the feed's topic, then log and return the number sent."""
    n_sent = topics.publish(feed.topic, encode(records, feed), label)
    if n_sent:
        log.info("sent %d records to %s", n_sent, feed.topic)
    else:
        log.warning("no new records were collected for %s", feed.topic)
    return n_sent


def _unpublished_stops(responses: DataFrame, topics: Topics) -> DataFrame:
    """Return each poll's stop records, excluding those published by a previous producer run."""
    published_keys = topics.read([STOPS.topic]).selectExpr(
        "headers.poll_id as sent_poll",
        "get_json_object(payload, '$.naptanId') as sent_stop",
    )
    return stop_records(responses).join(
        published_keys,
        expr("poll_id = sent_poll and naptanId <=> sent_stop"),
        "left_anti",
    )


def start_producer(
    spark: SparkSession,
    data_dir: str,
    topics: Topics,
    checkpoint_dir: str,
    every: str | None = None,
    lines_tracked: int | None = None,
) -> StreamingQuery:
    """Publish stops from the responses in `data_dir`, then start streaming arrivals and statuses.

    Stops rarely change, so they are published only at startup. Restarting with the same checkpoint resumes from
    the first unpublished response. If `lines_tracked` is set, arrivals and stops are limited to the first
    `lines_tracked` lines of each run's listing.
    """

    def apply_line_filter(responses: DataFrame) -> DataFrame:
        if lines_tracked is None:
            return responses
        return filter_tracked_lines(
            responses,
            read_table(responses.sparkSession, data_dir, RESPONSES),
            lines_tracked,
        )

    publish(
        _unpublished_stops(
            apply_line_filter(read_table(spark, data_dir, RESPONSES)), topics
        ),
        STOPS,
        topics,
    )

    def publish_batch(batch: DataFrame, label: str) -> None:
        responses = apply_line_filter(batch)
        records_by_feed = {
            ARRIVALS: arrival_records(responses),
            STATUSES: status_records(responses),
        }
        run_concurrently(
            spark,
            (
                partial(publish, df, feed, topics, label)
                for feed, df in records_by_feed.items()
            ),
        )

    responses = stream_table(spark, data_dir, RESPONSES)
    return start_batches(responses, publish_batch, checkpoint_dir, every)


def count_messages_per_poll(messages: DataFrame) -> DataFrame:
    """Count messages by topic and poll."""
    grouped = messages.groupBy("topic", col("headers.poll_id").alias("poll_id"))
    return grouped.agg(count("*").alias("n_records"))


def _publish_and_read_back(
    records: DataFrame, feed: Feed, header_names: list[str]
) -> DataFrame:
    """Round-trip records through a new folder topic, returning the given headers followed by the decoded fields."""
    spark = records.sparkSession
    topics = FolderTopics(spark, new_folder(spark, "topics"))
    publish(records, feed, topics)
    headers = (
        col("headers")[name].cast(records.schema[name].dataType).alias(name)
        for name in header_names
    )
    decoded = topics.read([feed.topic]).select(
        *headers, from_json("payload", wire_schema(feed)).alias("record")
    )
    return decoded.select(*header_names, "record.*")


def publish_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all captured arrival predictions and return the records read back from the topic."""
    records = arrival_records(read_table(spark, data_dir, RESPONSES))
    return _publish_and_read_back(records, ARRIVALS, ["response_id", "pos"])


def publish_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all captured line statuses and return the records read back from the topic."""
    records = status_records(read_table(spark, data_dir, RESPONSES))
    return _publish_and_read_back(
        records, STATUSES, ["response_id", "line_pos", "status_pos"]
    )


def publish_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each poll's stops and return the records read back from the topic."""
    records = stop_records(read_table(spark, data_dir, RESPONSES))
    return _publish_and_read_back(records, STOPS, ["poll_id"])


def producer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over all captured responses and return message counts by topic and poll."""
    work_dir = new_folder(spark, "producer")
    topics = FolderTopics(spark, f"{work_dir}/topics")
    start_producer(spark, data_dir, topics, f"{work_dir}/checkpoint").awaitTermination()
    return count_messages_per_poll(topics.read())


def replay_raw_tables(
    spark: SparkSession, data_dir: str, topics: Topics, label: str = "replay"
) -> list[int]:
    """Publish every row of the three raw tables to its topic, for example to backfill a new consumer."""
    jobs = (
        partial(publish, read_table(spark, data_dir, feed), feed, topics, label)
        for feed in FEEDS
    )
    return run_concurrently(spark, jobs)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw tables and return the topic and payload of each message."""
    topics = FolderTopics(spark, new_folder(spark, "topics"))
    replay_raw_tables(spark, data_dir, topics)
    return topics.read().select("topic", "payload")
