"""Explicit schemas for the three feeds and their ingestion tables.

The library never infers a schema. Field names and order match the wire format; field order also
determines tie-breaking when staging deduplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """An input table, defined by its name in the data directory and its schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True, eq=False)
class Feed(Table):
    """A raw table and its source topic. Loads append to history tables and overwrite snapshot tables."""

    topic: str
    is_history: bool


ARRIVALS = Feed(
    name="arrivals_native",
    topic="arrivals",
    is_history=True,
    schema=_build_schema(
        id=TEXT,
        operationType=INTEGER,
        vehicleId=TEXT,
        naptanId=TEXT,
        stationName=TEXT,
        lineId=TEXT,
        lineName=TEXT,
        platformName=TEXT,
        direction=TEXT,
        bearing=TEXT,
        tripId=TEXT,
        baseVersion=TEXT,
        destinationNaptanId=TEXT,
        destinationName=TEXT,
        timestamp=TIME,
        timeToStation=INTEGER,
        currentLocation=TEXT,
        towards=TEXT,
        expectedArrival=TIME,
        timeToLive=TIME,
        modeName=TEXT,
        timing_source=TIME,
        timing_insert=TIME,
        timing_read=TIME,
        timing_sent=TIME,
        timing_received=TIME,
    ),
)

STATUSES = Feed(
    name="line_status_native",
    topic="line-status",
    is_history=False,
    schema=_build_schema(
        id=TEXT,
        name=TEXT,
        modeName=TEXT,
        statusSeverity=INTEGER,
        statusSeverityDescription=TEXT,
        reason=TEXT,
        created=TIME,
    ),
)

STOPS = Feed(
    name="stoppoints_dim",
    topic="stoppoints",
    is_history=False,
    schema=_build_schema(
        naptanId=TEXT, commonName=TEXT, lat=NUMBER, lon=NUMBER, placeType=TEXT
    ),
)

FEEDS = (ARRIVALS, STATUSES, STOPS)
TOPICS = tuple(feed.topic for feed in FEEDS)

# One row per request to the upstream service, with the response body.
RESPONSES = Table(
    name="feed_responses",
    schema=_build_schema(
        response_id=INTEGER,
        run_id=INTEGER,
        poll_id=INTEGER,
        feed=TEXT,
        request_seq=IntegerType(),
        line_id=TEXT,
        fetched_at=TIME,
        status_code=IntegerType(),
        body=TEXT,
    ),
)

# One row per message delivery. MESSAGE_KEY identifies the message across redeliveries.
MESSAGE_KEY = ["topic", "partition_id", "message_offset"]
MESSAGES = Table(
    name="topic_messages",
    schema=_build_schema(
        topic=TEXT,
        partition_id=INTEGER,
        message_offset=INTEGER,
        produced_at=TIME,
        payload=TEXT,
    ),
)

# A landing directory stored as a table, with one row per newline-delimited JSON file.
LANDED_FILES = Table(
    name="landed_files",
    schema=_build_schema(
        file_path=TEXT,
        topic=TEXT,
        partition_id=INTEGER,
        start_offset=INTEGER,
        landed_at=TIME,
        file_text=TEXT,
    ),
)

# Codes used by the feed: an operationType and two statusSeverity values.
WITHDRAWN = 2
DISRUPTED = 0
GOOD_SERVICE = 10

# Default reason for a status sent without one.
NO_REASON = "No disruptions"

# The poller waits 200 seconds between polls, so a gap of more than twice that indicates a missed poll.
MISSED_POLL_SECONDS = 400
