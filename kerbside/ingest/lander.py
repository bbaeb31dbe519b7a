"""Consume the topics and write their messages to the landing directory as newline-delimited JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.text import all_non_empty
from kerbside.schemas import MESSAGE_KEY, MESSAGES, TOPICS
from kerbside.sources.deliveries import DeliveryLog
from kerbside.sources.inputs import stream_table
from kerbside.sources.landing import (
    list_files,
    read_numbered_lines,
    read_lines,
    write_lines,
)
from kerbside.sources.scratch import new_folder
from kerbside.sources.streams import start_batches

# About 80 MB of arrival records. A few dozen records per file also works, but the loader then lists millions of files.
RECORDS_PER_FILE = 100_000

# Keep files used for lineage tracing small enough to inspect manually.
RECORDS_PER_TRACED_FILE = 50


def start_landing_stream(
    messages: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes each message exactly once, as one line, to its topic and partition directory.

    Each file holds consecutive offsets and is named after the first. Files roll over after at most `records_per_file`
    lines or when the `every` trigger interval ends. Payloads are not validated; the loader quarantines malformed ones.
    """
    delivery_log = DeliveryLog(messages.sparkSession, f"{checkpoint_dir}/deliveries")

    def write_batch(batch: DataFrame, label: str) -> None:
        delivery_log.record(batch, label)
        lines = delivery_log.first_deliveries(batch, label).selectExpr(
            *MESSAGE_KEY,
            r"replace(replace(payload, '\r', ' '), '\n', ' ') as line_text",
        )
        write_lines(lines, landing_dir, records_per_file)

    filtered = messages.filter(
        col("topic").isin(*TOPICS) & all_non_empty("payload")
    ).select(*MESSAGE_KEY, "payload")
    return start_batches(filtered, write_batch, f"{checkpoint_dir}/progress", every)


def land_topics(
    spark: SparkSession, data_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Land all messages from the three topics and return the lines of the landed files."""
    folder = new_folder(spark, "lander")
    messages = stream_table(spark, data_dir, MESSAGES)
    start_landing_stream(
        messages, f"{folder}/landing", f"{folder}/checkpoint", records_per_file
    ).awaitTermination()
    return read_lines(spark, f"{folder}/landing")


def landing_lineage(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    records_per_file: int = RECORDS_PER_TRACED_FILE,
) -> DataFrame:
    """Land the three topics and trace each line to its source message using only its file name and line number.

    Whitespace-only payloads are dropped, because a blank line has no offset and would shift subsequent offsets.
    Rerunning with the same `folder` lands only new messages.
    """
    folder = folder or new_folder(spark, "lander")
    messages = stream_table(spark, data_dir, MESSAGES).filter(
        col("payload").rlike(r"\S")
    )
    start_landing_stream(
        messages, f"{folder}/landing", f"{folder}/checkpoint", records_per_file
    ).awaitTermination()
    return read_numbered_lines(
        list_files(spark, f"{folder}/landing"), f"{folder}/landing"
    )
