"""Audits of topics and landed files: rejected lines, and missing or duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_and, col, count, count_if, expr

from kerbside.functions.numbers import floor_div
from kerbside.functions.text import empty_to_null
from kerbside.ingest.messages import decode
from kerbside.operators.sequences import with_running_total, find_consecutive_runs
from kerbside.operators.shaping import union_all
from kerbside.schemas import FEEDS, LANDED_FILES, MESSAGE_KEY, MESSAGES
from kerbside.sources.inputs import read_table
from kerbside.sources.landing import explode_file_lines, non_blank_lines
from kerbside.sources.scratch import checkpoint, new_folder
from kerbside.sources.store import StoredTable

OFFSETS_PER_SLICE = 1_000_000


def find_rejected_lines(files_df: DataFrame) -> DataFrame:
    """Return the lines of archived files that do not match their topic's schema, with the rejection reason."""
    return union_all(
        decode(
            explode_file_lines(files_df.filter(col("topic") == feed.topic)),
            "line_text",
            feed.schema,
        )
        .filter("problem is not null")
        .select("file_path", "line_no", "topic", "problem", "field_name", "line_text")
        for feed in FEEDS
    )


def find_offset_gaps_and_overlaps(
    files_df: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Return the offset ranges covered by no file (gaps) or by multiple files (overlaps).

    Uses a sweep line to avoid enumerating offsets. Each file emits +1 at its first offset and -1 after its
    last, and the running total of these deltas is the number of covering files up to the next boundary.
    """
    partition_keys = ["topic", "partition_id"]
    deltas_df = checkpoint(
        files_df.withColumn(
            "end_offset", col("start_offset") + array_size(non_blank_lines("file_text"))
        )
        .selectExpr(
            *partition_keys,
            "stack(2, start_offset, 1, end_offset, -1) as (offset, step)",
        )
        .groupBy(*partition_keys, "offset")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    slice_id = floor_div(col("offset"), offsets_per_slice)
    coverage_df = with_running_total(
        deltas_df, partition_keys, "offset", "step", slice_id, "depth"
    ).withColumn(
        "finding",
        expr("case depth when 0 then 'gap' when 1 then 'sound' else 'overlap' end"),
    )
    return (
        find_consecutive_runs(
            coverage_df, partition_keys, "offset", "finding", slice_id
        )
        .filter("finding != 'sound' and next_start is not null")
        .selectExpr(
            *partition_keys,
            "run_start as first_offset",
            "next_start - 1 as last_offset",
            "finding",
            "next_start - run_start as n_offsets",
        )
    )


def count_deliveries(messages_df: DataFrame) -> DataFrame:
    """Return each topic partition's offset range and counts of redelivered, empty and missing messages."""
    deduplicated_df = messages_df.groupBy(*MESSAGE_KEY).agg(
        count("*").alias("n_deliveries"),
        bool_and(empty_to_null("payload").isNull()).alias("is_empty"),
    )
    partition_stats_df = deduplicated_df.groupBy("topic", "partition_id").agg(
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        count("*").alias("n_messages"),
        F.sum(col("n_deliveries") - 1).alias("n_redeliveries"),
        count_if("is_empty").alias("n_empty"),
    )
    return partition_stats_df.withColumn(
        "n_missing", expr("last_offset - first_offset + 1 - n_messages")
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer deliveries per topic partition, to distinguish data loss in the topics from loss in landing."""
    return count_deliveries(read_table(spark, data_dir, MESSAGES))


def landing_rejects(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write all landed lines that cannot be loaded to a quarantine table, and return that table."""
    rejected_df = find_rejected_lines(read_table(spark, data_dir, LANDED_FILES))
    quarantine = StoredTable(
        spark, quarantine_dir or new_folder(spark, "quarantine"), rejected_df.schema
    )
    quarantine.replace(rejected_df)
    return quarantine.read()


def landing_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges that are missing from or duplicated in the landed files."""
    return find_offset_gaps_and_overlaps(read_table(spark, data_dir, LANDED_FILES))
