"""Deduplicate redelivered messages, no matter how late the duplicates arrive.

A streaming `dropDuplicates` would keep every message key in state indefinitely and shuffle all copies of a
message to one task. This module deduplicates before the shuffle and tracks each message as one bit in a bitmap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, shiftright

from kerbside.operators.joins import join_dimension, semi_join
from kerbside.schemas import MESSAGE_KEY
from kerbside.sources.store import StateTable

_OFFSET_RANGE_KEY = ["topic", "partition_id", "offset_range"]


def _with_offset_bit(messages: DataFrame) -> DataFrame:
    """Add each message's `offset_range` (a block of 64 offsets) and its `bit` mask within that range."""
    return messages.selectExpr(
        "*",
        "shiftright(message_offset, 6) as offset_range",
        "shiftleft(1L, int(message_offset & 63)) as bit",
    )


class DeliveryLog(StateTable):
    """A state table of the offsets that a consumer received in each batch."""

    def __init__(self, spark: SparkSession, path: str):
        # About a million consecutive offsets share a bucket, so a batch without old messages reads few buckets.
        schema = "topic string, partition_id long, offset_range long, received long"
        super().__init__(
            spark,
            path,
            schema,
            bucket_by=["topic", "partition_id", shiftright("offset_range", 14)],
        )

    def record(self, messages: DataFrame, label: str) -> None:
        self.append(
            _with_offset_bit(messages)
            .groupBy(*_OFFSET_RANGE_KEY)
            .agg(bit_or("bit").alias("received")),
            label,
        )

    def first_deliveries(self, messages: DataFrame, label: str) -> DataFrame:
        """Deduplicate messages already recorded under `label`, dropping any that were seen in an earlier batch."""
        offset_ranges = self.read_label(label).select(_OFFSET_RANGE_KEY)
        previous_deliveries = semi_join(
            self.read_near(offset_ranges, before=label), offset_ranges
        )
        received_bitmaps = previous_deliveries.groupBy(*_OFFSET_RANGE_KEY).agg(
            bit_or("received").alias("received")
        )
        joined_df = join_dimension(
            _with_offset_bit(messages.dropDuplicates(MESSAGE_KEY)),
            received_bitmaps,
            _OFFSET_RANGE_KEY,
            "left",
        )
        return joined_df.filter("coalesce(received, 0) & bit = 0").select(
            messages.columns
        )
