"""Derive readings and stop calls, the inputs to all service reports.

The feed has no arrival events. It repeats or revises a prediction on each poll until the prediction drops out.
A *reading* is a snapshot of one prediction in one poll. A *call* (an arrival at a stop) is inferred when the latest
reading is not withdrawn and expects the bus within five minutes. The last predicted time is used as the arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, unix_micros, unix_seconds

from kerbside.functions.text import all_non_empty, null_to_empty, all_not_null
from kerbside.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    truncate_to_second,
)
from kerbside.operators.ranking import keep_first
from kerbside.schemas import ARRIVALS, WITHDRAWN
from kerbside.sources.inputs import read_table

CALL_HORIZON_SECONDS = 300

# Sort order for deduplicating raw rows with the same id and timestamp. The first row is kept.
READING_ORDER = [
    "expectedArrival",
    "operationType",
    "vehicleId",
    "lineId",
    "naptanId",
    "direction",
    "tripId",
    "timeToStation",
    "destinationName",
]


def reading_order(last_col: str) -> list[str]:
    """Return `READING_ORDER` up to and including `last_col`. Later tie-breakers cannot affect these columns' values."""
    return READING_ORDER[: READING_ORDER.index(last_col) + 1]


def filter_valid_readings(raw_arrivals: DataFrame) -> DataFrame:
    """Keep the raw rows that have all the fields required for a reading."""
    return raw_arrivals.filter(
        all_not_null("id", "timestamp", "expectedArrival")
        & all_non_empty("vehicleId", "lineId", "naptanId")
    )


def readings(raw_arrivals: DataFrame, last_col: str = "destinationName") -> DataFrame:
    """Deduplicate valid rows by `id` and `timestamp`, keeping the `READING_ORDER` columns through `last_col`."""
    order_by = reading_order(last_col)
    return keep_first(
        filter_valid_readings(raw_arrivals), ["id", "timestamp"], order_by
    ).select("id", "timestamp", *order_by)


def last_reading(last_col: str) -> Column:
    """Return an aggregate expression that selects the latest reading from valid rows, as a struct."""
    return F.min(
        struct(-unix_micros("timestamp"), "timestamp", *reading_order(last_col))
    )


def is_withdrawn(reading: Column) -> Column:
    return reading["operationType"].eqNullSafe(WITHDRAWN)


def is_call(latest_reading: Column) -> Column:
    """Return whether a prediction's latest reading implies an arrival."""
    lead_time = micros_between(
        latest_reading["timestamp"], latest_reading["expectedArrival"]
    )
    return ~is_withdrawn(latest_reading) & (
        lead_time <= CALL_HORIZON_SECONDS * MICROS_PER_SECOND
    )


def infer_calls(raw_arrivals: DataFrame) -> DataFrame:
    """Return one row per inferred call. `was_revised` flags calls with multiple readings; `first_reading` is a struct.

    This is a single aggregation, so even a heavily skewed id is partially aggregated before the shuffle, and the
    optimiser prunes any aggregates that a report does not use. Only `n_readings` needs a second shuffle.
    """
    predictions = (
        filter_valid_readings(raw_arrivals)
        .groupBy("id")
        .agg(
            last_reading("tripId").alias("last"),
            F.min(struct("timestamp", "expectedArrival")).alias("first"),
            F.min(struct("timestamp", *reading_order("timeToStation"))).alias(
                "first_reading"
            ),
            count_distinct("timestamp").alias("n_readings"),
        )
    )
    return predictions.filter(is_call(col("last"))).select(
        col("id").alias("call_id"),
        col("last.vehicleId").alias("vehicle_id"),
        col("last.lineId").alias("line_id"),
        col("last.naptanId").alias("naptan_id"),
        null_to_empty("last.direction").alias("direction"),
        null_to_empty("last.tripId").alias("journey_no"),
        truncate_to_second("last.expectedArrival").alias("arrived_at"),
        col("first.timestamp").alias("first_seen_at"),
        (
            unix_seconds("last.expectedArrival") - unix_seconds("first.expectedArrival")
        ).alias("delay_seconds"),
        "n_readings",
        (col("first.timestamp") < col("last.timestamp")).alias("was_revised"),
        "first_reading",
    )


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_calls(read_table(spark, data_dir, ARRIVALS))


def stop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each call's arrival time and its delay relative to the first prediction."""
    return read_calls(spark, data_dir).drop("was_revised", "first_reading")
