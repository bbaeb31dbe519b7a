"""Prediction quality reports: departure boards, prediction error and unfulfilled predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from kerbside.functions.numbers import floor_div
from kerbside.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    QUARTER_HOUR,
    micros_between,
    utc_date,
)
from kerbside.operators.joins import join_dimension
from kerbside.operators.quantiles import (
    histogram,
    mean,
    quantile,
    with_cumulative_counts,
)
from kerbside.operators.ranking import top_n_per_group
from kerbside.schemas import ARRIVALS, MISSED_POLL_SECONDS
from kerbside.service.calls import (
    infer_calls,
    is_call,
    is_withdrawn,
    last_reading,
    readings,
    filter_valid_readings,
)
from kerbside.sources.inputs import read_table

HORIZON_STEP_MINUTES = 5
MAX_HORIZON_MINUTES = 30
BOARD_LENGTH = 3
BOARD_LOOKBACK_SECONDS = 300


def measure_accuracy(raw_arrivals: DataFrame) -> DataFrame:
    """Compute error metrics for calls' non-final readings per line and horizon. A positive error means a late bus."""
    # Both sides of the join derive from the same readings, so they reuse one scan of the history and its shuffle.
    deduped = readings(raw_arrivals, "timeToStation")
    final_readings = (
        deduped.groupBy("id")
        .agg(last_reading("lineId").alias("last"))
        .filter(is_call(col("last")))
    )
    prior_readings = join_dimension(
        deduped.filter("timeToStation >= 0"), final_readings, "id", hot=True
    ).filter("timestamp < last.timestamp")
    horizon = (
        floor_div(col("timeToStation"), HORIZON_STEP_MINUTES * MINUTE)
        * HORIZON_STEP_MINUTES
    )
    error = unix_seconds("last.expectedArrival") - unix_seconds("expectedArrival")
    return prior_readings.groupBy(
        col("last.lineId").alias("line_id"),
        least(horizon, lit(MAX_HORIZON_MINUTES)).cast("int").alias("horizon_minutes"),
    ).agg(
        count("*").alias("n_readings"),
        avg(error).alias("bias_seconds"),
        avg(F.abs(error)).alias("mae_seconds"),
        avg((F.abs(error) <= MINUTE).cast("int")).alias("share_within_minute"),
    )


def find_unfulfilled_predictions(raw_arrivals: DataFrame) -> DataFrame:
    """Find predictions that did not result in a call. Those seen in the latest polls still may, so are marked pending."""
    valid_readings = filter_valid_readings(raw_arrivals)
    latest_reading = col("last")
    max_timestamp = valid_readings.select(F.max("timestamp")).scalar()
    outcome = (
        when(is_withdrawn(latest_reading), "withdrawn")
        .when(
            micros_between("last.timestamp", max_timestamp)
            <= MISSED_POLL_SECONDS * MICROS_PER_SECOND,
            "pending",
        )
        .otherwise("vanished")
    )
    return (
        valid_readings.groupBy("id")
        .agg(last_reading("naptanId").alias("last"))
        .filter(~is_call(latest_reading))
        .select(
            col("id").alias("prediction_id"),
            latest_reading["lineId"].alias("line_id"),
            latest_reading["vehicleId"].alias("vehicle_id"),
            latest_reading["naptanId"].alias("naptan_id"),
            latest_reading["timestamp"].alias("last_seen_at"),
            latest_reading["expectedArrival"].alias("expected_arrival"),
            outcome.alias("outcome"),
        )
    )


def rebuild_boards(
    raw_arrivals: DataFrame, max_entries: int = BOARD_LENGTH
) -> DataFrame:
    """Reconstruct each stop's departure board at every quarter hour, using a five-minute lookback window.

    A reading can only affect the next snapshot, so no rows are duplicated and two thirds are filtered out at the scan.
    """
    micros_to_snapshot = pmod(
        -unix_micros("timestamp"), lit(QUARTER_HOUR * MICROS_PER_SECOND)
    )
    latest_reading = col("last")
    candidates = (
        filter_valid_readings(raw_arrivals)
        .filter(micros_to_snapshot < BOARD_LOOKBACK_SECONDS * MICROS_PER_SECOND)
        .groupBy(
            timestamp_micros(unix_micros("timestamp") + micros_to_snapshot).alias(
                "board_at"
            ),
            "id",
        )
        .agg(last_reading("destinationName").alias("last"))
        .filter(
            ~is_withdrawn(latest_reading)
            & (latest_reading["expectedArrival"] >= col("board_at"))
        )
        .selectExpr(
            "board_at",
            "last.naptanId as naptan_id",
            "id as prediction_id",
            "last.lineId as line_id",
            "last.destinationName as destination_name",
            "last.expectedArrival as expected_arrival",
        )
    )
    board_keys = candidates.columns[:2]
    entry_cols = candidates.columns[2:]
    ranked = top_n_per_group(
        candidates,
        board_keys,
        ["expected_arrival", "prediction_id"],
        max_entries,
        "board_place",
    )
    return ranked.select(*board_keys, "board_place", *entry_cols)


def daily_delays(calls: DataFrame) -> DataFrame:
    """Aggregate delay against the first prediction per line and day. Skip single-reading calls, whose delay is unknown."""
    keys = ["line_id", "service_day"]
    revised_calls = calls.filter("was_revised").withColumn(
        "service_day", utc_date("arrived_at")
    )
    return (
        with_cumulative_counts(
            histogram(revised_calls, keys, "delay_seconds"), keys, "delay_seconds"
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_calls"),
            mean("delay_seconds").alias("avg_delay_seconds"),
            quantile("delay_seconds", 90).alias("p90_delay_seconds"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction error per line and forecast horizon."""
    return measure_accuracy(read_table(spark, data_dir, ARRIVALS))


def vanished_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predictions with no inferred arrival."""
    return find_unfulfilled_predictions(read_table(spark, data_dir, ARRIVALS))


def departure_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next three buses on each stop's departure board at every quarter hour."""
    return rebuild_boards(read_table(spark, data_dir, ARRIVALS))


def average_delay_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's daily mean, 90th percentile and maximum delay."""
    return daily_delays(infer_calls(read_table(spark, data_dir, ARRIVALS)))
