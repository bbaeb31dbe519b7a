"""Passenger wait times at stops: headways within a line and transfers between lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from kerbside.functions.times import HOUR
from kerbside.operators.joins import interval_join, join_dimension
from kerbside.operators.quantiles import mean
from kerbside.operators.sequences import with_previous_row
from kerbside.service.calls import read_calls
from kerbside.sources.scratch import checkpoint


def _calls_per_second(calls: DataFrame, keys: list[str]) -> DataFrame:
    return calls.groupBy(*keys, unix_seconds("arrived_at").alias("second")).agg(
        count("*").alias("n")
    )


def measure_headways(
    calls: DataFrame, max_headway: int = HOUR, bunching_threshold: int = 120
) -> DataFrame:
    """Compute headways per line, direction and stop. Gaps over `max_headway` seconds are excluded as service breaks.

    A passenger arriving at random is more likely to arrive during a long headway, so the mean wait is the sum of
    the squared headways divided by twice their sum. Calls in the same second count as headways of 0.
    """
    keys = ["line_id", "direction", "naptan_id"]
    headway = col("second") - col("previous.second")
    n_simultaneous = F.sum(col("n") - 1)
    n_headways = count(headway) + n_simultaneous
    total_headway = F.sum(zeroifnull(headway))
    return (
        with_previous_row(_calls_per_second(calls, keys), keys, "second", max_headway)
        .groupBy(*keys)
        .agg(
            n_headways.alias("n_headways"),
            try_divide(total_headway, n_headways).alias("avg_headway_seconds"),
            F.max(zeroifnull(headway)).alias("max_headway_seconds"),
            try_divide(F.sum(headway * headway), 2 * total_headway).alias(
                "avg_wait_seconds"
            ),
            (count_if(headway < bunching_threshold) + n_simultaneous).alias(
                "n_bunched"
            ),
        )
        .filter("n_headways > 0")
    )


def measure_transfers(
    calls: DataFrame, min_wait: int = 60, max_wait: int = 1800
) -> DataFrame:
    """Compute waits per stop and line pair for the first connecting bus `min_wait` to `max_wait` seconds later.

    The lookup is inverted: each departure gets the interval of arrival times for which it is the first valid
    connection, starting after the cutoff for its line's previous bus. An interval join then produces each
    connection exactly once, without comparing a call with all later departures.
    """
    keys = ["naptan_id", "line_id"]
    calls_by_second = checkpoint(_calls_per_second(calls, keys))
    departure_time = col("second")
    departures = with_previous_row(calls_by_second, keys, "second", max_wait).select(
        "naptan_id",
        col("line_id").alias("to_line"),
        departure_time.alias("departs"),
        greatest(
            departure_time - max_wait, col("previous.second") - min_wait + 1
        ).alias("serves_from"),
        (departure_time - min_wait).alias("serves_to"),
    )
    arrivals = calls_by_second.withColumnRenamed("line_id", "from_line")
    wait_stats = (
        interval_join(
            arrivals,
            departures,
            ["naptan_id"],
            "second",
            ("serves_from", "serves_to"),
            (8, 64, 512),
        )
        .filter("from_line != to_line")
        .withColumn("wait", col("departs") - col("second"))
        .groupBy("naptan_id", "from_line", "to_line")
        .agg(
            F.sum("n").alias("n_connections"),
            mean("wait").alias("avg_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )
    totals = arrivals.groupBy("naptan_id", "from_line").agg(
        F.sum("n").alias("n_from_calls")
    )
    return join_dimension(wait_stats, totals, ["naptan_id", "from_line"]).select(
        "naptan_id",
        "from_line",
        "to_line",
        "n_connections",
        "n_from_calls",
        "avg_wait_seconds",
        "max_wait_seconds",
    )


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's headway regularity at each stop: mean headway, mean passenger wait and bunching."""
    return measure_headways(read_calls(spark, data_dir))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passenger wait times for transfers between lines at the same stop."""
    return measure_transfers(read_calls(spark, data_dir))
