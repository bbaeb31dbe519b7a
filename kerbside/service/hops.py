"""Run times for hops (one bus travelling between consecutive stops) and segments (all hops between two stops)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, unix_seconds

from kerbside.operators.joins import join_dimension
from kerbside.operators.quantiles import (
    histogram,
    mean,
    quantile,
    with_cumulative_counts,
)
from kerbside.operators.sequences import with_previous_row
from kerbside.service.calls import read_calls
from kerbside.service.journeys import MAX_HOP_SECONDS, WORKING_KEY
from kerbside.sources.scratch import checkpoint

SEGMENT_KEY = ["from_stop", "to_stop"]


def find_hops(calls: DataFrame) -> DataFrame:
    """Return one row per hop, from `left_at` to `arrived_at`. `call_id` identifies the destination call.

    Calls within the same second do not form a hop, so only the first and last call of each second are kept.
    """
    call = struct("call_id", "naptan_id")
    calls_by_second = calls.groupBy(
        *WORKING_KEY, unix_seconds("arrived_at").alias("second")
    ).agg(F.min(call).alias("first"), F.max(call).alias("last"))
    return (
        with_previous_row(
            calls_by_second, WORKING_KEY, "second", MAX_HOP_SECONDS, carry=["last"]
        )
        .selectExpr(
            "first.call_id",
            "vehicle_id",
            "line_id",
            "previous.last.naptan_id as from_stop",
            "first.naptan_id as to_stop",
            "timestamp_seconds(previous.second) as left_at",
            "timestamp_seconds(second) as arrived_at",
            "second - previous.second as run_seconds",
        )
        .filter("from_stop != to_stop")
    )


def _run_time_histogram(hops: DataFrame) -> DataFrame:
    """Build a cumulative run time histogram with at most 1,800 rows per segment, regardless of hop count."""
    return with_cumulative_counts(
        histogram(hops, SEGMENT_KEY, "run_seconds"), SEGMENT_KEY, "run_seconds"
    )


def describe_segments(hops: DataFrame) -> DataFrame:
    """Compute each segment's hop and line counts, and its mean, median and 90th percentile run time."""
    hops = checkpoint(hops.select(*SEGMENT_KEY, "line_id", "run_seconds"))
    counts = hops.groupBy(*SEGMENT_KEY).agg(
        count("*").alias("n_hops"), count_distinct("line_id").alias("n_lines")
    )
    run_time_stats = (
        _run_time_histogram(hops)
        .groupBy(*SEGMENT_KEY)
        .agg(
            mean("run_seconds").alias("avg_seconds"),
            quantile("run_seconds", 50).alias("median_seconds"),
            quantile("run_seconds", 90).alias("p90_seconds"),
        )
    )
    return counts.join(run_time_stats, SEGMENT_KEY)


def build_segment_graph(hops: DataFrame) -> DataFrame:
    """Return segments as directed edges from `src` to `dst`, with the median run time as `length`."""
    edges = (
        _run_time_histogram(hops).groupBy(*SEGMENT_KEY).agg(quantile("run_seconds", 50))
    )
    return edges.toDF("src", "dst", "length")


def find_slow_hops(
    hops: DataFrame,
    min_hops: int = 5,
    mad_multiplier: int = 5,
    min_excess_seconds: int = 120,
) -> DataFrame:
    """Find hops that exceed their segment's median by more than `mad_multiplier` median absolute deviations (MAD)."""
    hops = checkpoint(hops.drop("left_at"))
    deviations = (
        _run_time_histogram(hops)
        .filter(col("n_total") >= min_hops)
        .withColumn(
            "median_seconds",
            quantile("run_seconds", 50).over(Window.partitionBy(*SEGMENT_KEY)),
        )
        .withColumn("deviation", F.abs(col("run_seconds") - col("median_seconds")))
    )
    baselines = (
        with_cumulative_counts(deviations, SEGMENT_KEY, "deviation")
        .groupBy(*SEGMENT_KEY, "median_seconds")
        .agg(quantile("deviation", 50).alias("spread_seconds"))
    )
    excess = col("run_seconds") - col("median_seconds")
    is_slow = (excess > mad_multiplier * col("spread_seconds")) & (
        excess > min_excess_seconds
    )
    slow_hops = join_dimension(hops, baselines, SEGMENT_KEY, hot=True).filter(is_slow)
    return slow_hops.select(*hops.columns, "median_seconds", "spread_seconds")


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run times between consecutive stops. These segments form the stop network."""
    return describe_segments(find_hops(read_calls(spark, data_dir)))


def slow_hop_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report road incidents, detected as hops with abnormally long run times for their segment."""
    return find_slow_hops(find_hops(read_calls(spark, data_dir)))
