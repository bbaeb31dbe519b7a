"""Approximate aggregates over the raw history using mergeable sketches. Each scans once and shuffles only sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from kerbside.functions.text import empty_to_null, all_non_empty, all_not_null
from kerbside.functions.times import DAY, HOUR, period_start, utc_date
from kerbside.schemas import ARRIVALS
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import new_folder
from kerbside.sources.store import StoredTable

# HyperLogLog sketches with 2**13 registers: at most 8 KB each, with a standard error of about 1.2%.
HLL_PRECISION = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, a frequent-items sketch has a count error below 0.05% of the total row count.
FREQUENT_ITEM_COUNTERS = 8192
_MERGE_GROUPS = 64


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(empty_to_null(column), HLL_PRECISION)


def _merged_estimate(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))


def estimate_activity(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct predictions, vehicles and stops per hour, merging the sketches for daily and overall counts."""
    metrics = {"n_predictions": "id", "n_vehicles": "vehicleId", "n_stops": "naptanId"}
    hourly_df = (
        raw_df.filter(all_not_null("timestamp"))
        .groupBy(period_start("timestamp", HOUR).alias("hour"))
        .agg(
            count("*").alias("n_rows"),
            *(_distinct_sketch(column).alias(name) for name, column in metrics.items()),
        )
        .withColumns(
            {"day": period_start("hour", DAY), "all": lit(None).cast("timestamp")}
        )
    )
    return (
        hourly_df.unpivot(
            ["n_rows", *metrics], ["hour", "day", "all"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(_merged_estimate(name).alias(name) for name in metrics),
        )
    )


def estimate_wait_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of all predicted wait times per line."""
    quantiles = percentile_approx("timeToStation", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        raw_df.filter(all_not_null("timeToStation"))
        .groupBy(col("lineId").alias("line_id"))
        .agg(count("*").alias("n_rows"), quantiles.alias("at"))
        .selectExpr(
            "line_id",
            "n_rows",
            "at[0] as p50_seconds",
            "at[1] as p90_seconds",
            "at[2] as p99_seconds",
        )
    )


def estimate_frequent_stations(
    raw_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return station names that account for at least `min_share` of rows. Names just below it may be included.

    Sketches are merged in two stages so that no single task has to read a sketch from every scan task.
    """
    threshold = 0.9 * min_share
    partial_sketches_df = (
        raw_df.filter(all_non_empty("stationName"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("n"),
            expr(
                f"approx_top_k_accumulate(stationName, {FREQUENT_ITEM_COUNTERS}) as sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail on an untyped sketch.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("n").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS}) as sketch"),
    )
    top_k_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)})) as (station_name, estimated_rows)",
        "total_rows",
    )
    return top_k_df.filter(col("estimated_rows") >= threshold * col("total_rows"))


class VehicleSketches(StoredTable):
    """A table of vehicle HLL sketches per station and day. Sketches for the same day are merged across loads."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "station_name string, feed_day date, vehicles binary"
        )

    def add(self, raw_df: DataFrame, label: str | None = None) -> None:
        """Append daily sketches of raw arrivals. Reprocessing the same rows does not change the estimates."""
        daily_groups = raw_df.filter(
            all_not_null("timestamp") & all_non_empty("stationName", "vehicleId")
        ).groupBy(
            col("stationName").alias("station_name"),
            utc_date("timestamp").alias("feed_day"),
        )
        self.append(
            daily_groups.agg(_distinct_sketch("vehicleId").alias("vehicles")), label
        )

    def rolling_week(self) -> DataFrame:
        """Estimate distinct vehicles per station for each day with data and its trailing seven-day window."""
        is_current_day = col("age") == 0
        return (
            self.read()
            .withColumn("age", explode(sequence(lit(0), lit(6))))
            .groupBy("station_name", date_add("feed_day", "age").alias("feed_day"))
            .agg(
                bool_or(is_current_day).alias("has_rows"),
                bit_count(bit_or(expr("shiftleft(1, age)"))).alias("n_days"),
                _merged_estimate(when(is_current_day, col("vehicles"))).alias(
                    "vehicles_1d"
                ),
                _merged_estimate("vehicles").alias("vehicles_7d"),
            )
            .filter("has_rows")
            .drop("has_rows")
        )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct predictions, vehicles and stops per hour, per day and overall."""
    return estimate_activity(read_table(spark, data_dir, ARRIVALS))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of predicted wait times per line."""
    return estimate_wait_quantiles(read_table(spark, data_dir, ARRIVALS))


def approx_frequent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent station names in the raw feed, with estimated counts."""
    return estimate_frequent_stations(read_table(spark, data_dir, ARRIVALS))


def approx_rolling_vehicles(
    spark: SparkSession, data_dir: str, sketches_dir: str | None = None
) -> DataFrame:
    """Store daily vehicle sketches and estimate each station's daily and weekly vehicle counts from them alone."""
    sketches = VehicleSketches(
        spark, sketches_dir or new_folder(spark, "vehicle-summaries")
    )
    sketches.add(read_table(spark, data_dir, ARRIVALS))
    return sketches.rolling_week()
