"""Arrival aggregates by station, line and map cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping,
    when,
)

from kerbside.functions.geo import has_valid_coordinates
from kerbside.functions.text import empty_to_null, all_non_empty, all_not_null
from kerbside.functions.times import HOUR, period_start, utc_hour_of_day
from kerbside.schemas import DISRUPTED
from kerbside.warehouse.marts import minutes_ahead, read_enriched, read_with_status
from kerbside.warehouse.staging import stg_arrivals

CELLS_PER_DEGREE = 100


def hourly_congestion(fact_df: DataFrame) -> DataFrame:
    """Compute the ratio of each station's hourly arrivals to its hourly mean, excluding hours with no arrivals."""
    hourly_df = (
        fact_df.filter(all_not_null("expected_arrival") & all_non_empty("station_name"))
        .groupBy(
            "station_name", period_start("expected_arrival", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("num_arrivals"),
            count_distinct(empty_to_null("vehicle_id")).alias("n_vehicles"),
        )
    )
    avg_hourly_arrivals = avg("num_arrivals").over(Window.partitionBy("station_name"))
    return hourly_df.withColumn(
        "congestion_index", col("num_arrivals") / avg_hourly_arrivals
    )


def roll_up_waits(arrivals_df: DataFrame) -> DataFrame:
    """Roll up mean wait times by line, direction and hour of day. `grain` distinguishes subtotals from NULL groups."""
    grain = (
        when(grouping("line_id") == 1, "all")
        .when(grouping("direction") == 1, "line")
        .when(grouping("hour_of_day") == 1, "direction")
        .otherwise("hour")
    )
    group_keys = ["line_id", "direction", "hour_of_day"]
    return (
        arrivals_df.withColumns(
            {
                "hour_of_day": utc_hour_of_day("trip_timestamp"),
                "minutes": minutes_ahead(),
            }
        )
        .rollup(*group_keys)
        .agg(
            grain.alias("grain"),
            count("*").alias("num_arrivals"),
            avg("time_to_station").alias("avg_seconds"),
            avg("minutes").alias("avg_minutes"),
        )
        .select("grain", *group_keys, "num_arrivals", "avg_seconds", "avg_minutes")
    )


def count_by_map_cell(
    enriched_df: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count arrivals with valid coordinates per map cell and hour of day."""
    return (
        enriched_df.filter(all_not_null("expected_arrival") & has_valid_coordinates())
        .groupBy(
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
            utc_hour_of_day("expected_arrival").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("num_arrivals"),
            count_distinct("naptan_id").alias("n_stops"),
            count_distinct("line_id").alias("n_lines"),
            count_if(col("status_severity") == DISRUPTED).alias("n_disrupted"),
        )
    )


def station_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's hourly arrivals relative to its own hourly average."""
    return hourly_congestion(
        read_with_status(
            spark, data_dir, "station_name", "vehicle_id", "expected_arrival"
        )
    )


def line_wait_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean time to station per line, direction and hour of day, with subtotals."""
    columns = [
        "line_id",
        "direction",
        "trip_timestamp",
        "time_to_station",
        "timing_source",
        "expected_arrival",
    ]
    return roll_up_waits(stg_arrivals(spark, data_dir, *columns))


def arrival_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per 0.01-degree grid cell and hour of day, for a heat map."""
    return count_by_map_cell(read_enriched(spark, data_dir, "expected_arrival"))
