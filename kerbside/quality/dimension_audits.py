"""Audits of dimension anomalies: renamed lines, station name variants and conflicting stop records.

The models match strings exactly and deduplicate to one row per stop. These jobs report the inconsistencies this hides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_distinct,
    desc,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
    year,
)

from kerbside.functions.geo import haversine_distance_m, has_valid_coordinates
from kerbside.functions.text import all_non_empty, all_not_null
from kerbside.functions.times import utc_date
from kerbside.operators.joins import join_dimension
from kerbside.operators.ranking import keep_first
from kerbside.operators.sequences import find_consecutive_runs
from kerbside.schemas import STOPS
from kerbside.sources.inputs import read_table
from kerbside.warehouse.staging import (
    STOP_COLUMN_MAPPING,
    rename,
    stage_stops,
    stg_arrivals,
)


def build_line_name_history(arrivals_df: DataFrame) -> DataFrame:
    """Return each line's names from `valid_from` to `valid_to` (exclusive), using the most frequent name per day."""
    name_counts_df = (
        arrivals_df.filter(
            all_non_empty("line_id", "line_name") & all_not_null("trip_timestamp")
        )
        .groupBy("line_id", utc_date("trip_timestamp").alias("day"), "line_name")
        .count()
    )
    daily_names_df = keep_first(
        name_counts_df, ["line_id", "day"], [desc("count"), "line_name"]
    )
    return find_consecutive_runs(
        daily_names_df, ["line_id"], "day", "line_name", year("day")
    ).selectExpr(
        "line_id",
        "line_name",
        "run_start as valid_from",
        "next_start as valid_to",
        "n_rows as n_days",
    )


def find_station_name_variants(arrivals_df: DataFrame) -> DataFrame:
    """Return station names that differ from a more frequent name only in case, whitespace or Unicode form."""
    normalized_name = trim(regexp_replace("station_name", r"\s+", " "))
    variants_df = (
        arrivals_df.filter(all_non_empty("station_name"))
        .groupBy("station_name")
        .agg(count("*").alias("num_arrivals"))
        .withColumn("station", collate(normalized_name, "UNICODE_CI"))
    )
    stations_df = variants_df.groupBy("station").agg(
        min_by("station_name", struct(-col("num_arrivals"), "station_name")).alias(
            "usual_name"
        ),
        F.sum("num_arrivals").alias("station_arrivals"),
    )
    return (
        join_dimension(variants_df, stations_df, "station")
        .filter("station_name != usual_name")
        .drop("station")
    )


def find_conflicting_stops(raw_stops_df: DataFrame) -> DataFrame:
    """Return stops with conflicting raw records, and those records' maximum distance from the staged position."""
    position = when(has_valid_coordinates(), struct("latitude", "longitude"))
    versions_df = rename(raw_stops_df, STOPS, STOP_COLUMN_MAPPING).distinct()
    staged_df = stage_stops(raw_stops_df).select(
        "naptan_id", position.alias("staged_position")
    )
    return (
        join_dimension(versions_df, staged_df, "naptan_id", hot=True)
        .groupBy("naptan_id")
        .agg(
            count("*").alias("n_versions"),
            count_distinct("common_name").alias("n_names"),
            F.max(haversine_distance_m(position, col("staged_position"))).alias(
                "farthest_m"
            ),
        )
        .filter("n_versions > 1")
    )


def line_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when lines were renamed, which explains why the line dimension can have multiple rows per ID."""
    return build_line_name_history(
        stg_arrivals(spark, data_dir, "line_id", "line_name", "trip_timestamp")
    )


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants that split a station's arrivals in reports, each with its canonical name."""
    return find_station_name_variants(stg_arrivals(spark, data_dir, "station_name"))


def stop_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stops that have conflicting records in the feed."""
    return find_conflicting_stops(read_table(spark, data_dir, STOPS))
