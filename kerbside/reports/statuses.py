"""Line status history and the impact of disruptions on bus delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
)

from kerbside.functions.numbers import floor_div
from kerbside.functions.text import all_not_null
from kerbside.functions.times import DAY, HOUR, MICROS_PER_SECOND
from kerbside.operators.joins import asof_join, join_dimension
from kerbside.operators.sequences import (
    SLICE_COLUMN,
    assign_range_slices,
    find_consecutive_runs,
)
from kerbside.schemas import DISRUPTED, GOOD_SERVICE, STATUSES
from kerbside.service.calls import read_calls
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import checkpoint_all, new_folder
from kerbside.sources.store import StoredTable
from kerbside.warehouse.staging import stage_statuses, stg_arrivals


def status_reports(raw_statuses: DataFrame) -> DataFrame:
    """Select `line_id`, `created_at` and `status_severity` from raw statuses."""
    return raw_statuses.selectExpr(
        "id as line_id", "created as created_at", "statusSeverity as status_severity"
    )


def status_versions(reports: DataFrame) -> DataFrame:
    """Drop incomplete reports and deduplicate by line and `created_at`, keeping the worst (lowest) severity."""
    valid_reports = reports.filter(
        all_not_null("line_id", "created_at", "status_severity")
    )
    return valid_reports.groupBy("line_id", "created_at").agg(
        F.min("status_severity").alias("status_severity")
    )


def severity_runs(reports: DataFrame) -> DataFrame:
    """Group each line's consecutive versions with the same severity into runs. See `find_consecutive_runs`."""
    versions = assign_range_slices(status_versions(reports), "line_id", "created_at")
    return find_consecutive_runs(
        versions, ["line_id"], "created_at", "status_severity", col(SLICE_COLUMN)
    )


def severity_periods(raw_statuses: DataFrame) -> DataFrame:
    """Build each line's SCD Type 2 severity history over [`valid_from`, `valid_to`). `valid_to` is NULL if current."""
    return severity_runs(status_reports(raw_statuses)).selectExpr(
        "line_id",
        "run_start as valid_from",
        "next_start as valid_to",
        "status_severity",
        "n_rows as n_versions",
    )


def with_severity_as_of(
    df: DataFrame, raw_statuses: DataFrame, time_col: str
) -> DataFrame:
    """Add the `status_severity` of each row's line as of `time_col`, along with its `valid_from`."""
    periods = severity_periods(raw_statuses).select(
        "line_id", "status_severity", "valid_from"
    )
    return asof_join(*checkpoint_all(df, periods), "line_id", time_col, "valid_from")


def _split_spans_by_period(spans: DataFrame, period_seconds: int) -> DataFrame:
    """Split [`start`, `end`) spans, in epoch microseconds, into one row per `period` of `period_seconds`."""
    period_us = period_seconds * MICROS_PER_SECOND
    start = col("start")
    end = col("end")
    period = col("period")
    exploded = spans.withColumn(
        "period",
        explode(sequence(floor_div(start, period_us), floor_div(end - 1, period_us))),
    )
    return exploded.withColumns(
        {
            "start": greatest(start, period * period_us),
            "end": least(end, (period + 1) * period_us),
        }
    )


def disruption_by_hour(periods: DataFrame, default_end: Column) -> DataFrame:
    """Sum the disrupted time per line and hour. Open-ended periods are closed at `default_end`."""
    spans = (
        periods.filter(col("status_severity") == DISRUPTED)
        .select(
            "line_id",
            unix_micros("valid_from").alias("start"),
            unix_micros(coalesce("valid_to", default_end)).alias("end"),
        )
        .filter("start < end")
    )
    # Split by day first to bound the size of the hour arrays, however long a period is.
    return (
        _split_spans_by_period(_split_spans_by_period(spans, DAY), HOUR)
        .groupBy("line_id", timestamp_seconds(col("period") * HOUR).alias("hour_start"))
        .agg(
            (F.sum(col("end") - col("start")) / MICROS_PER_SECOND).alias(
                "disrupted_seconds"
            ),
            count("*").alias("n_periods"),
        )
    )


def with_historical_and_current_severity(
    arrivals: DataFrame, raw_statuses: DataFrame
) -> DataFrame:
    """Enrich each staged arrival with its line's point-in-time and current severity."""
    columns = ["trip_id", "line_id", "trip_timestamp"]
    historical = with_severity_as_of(
        arrivals.select(columns), raw_statuses, "trip_timestamp"
    )
    current = stage_statuses(raw_statuses).selectExpr(
        "line_id", "status_severity as severity_now"
    )
    return join_dimension(historical, current, "line_id", "left", hot=True).selectExpr(
        *columns,
        "status_severity as severity_then",
        "valid_from as status_since",
        "severity_now",
    )


def delays_by_severity(calls: DataFrame, raw_statuses: DataFrame) -> DataFrame:
    """Compute the mean delay per line and severity at call time, alongside the line's good-service baseline."""
    delays = calls.filter("was_revised").select(
        "line_id", "naptan_id", "arrived_at", "delay_seconds"
    )
    good_service_delay = when(
        col("status_severity") == GOOD_SERVICE, col("avg_delay_seconds")
    )
    return (
        with_severity_as_of(delays, raw_statuses, "arrived_at")
        .filter(all_not_null("status_severity"))
        .groupBy("line_id", "status_severity")
        .agg(
            count("*").alias("n_calls"),
            count_distinct("naptan_id").alias("n_stops"),
            avg("delay_seconds").alias("avg_delay_seconds"),
        )
        .withColumn(
            "good_delay_seconds",
            F.max(good_service_delay).over(Window.partitionBy("line_id")),
        )
    )


def line_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse repeated status polls into validity periods, write them and return the stored table."""
    periods = severity_periods(read_table(spark, data_dir, STATUSES))
    history = StoredTable(
        spark, output_dir or new_folder(spark, "status-history"), periods.schema
    )
    history.replace(periods)
    return history.read()


def hourly_line_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the disrupted time per line and hour, up to the latest status timestamp across all lines."""
    raw_statuses = read_table(spark, data_dir, STATUSES)
    return disruption_by_hour(
        severity_periods(raw_statuses), raw_statuses.select(F.max("created")).scalar()
    )


def arrivals_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged arrival with its line's point-in-time and current severity."""
    arrivals = stg_arrivals(spark, data_dir, "trip_id", "line_id", "trip_timestamp")
    return with_historical_and_current_severity(
        arrivals, read_table(spark, data_dir, STATUSES)
    )


def disruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's delays by severity, compared with its delays under good service."""
    return delays_by_severity(
        read_calls(spark, data_dir), read_table(spark, data_dir, STATUSES)
    )
