"""Data quality check definitions for each model, and the jobs that run them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.operators.shaping import union_all
from kerbside.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Check,
    find_invalid_values,
    check_freshness,
    rows_with_nulls,
    run_checks,
)
from kerbside.schemas import ARRIVALS, FEEDS, STATUSES, STOPS
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import write_scratch_table, workspace
from kerbside.warehouse.marts import dim_lines, build_mart_models, staging_models
from kerbside.warehouse.staging import (
    read_raw_tables,
    stage_arrivals,
    materialize_staging,
    stg_arrivals,
)


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Check(model, column, UNIQUE), Check(model, column, NOT_NULL)]


ARRIVAL_VALUE_CHECKS = [
    Check("stg_arrivals", "direction", ACCEPTED_VALUES, ("inbound", "outbound")),
    Check("stg_arrivals", "mode_name", ACCEPTED_VALUES, ("bus",)),
]

DECLARED_CHECKS = [
    *_primary_key_checks("stg_arrivals", "trip_id"),
    *ARRIVAL_VALUE_CHECKS,
    *_primary_key_checks("stg_line_status", "line_id"),
    *_primary_key_checks("stg_stoppoints", "naptan_id"),
    *_primary_key_checks("fct_arrivals", "trip_id"),
    *_primary_key_checks("dim_lines", "line_id"),
    Check("dim_lines", "line_name", NOT_NULL),
    *_primary_key_checks("dim_stoppoints", "naptan_id"),
    *_primary_key_checks("busiest_stations", "station_name"),
    *_primary_key_checks("time_to_station", "trip_id"),
    *_primary_key_checks("active_stops", "naptan_id"),
]

# Staged arrival columns that are checked directly or that determine the rows of a checked mart.
CHECKED_ARRIVAL_COLUMNS = "trip_id direction mode_name line_id line_name naptan_id station_name time_to_station".split()

# Raw arrival columns required by staging, the joins and the freshness check.
REQUIRED_ARRIVAL_COLUMNS = ["id", "naptanId", "lineId", "timing_source", "timing_read"]

WARN_AFTER = timedelta(days=2)
ERROR_AFTER = timedelta(days=5)

# Default `as_of` dates for `source_freshness`.
FRESHNESS_DATES = tuple(
    datetime(2026, 3, day, tzinfo=timezone.utc) for day in (12, 14, 17)
)


class QualityError(Exception):
    """Raised when one or more data quality checks fail."""


def raise_on_failed_checks(report_df: DataFrame) -> None:
    """Raise a `QualityError` listing every failed check in the report, if there are any."""
    failed_checks = report_df.filter("not passed").collect()
    if failed_checks:
        messages = sorted(
            f"{row.model}.{row.column_name} {row.check_name}: {row.failures}"
            for row in failed_checks
        )
        raise QualityError(f"{len(failed_checks)} checks failed: {', '.join(messages)}")


def check_source_freshness(
    arrivals_df: DataFrame, statuses_df: DataFrame, as_of: Sequence[datetime]
) -> DataFrame:
    """Check the freshness of raw arrivals and statuses. Stops are exempt because they are sent infrequently."""
    sources = [
        (ARRIVALS, arrivals_df, "timing_source"),
        (STATUSES, statuses_df, "created"),
    ]
    return union_all(
        check_freshness(df, column, as_of, WARN_AFTER, ERROR_AFTER).select(
            lit(feed.name).alias("source_table"), "*"
        )
        for feed, df, column in sources
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run every declared check. Use `raise_on_failed_checks` to turn failures into an error."""
    with workspace(spark) as materialize:
        raw_tables = read_raw_tables(spark, data_dir)
        staged = materialize_staging(raw_tables, materialize, *CHECKED_ARRIVAL_COLUMNS)
        # The marts reference additional columns that no check reads, so fill them with NULL.
        staged = staged._replace(
            arrivals=staged.arrivals.to(
                stage_arrivals(raw_tables.arrivals).schema.toNullable()
            )
        )
        return write_scratch_table(
            run_checks(
                {**staging_models(staged), **build_mart_models(staged, materialize)},
                DECLARED_CHECKS,
            )
        )


def enforce_quality(spark: SparkSession, data_dir: str) -> None:
    """Run every declared check on a data directory, and raise a `QualityError` if any fail."""
    raise_on_failed_checks(quality_report(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = FRESHNESS_DATES
) -> DataFrame:
    """Report the age of the latest raw arrival and status records at each `as_of` time."""
    return check_source_freshness(
        read_table(spark, data_dir, ARRIVALS),
        read_table(spark, data_dir, STATUSES),
        as_of,
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate key values in the raw tables and the line dimension."""
    raw_tables = read_raw_tables(spark, data_dir)
    models = {feed.name: df for feed, df in zip(FEEDS, raw_tables)} | {
        "dim_lines": dim_lines(spark, data_dir)
    }
    key_columns = {
        ARRIVALS.name: "id",
        STATUSES.name: "id",
        STOPS.name: "naptanId",
        "dim_lines": "line_id",
    }
    return find_invalid_values(
        models, [Check(model, column, UNIQUE) for model, column in key_columns.items()]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw arrivals with a NULL in a required column."""
    return rows_with_nulls(
        read_table(spark, data_dir, ARRIVALS), REQUIRED_ARRIVAL_COLUMNS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directions and modes in staged arrivals that are not accepted values."""
    models = {"stg_arrivals": stg_arrivals(spark, data_dir, "direction", "mode_name")}
    return find_invalid_values(models, ARRIVAL_VALUE_CHECKS).drop("model")
