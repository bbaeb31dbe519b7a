"""The arrivals fact table, its two dimensions and four standard reports, all built from the staged tables.

Every arrival is joined to its line's current status, regardless of the arrival's age. For point-in-time
status, see `kerbside.reports.statuses`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbside.functions.times import DAY, minutes_between, period_start
from kerbside.operators.joins import join_dimension
from kerbside.operators.ranking import top_k
from kerbside.schemas import DISRUPTED
from kerbside.session import run_concurrently
from kerbside.sources.scratch import Materializer
from kerbside.warehouse.staging import (
    FeedTables,
    read_raw_tables,
    stage,
    stg_arrivals,
    stg_line_status,
)

REPORT_LENGTH = 10

# Staging model names, in `FeedTables` field order.
STAGING_MODELS = ["stg_arrivals", "stg_line_status", "stg_stoppoints"]
FACT_MODEL = "fct_arrivals"

# Output columns of the three joined models, in order.
ENRICHED_COLUMNS = """
    vehicle_id naptan_id station_name line_id line_name platform_name direction status_severity bearing
    trip_id base_version destination_naptanid destination_name trip_timestamp time_to_station
    current_location towards expected_arrival time_to_live mode_name common_name latitude longitude
""".split()
HEALTH_COLUMNS = """
    vehicle_id naptan_id direction destination_name towards station_name platform_name
    line_id status_severity severity_description reason created_at
""".split()
FACT_COLUMNS = """
    trip_id operation_type vehicle_id station_name platform_name direction destination_name bearing
    timing_source expected_arrival time_to_station status_severity severity_description reason created_at
""".split()
STOP_COLUMNS = ["naptan_id", "common_name", "latitude", "longitude"]


def _status_attributes(statuses: DataFrame) -> DataFrame:
    return statuses.drop("line_name", "mode_name")


def with_status(arrivals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Inner join arrivals to their line's status."""
    return join_dimension(arrivals, _status_attributes(statuses), "line_id", hot=True)


def with_stop_and_status(staged: FeedTables, how: str = "inner") -> DataFrame:
    """Inner join arrivals to their line's status and their stop. Use `how="left"` to keep those with unknown stops."""
    return join_dimension(
        with_status(staged.arrivals, staged.statuses),
        staged.stops,
        "naptan_id",
        how,
        hot=True,
    )


def with_optional_status(arrivals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left join arrivals to their line's status. `line_id` comes from the status, so it is NULL for unmatched rows."""
    status_lookup = _status_attributes(statuses).withColumn(
        "known_line_id", col("line_id")
    )
    joined = join_dimension(arrivals, status_lookup, "line_id", "left", hot=True)
    return joined.drop("line_id").withColumnRenamed("known_line_id", "line_id")


def filter_by_severity(df: DataFrame, severity: int = DISRUPTED) -> DataFrame:
    return df.filter(col("status_severity") == severity)


def minutes_ahead() -> Column:
    """Return the whole minutes from the vehicle's report to its expected arrival."""
    return minutes_between("timing_source", "expected_arrival")


def _preaggregate_arrivals(arrivals: DataFrame, *columns: str) -> DataFrame:
    """Count arrivals by line and the given columns, so that busy lines and stops do not skew downstream joins."""
    return arrivals.groupBy("line_id", *columns).agg(count("*").alias("num_arrivals"))


def enriched_counts(staged: FeedTables, *columns: str, how: str = "inner") -> DataFrame:
    """Count enriched arrivals by line, stop and the given columns."""
    return with_stop_and_status(
        staged._replace(
            arrivals=_preaggregate_arrivals(staged.arrivals, "naptan_id", *columns)
        ),
        how,
    )


def _top_by_arrivals(counts: DataFrame, group_column: str, k: int) -> DataFrame:
    return top_k(
        counts.groupBy(group_column).agg(F.sum("num_arrivals").alias("num_arrivals")),
        "num_arrivals",
        group_column,
        k,
    )


def build_line_dimension(counts: DataFrame) -> DataFrame:
    """Return the distinct lines in the output of `enriched_counts`. A renamed line has one row per name."""
    return counts.select("line_id", "line_name").distinct()


def build_stop_dimension(counts: DataFrame) -> DataFrame:
    """Return the distinct stops in the output of `enriched_counts`."""
    return counts.select(STOP_COLUMNS).distinct()


def rank_stations(
    arrivals: DataFrame, statuses: DataFrame | None = None, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top `k` station names by fact row count. Without `statuses`, `arrivals` must hold those counts."""
    counts = (
        arrivals
        if statuses is None
        else with_status(_preaggregate_arrivals(arrivals, "station_name"), statuses)
    )
    return _top_by_arrivals(counts, "station_name", k)


def rank_stops(counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the `k` stops with the most enriched arrivals."""
    return _top_by_arrivals(counts, "naptan_id", k)


def longest_waits(fact: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the `k` predictions with the longest time to station, in seconds and in whole minutes.

    The values are averages per `trip_id`. The fact table has one row per `trip_id`, so no aggregation is needed.
    """
    waits = fact.select(
        "trip_id",
        col("time_to_station").cast("double").alias("avg_time_to_station_seconds"),
        minutes_ahead().cast("double").alias("avg_time_to_station"),
    )
    return top_k(waits, "avg_time_to_station_seconds", "trip_id", k)


def disrupted_lines(arrivals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return currently disrupted lines that have arrivals. Despite its name, `delay_hour` is the day of the status."""
    lines_with_arrivals = arrivals.select("line_id").distinct()
    disrupted = filter_by_severity(statuses).join(
        lines_with_arrivals, "line_id", "left_semi"
    )
    return disrupted.select(
        period_start("created_at", DAY).alias("delay_hour"), "line_id"
    )


def staging_models(staged: FeedTables) -> dict[str, DataFrame]:
    return dict(zip(STAGING_MODELS, staged))


def build_mart_models(
    staged: FeedTables,
    materialize: Materializer,
    materialize_fact: Materializer = lambda fact: fact,
) -> dict[str, DataFrame]:
    """Build the seven marts, keyed by name. `materialize` eagerly computes and stores the counts shared by five.

    Pass `materialize_fact` to persist the fact table. The longest waits are then computed from the persisted rows.
    """
    name_columns = ["line_name", "station_name"]
    staged_with_stop_flag = staged._replace(
        stops=staged.stops.withColumn("has_stop", lit(True))
    )
    counts = enriched_counts(staged_with_stop_flag, *name_columns, how="left")
    counts = counts.select(
        "line_id", *name_columns, *STOP_COLUMNS, "has_stop", "num_arrivals"
    )
    fact = with_status(staged.arrivals, staged.statuses).select(FACT_COLUMNS)
    counts, fact = run_concurrently(
        fact.sparkSession,
        [partial(materialize, counts), partial(materialize_fact, fact)],
    )
    enriched = counts.filter("has_stop")
    return {
        FACT_MODEL: fact,
        "dim_lines": build_line_dimension(enriched),
        "dim_stoppoints": build_stop_dimension(enriched),
        "busiest_stations": rank_stations(counts),
        "active_stops": rank_stops(enriched),
        "time_to_station": longest_waits(fact),
        "line_delays": disrupted_lines(counts, staged.statuses),
    }


def _read_staged(spark: SparkSession, data_dir: str, *columns: str) -> FeedTables:
    return stage(read_raw_tables(spark, data_dir), "line_id", "naptan_id", *columns)


def read_with_status(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the fact rows with their status and only the requested arrival columns."""
    return with_status(
        stg_arrivals(spark, data_dir, "line_id", *columns),
        stg_line_status(spark, data_dir),
    )


def read_enriched(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the enriched arrivals with their stop, status and only the requested arrival columns."""
    return with_stop_and_status(_read_staged(spark, data_dir, *columns))


def arrivals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged arrivals with their stop's name and coordinates and their line's current severity."""
    return read_enriched(spark, data_dir, *ENRICHED_COLUMNS).select(ENRICHED_COLUMNS)


def line_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged arrival with its line's current status, including arrivals with no matching status."""
    arrivals = stg_arrivals(spark, data_dir, *HEALTH_COLUMNS)
    return with_optional_status(arrivals, stg_line_status(spark, data_dir)).select(
        HEALTH_COLUMNS
    )


def disrupted_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `line_health` to currently disrupted lines."""
    return filter_by_severity(line_health(spark, data_dir))


def fct_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrivals fact table: predictions with their line's current status, including those at unknown stops."""
    return read_with_status(spark, data_dir, *FACT_COLUMNS).select(FACT_COLUMNS)


def minutes_to_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time, in whole minutes, of each prediction in the fact table."""
    columns = ["trip_id", "timing_source", "expected_arrival"]
    return read_with_status(spark, data_dir, *columns).select(
        *columns, minutes_ahead().alias("minutes_to_arrival")
    )


def dim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line dimension."""
    return build_line_dimension(
        enriched_counts(_read_staged(spark, data_dir, "line_name"), "line_name")
    )


def dim_stoppoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stop dimension."""
    return build_stop_dimension(enriched_counts(_read_staged(spark, data_dir)))


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten station names with the most arrivals. Stops that share a name are aggregated together."""
    return rank_stations(
        stg_arrivals(spark, data_dir, "line_id", "station_name"),
        stg_line_status(spark, data_dir),
    )


def active_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stops with the most arrivals."""
    return rank_stops(enriched_counts(_read_staged(spark, data_dir)))


def time_to_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the longest time to station."""
    columns = ["trip_id", "time_to_station", "timing_source", "expected_arrival"]
    return longest_waits(read_with_status(spark, data_dir, *columns))


def line_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently disrupted lines that have arrivals, with the day the status was created."""
    return disrupted_lines(
        stg_arrivals(spark, data_dir, "line_id"), stg_line_status(spark, data_dir)
    )
