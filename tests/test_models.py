"""Tests for staging models, marts and data quality checks on a small dataset with hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, raise_error

from kerbside.plans.release import MartReleases, publish_marts
from kerbside.quality import suite
from kerbside.quality.checks import (
    NOT_NULL,
    UNIQUE,
    Check,
    ColumnTypeError,
    check_freshness,
    run_checks,
)
from kerbside.quality.dimension_audits import find_station_name_variants
from kerbside.schemas import ARRIVALS, STATUSES, STOPS
from kerbside.sources.inputs import read_table
from kerbside.warehouse import marts, staging
from tests.support import assert_rows, timestamp_at, make_df, write_tables

SECONDS_PER_DAY = 86400
COLUMNS = "id naptanId stationName lineId lineName platformName direction timing_read timing_source expectedArrival"
PREDICTIONS = [
    (
        60,
        "a",
        "S1",
        "Oak",
        "L1",
        "One",
        "A",
        "inbound",
        timestamp_at(300),
        timestamp_at(300),
        timestamp_at(360),
    ),
    (
        119,
        "a",
        "S1",
        "Oak",
        "L1",
        "One",
        "A",
        "inbound",
        timestamp_at(0),
        timestamp_at(50),
        timestamp_at(169),
    ),
    (
        30,
        "b",
        "S2",
        "Oak",
        "L1",
        "One",
        "",
        "outbound",
        None,
        timestamp_at(50),
        timestamp_at(-40),
    ),
    (
        900,
        "b",
        "S2",
        "Oak",
        "L1",
        "One",
        "B",
        "outbound",
        timestamp_at(-3600),
        timestamp_at(-3600),
        timestamp_at(-2700),
    ),
    (
        300,
        "c",
        "S9",
        "Elm",
        "L2",
        "Two",
        None,
        "",
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(300),
    ),
    (
        600,
        "d",
        "S1",
        "Oak",
        "L9",
        "Nine",
        "A",
        None,
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(600),
    ),
    (
        0,
        "e",
        "S1",
        "Oak",
        "L1",
        "Uno",
        "A",
        "inbound",
        timestamp_at(0),
        None,
        timestamp_at(60),
    ),
]
STATUS_REPORTS = [
    ("L1", 10, timestamp_at(0)),
    ("L1", 9, timestamp_at(2 * SECONDS_PER_DAY - 1800)),
    ("L1", 0, timestamp_at(2 * SECONDS_PER_DAY - 1800)),
    ("L2", 0, timestamp_at(0)),
    ("L2", 10, timestamp_at(SECONDS_PER_DAY)),
    ("L2", 6, None),
    ("L3", 0, timestamp_at(SECONDS_PER_DAY)),
]
STATION_LOCATIONS = [("S1", "Oak", 51.5, -0.125)] * 2 + [
    ("S2", "Oak", 51.5, -0.25),
    ("S3", "Ash", 51.25, 0.0),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        {
            ARRIVALS: [
                dict(zip(["timeToStation", *COLUMNS.split()], row), modeName="bus")
                for row in PREDICTIONS
            ],
            STATUSES: [
                dict(zip(["id", "statusSeverity", "created"], row))
                for row in STATUS_REPORTS
            ],
            STOPS: [dict(zip(STOPS.columns, row)) for row in STATION_LOCATIONS],
        },
    )


def test_stg_arrivals_keeps_earliest_read_and_fills_only_null_platforms(spark, data):
    staged_df = staging.stg_arrivals(spark, data).select(
        "trip_id", "time_to_station", "platform_name"
    )
    assert_rows(
        staged_df,
        [
            ("a", 119, "A"),
            ("b", 30, ""),
            ("c", 300, "other"),
            ("d", 600, "A"),
            ("e", 0, "A"),
        ],
    )


def test_stg_line_status_keeps_latest_and_breaks_ties_by_worst_severity(spark, data):
    staged_df = staging.stg_line_status(spark, data).select(
        "line_id", "status_severity"
    )
    assert_rows(staged_df, [("L1", 0), ("L2", 10), ("L3", 0)])


@pytest.mark.parametrize(
    "columns",
    [
        ("trip_id",),
        ("line_id", "station_name"),
        ("base_version", "platform_name"),
        ("timing_received",),
    ],
)
def test_column_pruning_does_not_change_staging_results(spark, awkward_data, columns):
    raw_df = read_table(spark, awkward_data, ARRIVALS)
    pruned_df = staging.stage_arrivals(raw_df.repartition(5), *columns)
    assert_rows(
        pruned_df.select(*columns), staging.stage_arrivals(raw_df).select(*columns)
    )


def test_mart_joins_drop_only_expected_arrivals(spark, data):
    assert_rows(
        marts.arrivals_enriched(spark, data).select("trip_id"), [("a",), ("b",), ("e",)]
    )
    assert_rows(
        marts.fct_arrivals(spark, data).select("trip_id"),
        [("a",), ("b",), ("c",), ("e",)],
    )
    assert_rows(
        marts.line_health(spark, data).select("line_id"),
        [("L1",), ("L1",), ("L1",), ("L2",), (None,)],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (marts.busiest_stations, [("Oak", 3), ("Elm", 1)]),
        (marts.active_stops, [("S1", 2), ("S2", 1)]),
        (
            marts.time_to_station,
            [("c", 300.0, 5.0), ("a", 119.0, 1.0), ("b", 30.0, -1.0), ("e", 0.0, None)],
        ),
        (marts.line_delays, [(timestamp_at(SECONDS_PER_DAY), "L1")]),
        (marts.dim_lines, [("L1", "One"), ("L1", "Uno")]),
        (
            marts.dim_stoppoints,
            [("S1", "Oak", 51.5, -0.125), ("S2", "Oak", 51.5, -0.25)],
        ),
        (suite.check_accepted_values, [("direction", "", 1)]),
    ],
)
def test_reports_return_expected_rows(spark, data, job, expected):
    assert_rows(job(spark, data), expected)


def test_failed_checks_are_all_reported_and_raise_quality_error(spark, data):
    report_df = suite.quality_report(spark, data).checkpoint()
    assert report_df.count() == 21
    expected_message = "2 checks failed: dim_lines.line_id unique: 1, stg_arrivals.direction accepted_values: 1"
    with pytest.raises(suite.QualityError, match=expected_message):
        suite.raise_on_failed_checks(report_df)
    suite.raise_on_failed_checks(report_df.filter("model = 'fct_arrivals'"))


def test_unique_counts_values_and_not_null_counts_rows(spark):
    df = make_df(
        spark,
        "key string",
        [("a",), ("a",), ("a",), ("",), ("",), (None,), (None,), (None,), ("A",)],
    )
    report_df = run_checks(
        {"m": df}, [Check("m", "key", UNIQUE), Check("m", "key", NOT_NULL)]
    )
    assert_rows(
        report_df,
        [("m", "key", "unique", 2, False), ("m", "key", "not_null", 3, False)],
    )


def test_freshness_status_changes_when_threshold_is_exceeded(spark):
    ages = [
        -1.5,
        2 * SECONDS_PER_DAY + 0.9,
        2 * SECONDS_PER_DAY + 1,
        5 * SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY + 1,
    ]
    df = make_df(
        spark, "seen timestamp", [(timestamp_at(-50),), (timestamp_at(0),), (None,)]
    )
    freshness_df = check_freshness(
        df,
        "seen",
        [timestamp_at(age) for age in ages],
        timedelta(days=2),
        timedelta(days=5),
    )
    assert_rows(
        freshness_df.select("age_seconds", "freshness"),
        [
            (-1, "pass"),
            (2 * SECONDS_PER_DAY, "pass"),
            (2 * SECONDS_PER_DAY + 1, "warn"),
            (5 * SECONDS_PER_DAY, "warn"),
            (5 * SECONDS_PER_DAY + 1, "error"),
        ],
    )


def test_station_name_variants_map_to_most_frequent_spelling(spark):
    composed = "Oak Caf\u00e9"
    decomposed = "Oak Cafe\u0301"
    names = [
        composed,
        composed,
        decomposed,
        composed.upper(),
        " Oak  Caf\u00e9",
        "Oak Cafe",
        "Elm",
        "",
        None,
    ]
    variants_df = find_station_name_variants(
        make_df(spark, "station_name string", [(name,) for name in names])
    )
    assert_rows(variants_df, [(name, 1, composed, 5) for name in names[2:5]])


def test_release_is_atomic_on_type_mismatch_or_mart_failure(spark, tmp_path):
    releases = MartReleases(spark, str(tmp_path))
    published_df = make_df(
        spark, "station_name string, num_arrivals long", [("Oak", 3)]
    )
    releases.release({"busiest_stations": published_df})

    with pytest.raises(ColumnTypeError, match="num_arrivals is string, not bigint"):
        releases.release(
            {"busiest_stations": published_df.withColumn("num_arrivals", lit("many"))}
        )
    with pytest.raises(Exception, match="out of order"):
        releases.release(
            {
                "busiest_stations": published_df.limit(0),
                "other": published_df.filter(raise_error("out of order").isNull()),
            }
        )
    assert_rows(releases.read("busiest_stations"), [("Oak", 3)])
