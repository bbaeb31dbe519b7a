"""Tests for sliced and bucketed operators against brute-force results. Small slices put most rows on a boundary."""

from __future__ import annotations

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date, unix_seconds
from pyspark.sql.types import StructType

from kerbside.functions import times
from kerbside.functions.numbers import floor_div
from kerbside.operators.joins import asof_join, interval_join
from kerbside.operators.quantiles import histogram, high_cardinality_quantiles
from kerbside.operators.ranking import keep_first, top_k
from kerbside.operators.sequences import (
    with_running_total,
    find_consecutive_runs,
    with_session_start,
    with_previous_row,
    with_row_number,
)
from kerbside.operators.shaping import conform_to_schema
from kerbside.quality.landing_audits import find_offset_gaps_and_overlaps
from kerbside.schemas import LANDED_FILES
from kerbside.service.calls import read_calls
from kerbside.service.journeys import find_most_common_routes
from kerbside.session import defaulting
from kerbside.sources.inputs import read_table
from kerbside.warehouse.staging import stg_arrivals
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    timestamp_at,
    make_df,
    to_tuples,
)


def generate_skewed_series(
    seed: int, values: list[int]
) -> dict[str, list[tuple[int, int]]]:
    """Generate sorted (position, value) pairs with distinct positions for a hot, a sparse and a single-row key."""
    rng = random.Random(seed)
    return {
        key: [
            (position, rng.choice(values))
            for position in sorted(rng.sample(range(-200, 200), n_rows))
        ]
        for key, n_rows in (("hot", 250), ("sparse", 12), ("single", 1))
    }


def create_series_df(spark, series: dict[str, list[tuple[int, int]]]):
    return make_df(
        spark,
        "key string, position long, value long",
        [(key, *row) for key in series for row in series[key]],
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_find_consecutive_runs(spark, slice_width):
    series = generate_skewed_series(slice_width, [0, 0, 0, 1, 2])
    expected = []
    for key in series:
        runs = [list(run) for _, run in groupby(series[key], key=lambda row: row[1])]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.append((key, run[0][1], len(run), run[0][0], *next_run[0]))
    slice_id = floor_div(col("position"), slice_width)
    assert_rows(
        find_consecutive_runs(
            create_series_df(spark, series), ["key"], "position", "value", slice_id
        ),
        expected,
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_running_total(spark, slice_width):
    series = generate_skewed_series(slice_width, [-2, 0, 1, 5])
    expected = [
        (key, *row, total)
        for key in series
        for row, total in zip(
            series[key], accumulate(value for _, value in series[key])
        )
    ]
    slice_id = floor_div(col("position"), slice_width)
    assert_rows(
        with_running_total(
            create_series_df(spark, series),
            ["key"],
            "position",
            "value",
            slice_id,
            "total",
        ),
        expected,
    )


@pytest.mark.parametrize("values", [[], [3], [None, None, *[0] * 50, *range(100)]])
def test_rows_are_numbered_without_gaps_across_slices(spark, values):
    df = make_df(spark, "value long", zip(random.Random(1).sample(values, len(values))))
    with defaulting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(df, ["value"], "number")
    assert_rows(numbered_df.select("number", "value"), enumerate(values, 1))


def test_previous_row_is_found_across_midnight_and_only_within_lookback(spark):
    seconds = [-1, 0, 86300, 86400, 86501, 172799, 172899]
    df = make_df(
        spark,
        "key string, second long",
        [("k", second) for second in seconds] + [("other", 86399)],
    )
    lagged_df = with_previous_row(df, ["key"], "second", reach=100).selectExpr(
        "second", "previous.second as before"
    )
    assert_rows(
        lagged_df,
        [*zip(seconds, [None, -1, None, 86300, None, None, 172799]), (86399, None)],
    )


def test_long_interval_keeps_session_open_past_nested_intervals(spark):
    intervals = [(0, 1000), (10, 20), (1010, 1020), (1030.000001, 1040)]
    df = make_df(
        spark,
        "key int, start timestamp, end timestamp",
        [(1, timestamp_at(start), timestamp_at(end)) for start, end in intervals],
    )
    sessions_df = with_session_start(df, ["key"], ("start", "end"), 10, "chain")
    assert_rows(
        sessions_df.select("chain"),
        [
            (timestamp_at(0),),
            (timestamp_at(0),),
            (timestamp_at(0),),
            (timestamp_at(1030.000001),),
        ],
    )


@pytest.mark.parametrize("widths", [[1], [2, 16, 64], [1000]])
def test_interval_join(spark, widths):
    points = [
        (key, position)
        for key, rows in generate_skewed_series(1, [0]).items()
        for position, _ in rows
    ]
    lengths = generate_skewed_series(2, [-1, 0, 1, 15, 150])
    intervals = [
        (key, low, low + length) for key in lengths for low, length in lengths[key]
    ]
    joined_df = interval_join(
        make_df(spark, "key string, at long", [*points, (None, 0)]),
        make_df(spark, "key string, low long, high long", [*intervals, (None, 0, 0)]),
        ["key"],
        "at",
        ("low", "high"),
        widths,
    )
    assert_rows(
        joined_df,
        [
            (*point, *interval[1:])
            for point in points
            for interval in intervals
            if _interval_contains(interval, point)
        ],
    )


def _interval_contains(interval: tuple[str, int, int], point: tuple[str, int]) -> bool:
    return interval[0] == point[0] and interval[1] <= point[1] <= interval[2]


def test_asof_join(spark):
    series = generate_skewed_series(3, [1, 2, None])
    changes = [
        (key, timestamp_at(600 * position), value)
        for key in series
        for position, value in series[key]
    ]
    events = [
        (key, timestamp_at(600 * position))
        for key, rows in generate_skewed_series(4, [0]).items()
        for position, _ in rows
    ]
    events += [
        events[0],
        (None, timestamp_at(0)),
        ("hot", None),
        ("unknown", timestamp_at(0)),
    ]

    def get_latest_change(key, as_of):
        candidates = [
            change[1:]
            for change in changes
            if as_of and change[0] == key and change[1] <= as_of
        ]
        return candidates[-1] if candidates else (None, None)

    joined_df = asof_join(
        make_df(spark, "key string, at timestamp", events),
        make_df(spark, "key string, since timestamp, value long", changes),
        "key",
        "at",
        "since",
    )
    assert_rows(joined_df, [(*row, *get_latest_change(*row)) for row in events])


@pytest.mark.parametrize("band_width", [1, 10, 10**6])
def test_high_cardinality_quantiles(spark, band_width):
    series = generate_skewed_series(5, [*range(-40, 40), 7, 7, 7, 7, 2**50])
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    sorted_values = {key: sorted(value for _, value in series[key]) for key in series}
    expected = [
        (
            key,
            *(
                sorted_values[key][
                    math.ceil(len(sorted_values[key]) * percentile / 100) - 1
                ]
                for percentile in percentiles.values()
            ),
        )
        for key in series
    ]
    histogram_df = histogram(create_series_df(spark, series), ["key"], "value")
    assert_rows(
        high_cardinality_quantiles(
            histogram_df, ["key"], "value", percentiles, band_width
        ),
        expected,
    )


def test_keep_first_is_idempotent_and_ignores_order_and_partitioning(spark):
    rows = [(None, 2), (None, 1), ("a", None), ("a", 0), ("b", 3), ("b", 3)]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = keep_first(
            make_df(spark, "key string, value int", input_rows).repartition(4),
            ["key"],
            ["value"],
        )
        assert_rows(
            keep_first(deduplicated_df, ["key"], ["value"]),
            [(None, 1), ("a", None), ("b", 3)],
        )


def test_top_k_breaks_ties_by_key_and_ranks_null_metrics_last(spark):
    df = make_df(
        spark,
        "key string, metric int",
        [("b", 1), ("a", 1), (None, 1), ("z", 2), ("A", None)],
    )
    assert to_tuples(top_k(df, "metric", "key", 4), "key") == [
        ("z",),
        (None,),
        ("a",),
        ("b",),
    ]


def test_conform_to_schema_adds_drops_reorders_and_casts_columns(spark):
    df = make_df(spark, "extra int, b int, origin int", [(1, 2, 3)])
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("a double, b string"), keep=["origin"]
    )
    assert conformed_df.dtypes == [("origin", "int"), ("a", "double"), ("b", "string")]
    assert_rows(conformed_df, [(3, None, "2")])


def test_pre_epoch_timestamps_floor_and_differences_truncate_toward_zero(spark):
    pre_epoch = timestamp_micros(lit(-90_500_000))
    epoch = timestamp_micros(lit(0))
    result_df = spark.range(1).select(
        unix_seconds(times.period_start(pre_epoch, times.HOUR)),
        unix_date(times.utc_date(pre_epoch)),
        times.utc_hour_of_day(pre_epoch),
        times.seconds_between(epoch, pre_epoch),
        times.minutes_between(epoch, pre_epoch),
    )
    assert_rows(result_df, [(-3600, -1, 23, -90, -1)])


def test_offset_audit_is_independent_of_slice_size(spark, awkward_data):
    audit_df = find_offset_gaps_and_overlaps(
        read_table(spark, awkward_data, LANDED_FILES), offsets_per_slice=4
    )
    assert_matches_reference_sql(audit_df, awkward_data, "landing_offset_audit")


def test_routes_are_independent_of_chunk_size(spark, awkward_data):
    assert_matches_reference_sql(
        find_most_common_routes(read_calls(spark, awkward_data), stops_per_chunk=2),
        awkward_data,
        "route_patterns",
    )


def test_route_tie_break_compares_stops_beyond_first_chunk(spark):
    calls = [
        (
            f"{route}-{position}",
            route,
            "L",
            "1",
            stop,
            "inbound",
            timestamp_at(700 * position),
        )
        for route in ("abcdz", "abcdy", "abcea", "ab")
        for position, stop in enumerate(route)
    ]
    schema_prefix = "call_id vehicle_id line_id journey_no naptan_id direction".replace(
        " ", " string, "
    )
    routes_df = find_most_common_routes(
        make_df(spark, f"{schema_prefix} string, arrived_at timestamp", calls),
        stops_per_chunk=2,
    )
    assert_rows(
        routes_df,
        [
            ("L", "inbound", position, stop, 1, 4)
            for position, stop in enumerate("abcdy", 1)
        ],
    )
