"""Route adherence tests, checked against a reference longest common subsequence (LCS) implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from kerbside.operators.alignment import compute_lcs
from kerbside.service.adherence import compare_with_routes
from kerbside.service.calls import read_calls
from kerbside.service.journeys import journey_patterns, build_stop_chunks
from kerbside.session import defaulting
from tests.support import (
    assert_rows,
    timestamp_at,
    make_df,
    track_shuffle_read_rows,
    run_reference_sql,
    to_tuples,
)

CALLS_SCHEMA = """
    vehicle_id string, line_id string, journey_no string, arrived_at timestamp,
    call_id string, naptan_id string, direction string
"""
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def is_contiguous_subsequence(candidate: list, sequence: list) -> bool:
    return any(
        sequence[start : start + len(candidate)] == candidate
        for start in range(len(sequence))
    )


def test_lcs_of_chunked_sequences_matches_reference(spark):
    rng, chunks, expected = random.Random(1), [], []
    for pair_id in range(200):
        sequences = (
            rng.choices("abc", k=rng.choice([1, 2, 5, 9, 70, 150])) for _ in range(2)
        )
        shorter, longer = sorted(sequences, key=len)
        expected.append(
            (
                pair_id,
                lcs_length(shorter, longer),
                is_contiguous_subsequence(shorter, longer),
            )
        )
        for items in (shorter, longer):
            chunks += [
                (pair_id, items is shorter, n, items[n : n + 7])
                for n in range(0, len(items), 7)
            ]
    rng.shuffle(chunks)
    chunks_df = make_df(
        spark, "pair int, is_shorter boolean, chunk_no int, items array<string>", chunks
    )
    assert_rows(compute_lcs(chunks_df), expected)


def test_classifies_each_adherence_outcome(spark):
    journeys = ["ABCD", "ABCD", "BC", "ABD", "ACBD", "ABCDD", "XY"]
    rows = [
        (
            str(vehicle),
            "L",
            "1",
            timestamp_at(60 * position),
            f"{vehicle}-{position}",
            stop,
            "inbound",
        )
        for vehicle, stops in enumerate(journeys)
        for position, stop in enumerate(stops)
    ]
    key_schema = "vehicle_id string, line_id string, journey_no string"
    calls_df = make_df(
        spark,
        f"{key_schema}, arrived_at timestamp, call_id string, naptan_id string, direction string",
        rows,
    )
    assert_rows(
        compare_with_routes(calls_df, 3).select(
            "vehicle_id", "n_matched", "n_missed", "n_extra", "outcome"
        ),
        [
            ("0", 4, 0, 0, "complete"),
            ("1", 4, 0, 0, "complete"),
            ("2", 2, 2, 0, "part_route"),
            ("3", 3, 1, 0, "skipped_stops"),
            ("4", 3, 1, 1, "deviated"),
            ("5", 4, 0, 1, "deviated"),
            ("6", 0, 4, 2, "deviated"),
        ],
    )


def test_stop_chunks_drop_null_keys_and_preserve_order_of_duplicate_and_tied_calls(
    spark,
):
    calls = [
        (0, "c", "B", None),
        (0, "b", "A", "inbound"),
        (1800, "a", None, ""),
        (3600, None, "C", "outbound"),
    ]
    calls += [(3600, "d", "D", "")] * 2 + [
        (5401, "e", "E", "outbound"),
        (5402, "f", "F", ""),
    ]
    calls += [
        (9000, "g", "G", None),
        (9001, "h", "H", "inbound"),
        (20_000, "i", "I", "inbound"),
    ]
    journey_keys = [
        ("V", "L", "1"),
        (None, "L", "1"),
        ("V", None, "1"),
        ("V", "L", None),
    ]
    rows = [
        (*key, timestamp_at(seconds), *call)
        for key in journey_keys
        for seconds, *call in calls
    ]
    rows.append(("V", "L", "1", None, "j", "J", "inbound"))
    with defaulting(spark, LARGE_SCALE_CONF):
        chunks_df = build_stop_chunks(make_df(spark, CALLS_SCHEMA, rows), 4)
        actual = to_tuples(
            chunks_df.select("journey.started_at", "direction", "chunk_no", "stops")
        )
    assert sorted(actual) == [
        (timestamp_at(0), "inbound", 0, ["A", "B", None, "C"]),
        (timestamp_at(0), "inbound", 1, ["D", "D"]),
        (timestamp_at(5401), "outbound", 0, ["E", "F"]),
    ]


def test_stop_chunks_shuffle_calls_twice_and_split_skewed_vehicle_across_tasks(spark):
    calls_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id < 10000, 'stuck', string(id div 100)) as vehicle_id",
        "'L' as line_id",
        "'1' as journey_no",
        "timestamp_seconds(0) as arrived_at",
        "lpad(id, 5, '0') as call_id",
        "string(id) as naptan_id",
        "'inbound' as direction",
    )
    with defaulting(spark, LARGE_SCALE_CONF), track_shuffle_read_rows(
        spark
    ) as rows_per_task:
        chunks = to_tuples(
            build_stop_chunks(calls_df, 256).select(
                "journey.vehicle_id", "chunk_no", "stops"
            )
        )
    skewed_stops = [
        stop
        for vehicle, _, stops in sorted(chunks)
        if vehicle == "stuck"
        for stop in stops
    ]
    assert skewed_stops == list(map(str, range(10_000)))
    assert max(rows_per_task) < 10_000
    assert sum(rows_per_task) < 2.5 * 30_000


def create_calls_df(spark, journeys: list[str]):
    rows = [
        (
            str(vehicle),
            "L",
            "1",
            timestamp_at(60 * position),
            f"{vehicle}-{position}",
            stop,
            "inbound",
        )
        for vehicle, stops in enumerate(journeys)
        for position, stop in enumerate(stops)
    ]
    return make_df(spark, CALLS_SCHEMA, rows)


def test_journey_patterns_shuffles_only_journeys_with_a_full_chunk(spark):
    chunks_df = build_stop_chunks(
        create_calls_df(spark, ["AB"] * 50 + ["ABC", "ABCD"]), 3
    )
    with track_shuffle_read_rows(spark) as rows_per_task:
        assert_rows(
            journey_patterns(chunks_df, 3).select("n_stops"), zip([2] * 50 + [3, 4])
        )
    assert sum(rows_per_task) <= 3


@pytest.mark.parametrize("stops_per_chunk", [1, 4])
def test_outcomes_are_independent_of_chunk_size(spark, stops_per_chunk):
    calls_df = create_calls_df(
        spark, ["ABCDE", "ABCDE", "ABCDF", "ABCDF", "ABCD", "ACE", "ABCDEABCDE"]
    )
    complete = [(5, "complete")] * 2
    deviated = [(4, "deviated")] * 2
    assert_rows(
        compare_with_routes(calls_df, stops_per_chunk).select("n_matched", "outcome"),
        [
            *complete,
            *deviated,
            (4, "part_route"),
            (3, "skipped_stops"),
            (5, "deviated"),
        ],
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_adherence_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_cols = ["vehicle_id", "line_id", "journey_no", "started_at", "direction"]
    journeys = to_tuples(
        run_reference_sql(data_dir, "journey_stops"), *key_cols, "stops"
    )
    patterns = defaultdict(Counter)
    for _, line, _, _, direction, stops in journeys:
        if len(stops) > 1 and direction in ("inbound", "outbound"):
            patterns[line, direction][tuple(stops)] += 1

    expected = []
    for *journey, stops in journeys:
        counts = patterns[journey[1], journey[4]]
        if tuple(stops) in counts:
            modal_route = list(
                min(
                    counts,
                    key=lambda pattern: (-counts[pattern], -len(pattern), pattern),
                )
            )
            n_matched = lcs_length(stops, modal_route)
            conditions = [
                stops == modal_route,
                is_contiguous_subsequence(stops, modal_route),
                n_matched == len(stops),
                True,
            ]
            outcome = ["complete", "part_route", "skipped_stops", "deviated"][
                conditions.index(True)
            ]
            expected.append(
                (
                    *journey,
                    n_matched,
                    len(modal_route) - n_matched,
                    len(stops) - n_matched,
                    outcome,
                )
            )
    assert expected
    assert_rows(compare_with_routes(read_calls(spark, data_dir)), expected)
