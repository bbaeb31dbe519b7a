"""Tests for matching stop names in notice text."""

from __future__ import annotations

from kerbside.reports.notice_stops import link_notices_to_stops
from kerbside.schemas import STOPS
from tests.support import assert_rows, timestamp_at, make_df


def test_stop_names_match_whole_words_in_order_and_only_on_same_line(spark):
    matching_stops = [
        ("long", "Oak Hill Road"),
        ("inside", "oak  hill"),
        ("opposite", "Oak Hill"),
        ("renamed", "Ash"),
        ("renamed", "Pier 7"),
        ("sharp", "Hauptstra\u00dfe"),
    ]
    non_matching_stops = [
        ("part", "Oak Hil"),
        ("reversed", "Hill Oak"),
        ("number", "Pier 71"),
        ("decomposed", "Cafe\u0301"),
        ("wordless", "--"),
        ("nameless", None),
        ("", "Oak Hill"),
        ("wordy", "a " * 40),
    ]
    stops_df = make_df(
        spark,
        STOPS,
        [*matching_stops, *non_matching_stops, ("elsewhere", "Oak Hill")] * 2,
    )
    line_stops = [
        *(("L", stop_id) for stop_id, _ in matching_stops + non_matching_stops),
        ("M", "elsewhere"),
    ]
    reason = (
        "OAK-HILL\nroad, HAUPTSTRASSE and Caf\u00e9 closed; avoid Oak Hill, use pier 7"
    )
    schema = "line_id string, created_at timestamp, status_severity long, reason string"
    notices_df = make_df(
        spark,
        schema,
        [
            ("L", timestamp_at(0), 6, reason),
            ("L", timestamp_at(1), 6, reason),
            ("L", timestamp_at(2), 6, "..."),
        ],
    )
    links_df = link_notices_to_stops(
        notices_df,
        make_df(spark, "line_id string, naptan_id string", line_stops),
        stops_df,
    )
    assert_rows(
        links_df.select("created_at", "naptan_id"),
        {(timestamp_at(n), stop_id) for n in (0, 1) for stop_id, _ in matching_stops},
    )
