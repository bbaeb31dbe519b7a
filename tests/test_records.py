"""Tests for parsing response bodies into records and for encoding and decoding messages."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from kerbside.ingest import inspection
from kerbside.ingest import responses as steps
from kerbside.ingest.messages import decode, encode, parse_valid_records
from kerbside.ingest.producer import encode_messages
from kerbside.schemas import FEEDS, RESPONSES, STATUSES, STOPS
from kerbside.sources.topics import from_kafka_records, to_kafka_records
from tests.support import (
    assert_rows,
    timestamp_at,
    make_df,
    read_arrow,
    run_reference_sql,
    to_tuples,
)


def create_responses_df(spark, feed: str, *bodies: object, **overrides: object):
    rows = [
        {
            "response_id": n,
            "run_id": 1,
            "poll_id": 1,
            "feed": feed,
            "request_seq": n,
            "status_code": 200,
        }
        | {"body": body if body is None or isinstance(body, str) else json.dumps(body)}
        | overrides
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, RESPONSES, rows)


def test_empty_malformed_and_non_array_bodies_produce_no_arrivals(spark):
    # Synthetic empty and malformed response bodies.
    bodies = [None, "", "oops", "[]", '{"id": "a"}']
    bodies += ['[{"id": "a"}', '[{"id": "a"}]]', '[{"id": "a"}],[]', "[{'id': 1}]"]
    assert (
        steps.arrival_records(create_responses_df(spark, "arrivals", *bodies)).collect()
        == []
    )


def test_duplicate_json_keys_are_accepted_regardless_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '[{"id": "a"}, {"id": "b", "x": 1, "x": 2}, {"id": "old", "id": "c"}]'
    assert_rows(
        steps.arrival_records(create_responses_df(session, "arrivals", body)).select(
            "id"
        ),
        [("a",), ("b",), ("c",)],
    )


def test_non_array_status_body_must_be_a_json_object(spark):
    elements_df = steps.explode_status_responses(
        create_responses_df(spark, "status", "7", "null", '"oops"', '"{}"', "{}")
    )
    assert_rows(elements_df.select("response_id"), [(4,)])


def test_non_object_elements_are_skipped_and_positions_are_preserved(spark):
    body = [{"id": "a"}, 7, None, '{"id": "text"}', [{"id": "nested"}], {"id": "b"}]
    records_df = steps.arrival_records(
        create_responses_df(spark, "arrivals", body, status_code=500)
    )
    assert_rows(records_df.select("pos", "id"), [(0, "a"), (5, "b")])


def test_missing_and_wrongly_typed_arrival_fields_get_defaults(spark):
    body = [
        {"ID": "wrong case"},
        {
            "id": -12,
            "bearing": 90,
            "timeToStation": "due",
            "timing": {"read": " soon ", "other": "x"},
        },
        {"id": "c", "bearing": None, "timeToStation": 59.9, "timing": 3},
        {"id": "d", "timeToStation": True},
    ]
    records_df = steps.arrival_records(create_responses_df(spark, "arrivals", body))
    assert_rows(
        records_df.select(
            "id", "bearing", "timeToStation", "timing_read", "timing_sent"
        ),
        [
            (None, "", 0, "", ""),
            ("-12", "90", 0, " soon ", ""),
            ("c", "", 59, "", ""),
            ("d", "", 0, "", ""),
        ],
    )


def test_exploded_statuses_inherit_parent_line_fields(spark):
    lines = [
        {"id": "X", "lineStatuses": []},
        {
            "id": "Y",
            "created": "line's",
            "lineStatuses": [{"id": 9, "created": "own"}, None, {"reason": ""}],
        },
    ]
    single_line = {"id": 5, "lineStatuses": [{"statusSeverity": 6, "reason": "Works"}]}
    records_df = steps.status_records(
        create_responses_df(spark, "status", lines, single_line)
    )
    assert_rows(
        records_df.select("id", "status_pos", "statusSeverity", "reason", "created"),
        [
            ("Y", 0, None, "No disruptions", "line's"),
            ("Y", 2, None, "", "line's"),
            ("5", 0, 6, "Works", None),
        ],
    )


def test_stop_deduplication_keeps_first_record_from_successful_responses(spark):
    first_stop = {"naptanId": "S", "lat": "NaN"}
    detailed_stop = {"naptanId": "S", "commonName": "Oak", "lat": 51.5}
    rate_limited_df = create_responses_df(
        spark, "stops", [detailed_stop], status_code=429, request_seq=-1
    )
    records_df = steps.stop_records(
        create_responses_df(
            spark, "stops", [first_stop, detailed_stop], [detailed_stop]
        ).union(rate_limited_df)
    )
    assert_rows(records_df, [(1, "S", None, None, None, None)])


def test_first_100_listed_lines_filter_arrivals_but_not_statuses(spark):
    listing_df = create_responses_df(
        spark, "lines", [{"id": f"L{n}"} for n in reversed(range(120))]
    )
    assert_rows(
        steps.extract_listed_lines(listing_df).select("pos", "line_id"),
        [(n, f"L{119 - n}") for n in range(100)],
    )

    responses_df = listing_df.union(create_responses_df(spark, "status", []))
    for line_id in ("L20", "L19"):
        responses_df = responses_df.union(
            create_responses_df(spark, "arrivals", [], line_id=line_id)
        )
    filtered_df = steps.filter_tracked_lines(responses_df, responses_df).select(
        "feed", "line_id"
    )
    assert_rows(filtered_df, [("lines", None), ("status", None), ("arrivals", "L20")])


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (inspection.arrival_responses, "arrivals"),
        (inspection.status_responses, "status"),
        (inspection.stop_responses, "stops"),
    ],
)
def test_exploded_elements_match_stdlib_json_parser(spark, awkward_data, job, feed):
    expected = {}
    for response in read_arrow(awkward_data, RESPONSES).to_pylist():
        if response["feed"] != feed or (
            feed == "stops" and response["status_code"] != 200
        ):
            continue
        try:
            body = json.loads(response["body"] or "")
        except ValueError:
            continue
        is_single_status = feed == "status" and isinstance(body, dict)
        elements = (
            body if isinstance(body, list) else [body] if is_single_status else []
        )
        expected |= {
            (response["response_id"], pos): element
            for pos, element in enumerate(elements)
        }
    assert {
        (response_id, pos): json.loads(text)
        for response_id, pos, text in to_tuples(job(spark, awkward_data))
    } == expected


def test_keep_objects_matches_conformed_records(spark, awkward_data):
    columns = ["response_id", "pos", "id", "stationName"]
    objects_df = inspection.keep_objects(spark, awkward_data).select(columns)
    assert_rows(
        objects_df, run_reference_sql(awkward_data, "conform_columns").select(columns)
    )


def test_timestamps_require_strict_iso_8601_and_default_to_utc(spark):
    valid = {
        "2026-03-04T00:00:01.1234567Z": timestamp_at(1.123456),
        "2026-03-04T00:00:01": timestamp_at(1),
        "2026-03-04T01:00:01.5+01:00": timestamp_at(1.5),
        "2026-03-03T20:30:00-0330": timestamp_at(0),
        "2026-03-04T10:00Z": timestamp_at(36_000),
        "2026-03-04T10:00:00,5Z": timestamp_at(36_000.5),
        "20260304T100000Z": timestamp_at(36_000),
        "20260304T1130+0130": timestamp_at(36_000),
        "2026-03-04T10": timestamp_at(36_000),
        "0001-01-01T00:00:00": datetime(1, 1, 1, tzinfo=timezone.utc),
        "": None,
    }
    invalid = [
        "junk",
        " ",
        "2026",
        "2026-03-04",
        "10:00:00",
        "2026-02-30T00:00:00Z",
        "2026-03-04T25:00:00",
        "now",
    ]
    invalid += [
        "20260230T000000Z",
        "2026-0304T10:00",
        "2026-03-04T10:0000",
        "2026-03-04T10:61Z",
    ]
    lines_df = make_df(
        spark,
        "sent string, line string",
        [(text, json.dumps({"created": text})) for text in [*valid, *invalid]],
    )
    assert_rows(
        decode(lines_df, "line", STATUSES.schema).select(
            "sent", "created", "field_name"
        ),
        [(text, timestamp, None) for text, timestamp in valid.items()]
        + [(text, None, "created") for text in invalid],
    )


def test_decode_reports_error_type_and_first_invalid_field(spark):
    # Synthetic malformed JSON lines.
    cases = [
        ("{}", None, None),
        ('{"id": [1], "statusSeverity": null, "unknown": "x"}', None, None),
        ('{"created": "junk", "statusSeverity": "6"}', "bad_value", "statusSeverity"),
        ('{"statusSeverity": 6.5}', "bad_value", "statusSeverity"),
        ('{"statusSeverity": 99999999999999999999}', "bad_value", "statusSeverity"),
        ('{"id": "a"}{"id": "b"}', "not_object", None),
        ('{"id": "a"},{"id": "b"}', "not_object", None),
        ('{"statusSeverity": NaN}', "not_object", None),
        ('{"id": "a', "not_object", None),
        ("null", "not_object", None),
        (None, "not_object", None),
    ]
    lines_df = make_df(spark, "line string", [case[:1] for case in cases])
    assert_rows(
        decode(lines_df, "line", STATUSES.schema).select(
            "line", "problem", "field_name"
        ),
        cases,
    )


def test_replayed_messages_include_all_fields_and_decode_to_raw_rows(
    spark, awkward_data
):
    messages_df = encode_messages(spark, awkward_data)
    for feed in FEEDS:
        assert_rows(
            parse_valid_records(messages_df, "payload", feed),
            read_arrow(awkward_data, feed),
        )
        for (payload,) in to_tuples(
            messages_df.filter(col("topic") == feed.topic), "payload"
        ):
            assert "\n" not in payload
            assert list(json.loads(payload)) == feed.columns


def test_nan_and_infinity_are_encoded_as_null(spark):
    stops_df = make_df(spark, STOPS, [("S", "", float("nan"), float("-inf"), None)])
    ((payload,),) = to_tuples(encode(stops_df, STOPS), "payload")
    assert json.loads(payload) == {
        "naptanId": "S",
        "commonName": "",
        "lat": None,
        "lon": None,
        "placeType": None,
    }


def test_messages_round_trip_through_kafka_record_schema(spark):
    messages_df = make_df(
        spark,
        "payload string, headers map<string, long>",
        [('{"name": "Île"}', {"poll_id": 7})],
    )
    kafka_df = to_kafka_records(messages_df, "arrivals").withColumns(
        {"partition": lit(2), "offset": lit(2**40), "timestamp": lit(timestamp_at(0))}
    )
    assert_rows(
        from_kafka_records(kafka_df),
        [("arrivals", 2, 2**40, timestamp_at(0), '{"name": "Île"}', [("poll_id", 7)])],
    )
