"""Small synthetic test tables that combine many edge cases.

One hot key holds a third of the rows. Timestamps fall on and around the jobs' thresholds, and on both sides
of midnight. Rows include ties, duplicates and missing values, and the JSON is deliberately corrupted in many ways.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from kerbside.schemas import (
    ARRIVALS,
    FEEDS,
    LANDED_FILES,
    MESSAGES,
    RESPONSES,
    STATUSES,
    STOPS,
    TEXT,
    TIME,
    Feed,
    Table,
)
from tests.support import timestamp_at

LINES = ["x1", "x1", "x1", "2", "10", "N3", "n3"]
STOP_IDS = ["hub", "hub", "hub", "hub", *(f"s{n}" for n in range(9))]
# The last two sort one way by code point and the other way in UTF-16.
NAMES = [
    "Oak",
    "oak",
    "Oak ",
    "Caf\u00e9",
    "Cafe\u0301",
    'The "Inn"',
    "null",
    "\uff5e",
    "\U0001f68c",
]
TIME_STEPS_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    119,
    120,
    180,
    300,
    400,
    401,
    900,
    901,
    1800,
    1801,
    3600,
    3601,
]
INVALID_JSON_OBJECTS = [
    "42",
    '"retry"',
    "[]",
    "null",
    "ping",
    '[{"id": "1"}]',
    "{'id': '1'}",
]
INVALID_TIMESTAMPS = [
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-13-01T10:00:00Z",
    "2026-03-04",
    "10:00:00",
    20260304,
]


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add missing values, exact duplicates and duplicates with different missing values, then shuffle the rows."""

    def inject_missing_values(row: dict) -> dict:
        return {
            name: (
                rng.choice([None, "" if isinstance(value, str) else None])
                if rng.random() < 0.02
                else value
            )
            for name, value in row.items()
        }

    rows = [
        inject_missing_values(row) for row in rows + rng.sample(rows, len(rows) // 5)
    ]
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def arrivals(rng: random.Random, n_journeys: int) -> list[dict]:
    rows = []
    for journey in range(n_journeys):
        due_at = rng.choice([7, 7, 8, 23.5, 31]) * 3600 + rng.choice(TIME_STEPS_SECONDS)
        journey_fields = {
            "vehicleId": rng.choice(
                ["V0", "V0", "V1", "V2", f"W{journey}", f"W{journey}"]
            ),
            "lineId": rng.choice(LINES),
            "tripId": rng.choice(["1", "1", "2", ""]),
            "direction": rng.choice(
                ["inbound", "inbound", "outbound", "outbound", "Inbound"]
            ),
        }
        default_route = STOP_IDS[3 : 3 + rng.randint(2, 5)]
        for stop_index, stop_id in enumerate(
            default_route if journey % 3 else rng.choices(STOP_IDS, k=5)
        ):
            due_at += rng.choice(
                TIME_STEPS_SECONDS if rng.random() < 0.4 else [60, 70, 80]
            )
            prediction_id = "hot" if rng.random() < 0.3 else f"{journey}-{stop_index}"
            last_observed_at = due_at - rng.choice([0, 60, 60, 299, 300, 300, 301, 900])
            for poll_offset in range(rng.randint(1, 4)):
                observed_at = (
                    last_observed_at
                    - poll_offset * 300
                    + rng.choice([0, 0, 0, 0.000001, -0.5])
                )
                expected_at = due_at - poll_offset * rng.choice(
                    [-30, 0, 60, 61, 90, 179.5, 180]
                )
                expected_at += rng.choice([0, 0, 0.25])
                rows.append(
                    {
                        name: rng.choice(NAMES)
                        for name in ARRIVALS.columns
                        if ARRIVALS.schema[name].dataType == TEXT
                    }
                    | {
                        name: timestamp_at(
                            observed_at - rng.choice([0, 1, 2.5, 7, 100])
                        )
                        for name in ARRIVALS.columns[-5:]
                    }
                    | journey_fields
                    | {
                        "id": prediction_id,
                        "naptanId": stop_id,
                        "operationType": rng.choice([1] * 10 + [0, 2]),
                        "modeName": rng.choice(["bus"] * 10 + ["Bus", "tram"]),
                        "timestamp": timestamp_at(observed_at),
                        "expectedArrival": timestamp_at(expected_at),
                        "timeToLive": timestamp_at(expected_at + 30),
                        "timeToStation": rng.choice(
                            [int(expected_at - observed_at)] * 8 + [-5, 2**40]
                        ),
                    }
                )
    return _inject_nulls_and_duplicates(rng, rows)


def statuses(rng: random.Random, n: int) -> list[dict]:
    rows = [
        {
            "id": rng.choice([*LINES[:-1], "unused"]),
            "name": rng.choice(NAMES),
            "modeName": "bus",
            "statusSeverity": rng.choice([0, 0, 6, 10, 10, 10]),
            "statusSeverityDescription": rng.choice(NAMES),
            "reason": rng.choice(
                [
                    "No disruptions",
                    "Owing to a\nburst  pipe, no service.",
                    "See posters",
                ]
            ),
            "created": timestamp_at(
                rng.choice([-30, 5, 7, 8, 23, 31]) * 3600
                + rng.choice([*TIME_STEPS_SECONDS, 0.5])
            ),
        }
        for _ in range(n)
    ]
    return _inject_nulls_and_duplicates(rng, rows)


def stops(rng: random.Random, n: int) -> list[dict]:
    rows = []
    for _ in range(n):
        lat_offset = rng.uniform(-0.004, 0.004)
        lon_offset = rng.uniform(-0.004, 0.004)
        lat, lon = rng.choice(
            [(51.5, -0.1)] * 4
            + [(51.5 + lat_offset, lon_offset)] * 6
            + [
                (10 + lat_offset, (lon_offset + 360) % 360 - 180),
                (90 - abs(lat_offset), lon_offset * 40000),
                (0.0, 0.0),
                (91.0, 0.0),
            ]
        )
        stop_id = rng.choice([*STOP_IDS[:-1], *(f"far{n}" for n in range(60))])
        rows.append(
            dict(zip(STOPS.columns, [stop_id, rng.choice(NAMES), lat, lon, "Stop"]))
        )
    return _inject_nulls_and_duplicates(rng, rows)


_ROW_GENERATORS = {ARRIVALS: arrivals, STATUSES: statuses, STOPS: stops}


def _to_payload(rng: random.Random, row: dict) -> dict:
    def format_timestamp(timestamp: datetime) -> str:
        naive_iso = timestamp.replace(tzinfo=None).isoformat(timespec="microseconds")
        return rng.choice(
            [
                naive_iso,
                f"{naive_iso}9Z",
                timestamp.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
            ]
        )

    payload = {
        name: format_timestamp(value) if isinstance(value, datetime) else value
        for name, value in row.items()
    }
    payload = {name: value for name, value in payload.items() if rng.random() > 0.01}
    return payload | (
        {"ID": "other case", "extra": {"a": [1, True]}} if rng.random() < 0.1 else {}
    )


def _generate_lines(rng: random.Random, feed: Feed, n: int) -> list[str]:
    non_string_fields = [field for field in feed.schema if field.dataType != TEXT]
    lines = []
    for row in _ROW_GENERATORS[feed](rng, n):
        record, field = _to_payload(rng, row), rng.choice(non_string_fields)
        if rng.random() < 0.15:
            record[field.name] = rng.choice(
                ["", *INVALID_TIMESTAMPS]
                if field.dataType == TIME
                else ["n/a", "7", True, ""]
            )
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        truncated = line[: rng.randrange(1, len(line))]
        corrupt_lines = [
            truncated,
            line + line,
            line + " x",
            f" {line}\r",
            rng.choice(INVALID_JSON_OBJECTS),
            "",
            " \t",
        ]
        lines.append(rng.choice(corrupt_lines) if rng.random() < 0.2 else line)
    return lines


def generate_landed_files(rng: random.Random) -> list[dict]:
    files = []
    for topic, feed in [*((feed.topic, feed) for feed in FEEDS), ("other", STOPS)]:
        lines = _generate_lines(rng, feed, 20)
        offset = 999_950
        while lines:
            n = rng.choice([0, 1, 5, 12, 25])
            partition = rng.choice([0, 0, 0, 1])
            hour = 3 if feed is STOPS else rng.choice([2.5, 3, 6])
            text = "\n".join(lines[:n]) + rng.choice(["", "\n"])
            lines = lines[n:]
            file_name = rng.choice(["f+", "_", "a b:"]) + str(len(files))
            files.append(
                {
                    "file_path": f"topics/{topic}/partition={partition}/{file_name}.json",
                    "topic": topic,
                    "partition_id": partition,
                    "start_offset": offset,
                    "landed_at": timestamp_at(hour * 3600),
                    "file_text": text,
                }
            )
            offset += rng.choice([n, n, n - 2, n - 2, 0, n + 3, 5_000_000])
    return files


def generate_topic_messages(rng: random.Random) -> list[dict]:
    messages = [
        {
            "topic": topic,
            "partition_id": offset % 2,
            "message_offset": offset // 2,
            "produced_at": timestamp_at(rng.uniform(0, 10**6)),
            "payload": rng.choice([line] * 20 + [None, line.replace(", ", ",\r\n")]),
        }
        for topic, feed in [*((feed.topic, feed) for feed in FEEDS), ("other", STOPS)]
        for offset, line in enumerate(
            _generate_lines(rng, feed, 25 if feed is ARRIVALS else 80)
        )
    ]
    return messages + rng.sample(messages, len(messages) // 10)


def _generate_response_elements(rng: random.Random, feed: str) -> list[dict]:
    if feed == "lines":
        return [
            rng.choice([{"id": rng.choice(LINES)}] * 5 + [{"id": 2}, {}])
            for _ in range(110)
        ]
    if feed == "stops":
        return [
            _to_payload(rng, row) | rng.choice([{}] * 9 + [{"lat": "north"}])
            for row in stops(rng, 15)
        ]
    if feed == "status":
        payload = [_to_payload(rng, row) for row in statuses(rng, 6)]
        status_variants = [
            payload[:1],
            payload[1:3],
            [None, 7, payload[3]],
            [{"statusSeverity": "bad"}],
            [],
            None,
            payload[4],
        ]
        return [
            line
            | {"lineStatuses": rng.choice(status_variants)}
            | rng.choice([{}, {}, {"id": 10}])
            for line in payload
        ]
    predictions = []
    for row in arrivals(rng, 2):
        payload = _to_payload(rng, row)
        timing = {
            name.removeprefix("timing_"): payload.pop(name)
            for name in list(payload)
            if name.startswith("timing_")
        }
        type_mismatches = [
            {"bearing": 90},
            {"id": -7},
            {"timeToStation": "due"},
            {"expectedArrival": "soon"},
            {"timing": 3},
        ]
        predictions.append(
            payload | {"timing": timing} | rng.choice([{}] * 15 + type_mismatches)
        )
    return predictions


def generate_feed_responses(rng: random.Random) -> list[dict]:
    responses = []
    for poll_id in range(8):
        for feed in [
            "lines",
            "stops",
            "stops",
            "arrivals",
            "arrivals",
            "arrivals",
            "status",
            "status",
        ]:
            elements = _generate_response_elements(rng, feed)
            mixed_elements = [
                7,
                None,
                *elements[:2],
                [elements[0]],
                json.dumps(elements[0]),
                *elements[2:],
                {},
            ]
            body = json.dumps(
                rng.choice([elements, mixed_elements]), indent=rng.choice([None, 1])
            )
            corrupt_bodies = [
                None,
                "",
                "<html>",
                " [ ] ",
                "null",
                "{}",
                body[:-5],
                body + "]",
                json.dumps(elements[0]),
            ]
            responses.append(
                {
                    "response_id": 1000 - len(responses),
                    "run_id": poll_id // 4,
                    "poll_id": poll_id,
                    "feed": feed,
                    "request_seq": rng.randrange(2),
                    "line_id": rng.choice([*LINES, "", None]),
                    "fetched_at": timestamp_at(poll_id * 1200),
                    "status_code": rng.choice([200] * 6 + [429, None]),
                    "body": rng.choice(corrupt_bodies) if rng.random() < 0.35 else body,
                }
            )
    return responses


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    return {
        ARRIVALS: arrivals(rng, 150),
        STATUSES: statuses(rng, 150),
        STOPS: stops(rng, 160),
        LANDED_FILES: generate_landed_files(rng),
        MESSAGES: generate_topic_messages(rng),
        RESPONSES: generate_feed_responses(rng),
    }
