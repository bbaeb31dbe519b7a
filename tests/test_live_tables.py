"""Live tables end the same whatever the order, batches and restarts of their streams."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from kerbside.schemas import ARRIVALS, LANDED_FILES, MESSAGES, STATUSES
from kerbside.session import defaulting
from kerbside.sources.inputs import stream_table
from kerbside.sources.store import StateTable, StoredTable
from kerbside.sources.streams import BYTES_PER_BATCH_SETTING
from kerbside.streaming import disruptions, predictions, staging, vehicles, windows
from tests.support import (
    TABLES,
    add_file,
    assert_matches_reference_sql,
    assert_rows,
    timestamp_at,
    failing_commit,
    split_randomly,
    read_arrow,
    run_reference_sql,
)

# Each job, the tables that it reads as streams, and the folder of its result.
LIVE_TABLES = [
    (windows.stream_line_windows, [MESSAGES], "windows"),
    (windows.stream_busiest_stations, [ARRIVALS], "lists"),
    (predictions.stream_live_predictions, [MESSAGES], "predictions"),
    (predictions.stream_delay_alerts, [ARRIVALS], "alerts"),
    (vehicles.stream_vehicle_positions, [ARRIVALS], "positions"),
    (vehicles.stream_vehicle_sessions, [ARRIVALS], "sessions"),
    (disruptions.stream_status_changes, [MESSAGES], "changes"),
    (disruptions.stream_disrupted_arrivals, [ARRIVALS, STATUSES], "matches"),
    (staging.late_data_refresh, [LANDED_FILES], "arrivals"),
]


@patch.multiple(StateTable, APPENDS_BEFORE_MERGE=2, BUCKET_BYTES=4000)
@pytest.mark.parametrize(
    ("job", "streamed", "result_folder"),
    LIVE_TABLES,
    ids=[case[2] for case in LIVE_TABLES],
)
def test_batches_and_failures_do_not_change_the_result(
    spark, awkward_data, tmp_path, job, streamed, result_folder
):
    data = tmp_path / "data"
    parts = {
        table: split_randomly(
            read_arrow(awkward_data, table), 3 if table in streamed else 1
        )
        for table in TABLES
    }
    append = StoredTable.append

    def deliver() -> None:
        for table in TABLES:
            if parts[table]:
                add_file(data, table, parts[table].pop())

    def run():
        return job(spark, str(data), str(tmp_path / "job"))

    def append_and_fail(table: StoredTable, *args) -> None:
        append(table, *args)
        if table.path.endswith(result_folder) and table.head().label.startswith(
            "batch-1-"
        ):
            raise OSError("stopped for the test")

    deliver()
    run()
    deliver()
    with failing_commit(result_folder):
        run()
    with patch.object(StoredTable, "append", append_and_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        run()
    deliver()
    assert_matches_reference_sql(run(), awkward_data, job.__name__)


def test_one_run_can_take_its_input_in_several_batches(spark, awkward_data, tmp_path):
    for part in split_randomly(read_arrow(awkward_data, MESSAGES), 2) * 2:
        add_file(tmp_path, MESSAGES, part)
    job = windows.LineWindows(spark, str(tmp_path / "job"))
    with defaulting(spark, {BYTES_PER_BATCH_SETTING: "1"}):
        totals = job.catch_up(stream_table(spark, str(tmp_path), MESSAGES))
    columns = ["line_id", "window_start", "n_messages"]
    assert len(job.deliveries.live_commits()) == 4
    assert_rows(
        totals.select(columns),
        run_reference_sql(awkward_data, "stream_line_windows").select(columns),
    )


def reading(seen: float, expected: float = 0) -> dict:
    keys = {"id": "p", "vehicleId": "V", "lineId": "L", "naptanId": "S"}
    return keys | {
        "timestamp": timestamp_at(seen),
        "expectedArrival": timestamp_at(expected),
    }


def test_late_rows_create_move_and_retract_an_alert(spark, tmp_path):
    for rows, alerted_at in [
        (
            [
                reading(100, 1000),
                reading(300, 1179.9),
                reading(400, 1180),
                reading(500, 1000),
            ],
            [timestamp_at(400)],
        ),
        ([reading(200, 1200)], [timestamp_at(200)]),
        ([reading(0, 1100)], []),
    ]:
        add_file(tmp_path, ARRIVALS, rows)
        alerts = predictions.stream_delay_alerts(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert_rows(alerts.select("alerted_at"), [(time,) for time in alerted_at])


def test_a_late_row_joins_two_sessions(spark, tmp_path):
    just_too_late = (timestamp_at(2700.000001), timestamp_at(2700.000001), 1)
    for times, sessions in [
        (
            [0, 0, 1800, 2700.000001],
            [
                (timestamp_at(0), timestamp_at(0), 2),
                (timestamp_at(1800), timestamp_at(1800), 1),
                just_too_late,
            ],
        ),
        ([900], [(timestamp_at(0), timestamp_at(1800), 4), just_too_late]),
    ]:
        add_file(tmp_path, ARRIVALS, map(reading, times))
        stored = vehicles.stream_vehicle_sessions(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert_rows(stored.select("first_seen", "last_seen", "n_rows"), sessions)
