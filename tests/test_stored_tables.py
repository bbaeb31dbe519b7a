"""Tests for table commits, keyed tables, scratch storage and incremental model updates."""

from __future__ import annotations
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from kerbside.ingest.messages import parse_valid_records
from kerbside.schemas import ARRIVALS, LANDED_FILES, STATUSES
from kerbside.session import defaulting, run_concurrently
from kerbside.sources import folders
from kerbside.sources.inputs import read_table
from kerbside.sources.landing import explode_file_lines
from kerbside.sources.scratch import new_folder, shared_folder, workspace
from kerbside.sources.store import KeyedTable, StateTable, StoredTable
from kerbside.warehouse.marts import FACT_COLUMNS, with_status
from kerbside.warehouse.staging import stage_arrivals, stage_statuses
from kerbside.warehouse.upkeep import FactStore, compact_history, stop_dimension_upsert
from tests.support import (
    assert_rows,
    timestamp_at,
    failing_commit,
    make_df,
    track_shuffle_read_rows,
)

KEY_VALUE_SCHEMA = "key string, value long"
CHANGES_SCHEMA = f"{KEY_VALUE_SCHEMA}, change_type string"


def test_read_returns_only_completed_commits_since_last_replace(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "first")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("c", 3)]), "third")
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("again", 1)]), "first")
    with failing_commit("pairs"):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("lost", 4)]))

    assert_rows(table.read(), [("b", 2), ("c", 3)])
    reopened_table = StoredTable(spark, table.path, KEY_VALUE_SCHEMA)
    assert_rows(reopened_table.read(), [("b", 2), ("c", 3)])
    assert_rows(reopened_table.read_label("first"), [("a", 1)])


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            make_df(spark, KEY_VALUE_SCHEMA, []), "../elsewhere"
        )


def test_synchronise_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            [("same", None), ("changed", 1), ("gone", 1), (None, 1)],
        )
    )
    snapshot_rows = [("same", None), ("changed", None), ("new", 1), (None, 2)]
    table.synchronise(make_df(spark, KEY_VALUE_SCHEMA, snapshot_rows), "second")

    assert_rows(table.read(), snapshot_rows)
    assert_rows(
        table.read_changes("second"),
        [
            ("update", "changed", None),
            ("delete", "gone", 1),
            ("insert", "new", 1),
            ("update", None, 2),
        ],
    )


def test_higher_precedence_tombstone_survives_compaction_and_late_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], prefer=["value"]
    )
    table.apply(
        make_df(
            spark,
            CHANGES_SCHEMA,
            [("a", 5, "delete"), ("a", 6, "update"), ("b", 5, "delete")],
        )
    )
    for value in range(StateTable.APPENDS_BEFORE_MERGE):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("c", value)]), f"load-{value}")
    assert len(table.log.live_commits()) == 2

    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("c", -1)]), "load-0")
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 7), ("b", 4)]))
    assert_rows(table.read(), [("b", 4), ("c", 0)])


def test_per_batch_listings_and_reads_stay_bounded_as_state_grows(spark, tmp_path):
    listed_entry_counts, read_stats = [], []
    with patch.multiple(StateTable, APPENDS_BEFORE_MERGE=3, BUCKET_BYTES=8000):
        for batch_id in range(36):
            table, label = (
                StateTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]),
                f"batch-{batch_id}",
            )
            key_expr = f"if(id = 0, 'a', id || '-{batch_id}') as key"
            batch_df = spark.range(0, 1000, numPartitions=1).selectExpr(
                key_expr, "id as value"
            )
            with patch.object(
                folders, "names_in", wraps=folders.names_in
            ) as names_in_spy:
                table.append(batch_df, label)
                previous_state_df = table.read_near(
                    make_df(spark, KEY_VALUE_SCHEMA, [("a", 0)]), before=label
                )
            assert previous_state_df.filter("key = 'a'").count() == batch_id
            listed_entry_counts.append(
                sum(
                    len(folders.names_in(*call.args))
                    for call in names_in_spy.call_args_list
                )
            )
            read_stats.append(
                (len(previous_state_df.inputFiles()), previous_state_df.count())
            )

    assert table.read().count() == 36_000 and max(listed_entry_counts) <= 1
    assert all(n_files <= 5 and n_rows <= 5000 for n_files, n_rows in read_stats)


def test_single_row_merge_shuffles_only_affected_key(spark, tmp_path):
    arrival_df = make_df(
        spark,
        ARRIVALS,
        [
            {
                "id": "7",
                "lineId": "L",
                "timeToStation": 5,
                "timing_read": timestamp_at(0),
            }
        ],
    )
    history_df = arrival_df.withColumns(
        {"id": explode(sequence(lit(1), lit(5000)).cast("array<string>"))}
    )
    statuses_df = make_df(spark, STATUSES, [("L",)])
    store = FactStore(spark, str(tmp_path))
    store.merge(
        history_df.withColumns(
            {"timing_read": lit(timestamp_at(9)), "timeToStation": expr("9L")}
        ),
        statuses_df,
        "seed",
    )
    with track_shuffle_read_rows(spark) as shuffle_row_counts:
        changes_df = store.merge(arrival_df, statuses_df, "load")
    assert_rows(
        changes_df.select("change_type", "trip_id", "time_to_station"),
        [("update", "7", 5)],
    )
    assert 0 < sum(shuffle_row_counts) < 50


def test_fact_merge_matches_full_rebuild_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    history_df = read_table(spark, awkward_data, ARRIVALS)
    lines_df = explode_file_lines(read_table(spark, awkward_data, LANDED_FILES))
    arrivals_df = parse_valid_records(lines_df, "line_text", ARRIVALS)
    statuses_df = parse_valid_records(lines_df, "line_text", STATUSES).filter(
        "id != '10'"
    )

    store = FactStore(spark, str(tmp_path))
    store.merge(history_df, read_table(spark, awkward_data, STATUSES), "seed")
    changes_df = store.merge(arrivals_df, statuses_df, "load")
    assert_rows(
        changes_df.select("change_type").distinct(),
        [("insert",), ("update",), ("delete",)],
    )
    assert (
        store.merge(arrivals_df, statuses_df.limit(0), "same-load-again").collect()
        == []
    )

    rebuilt_df = with_status(
        stage_arrivals(history_df.union(arrivals_df)), stage_statuses(statuses_df)
    )
    assert_rows(store.fact.read(), rebuilt_df.select(FACT_COLUMNS))


def test_stop_dimension_upsert_is_idempotent(spark, awkward_data, tmp_path):
    first_run_df, second_run_df = (
        stop_dimension_upsert(spark, awkward_data, str(tmp_path)) for _ in range(2)
    )
    assert_rows(
        second_run_df, first_run_df.drop("change_type").selectExpr("*", "'none'")
    )


def test_compaction_shuffles_once_and_avoids_skew_from_large_days_and_duplicates(
    spark, tmp_path
):
    unique_df = spark.range(20_000).selectExpr(
        "string(id) as id", "timestamp_seconds(id div 100) as timestamp"
    )
    raw_df = unique_df.union(
        spark.range(20_000).selectExpr("string(null)", "timestamp(null)")
    )
    with track_shuffle_read_rows(spark) as shuffle_row_counts:
        compacted_df = compact_history(raw_df, str(tmp_path), rows_per_file=4000)
    assert_rows(compacted_df.drop("feed_day"), raw_df.distinct())
    assert sum(shuffle_row_counts) < 21_000 and max(shuffle_row_counts) < 4000


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert new_folder(spark, "test").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as materialise_outer:
        outer_df = materialise_outer(spark.range(3))
        with workspace(spark) as materialise_inner:
            inner_files = materialise_inner(spark.range(3)).inputFiles()
        assert outer_df.count() == 3 and not any(
            folders.exists(spark, file) for file in inner_files
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_config_defaults_preserve_explicit_settings_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaulting(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key) == "0"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
