"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from kerbside.catalog import JOBS
from kerbside.ingest.messages import parse_valid_records
from kerbside.quality import suite
from kerbside.quality.checks import run_checks
from kerbside.reports.statuses import with_severity_as_of
from kerbside.schemas import ARRIVALS, MESSAGES, STATUSES
from kerbside.session import BYTES_PER_TASK_SETTING, defaulting
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import workspace
from kerbside.warehouse.marts import build_mart_models, staging_models, with_status
from kerbside.warehouse.staging import (
    read_raw_tables,
    materialize_staging,
    stage_statuses,
)
from tests.support import add_file, make_df, track_shuffle_read_rows


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_busiest_stations_reads_seven_columns_and_ranks_before_shuffle(
    spark, small_data, plan
):
    plan_text = plan(JOBS["busiest_stations"](spark, small_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*timing_read.*)>", plan_text)
    assert len(read_schema.split(",")) == 7
    assert re.search(r"timing_read#\d+ ASC.*row_number\(\), 1, Partial", plan_text)
    assert "TakeOrderedAndProject" in plan_text


@pytest.mark.parametrize("n_files", [8, 32])
def test_rows_sorted_per_task_stay_bounded_as_history_grows(spark, tmp_path, n_files):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set(BYTES_PER_TASK_SETTING, "32k")
    for file_index in range(n_files):
        add_file(tmp_path, ARRIVALS, [{"id": f"{file_index}-{n}"} for n in range(1000)])
    partition_counts_df = (
        read_table(session, str(tmp_path), ARRIVALS)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(n_rows for _, n_rows in partition_counts_df.collect()) <= 3000
    assert JOBS["stg_arrivals"](session, str(tmp_path)).count() == 1000 * n_files


@pytest.mark.parametrize(
    "name",
    [
        "stg_arrivals",
        "late_data_refresh",
        "publish_marts",
        "time_to_station",
        "fct_arrivals",
        "line_wait_rollup",
        "minutes_to_arrival",
        "fact_merge",
        "arrivals_enriched",
        "check_accepted_values",
        "quality_report",
    ],
)
def test_jobs_that_rank_history_use_small_input_splits(spark, empty_data, name):
    session = spark.newSession()
    JOBS[name](session, empty_data)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(16 << 20)


def test_smaller_configured_split_size_is_preserved(spark, empty_data):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2MB")
    read_table(session, empty_data, ARRIVALS)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "2MB"


def test_three_marts_share_one_aggregate_and_checks_prune_columns(
    spark, small_data, plan
):
    with workspace(spark) as materialize:
        staged = materialize_staging(read_raw_tables(spark, small_data), materialize)
        models = {**staging_models(staged), **build_mart_models(staged, materialize)}
        assert (
            len(
                {
                    tuple(models[name].inputFiles())
                    for name in ("dim_lines", "dim_stoppoints", "active_stops")
                }
            )
            == 1
        )
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>", plan(run_checks(models, suite.DECLARED_CHECKS))
        )
    scanned_columns = {
        column.split(":")[0]
        for read_schema in read_schemas
        for column in read_schema.split(",")
    }
    assert len(read_schemas) <= 12 and scanned_columns & set(
        staged.arrivals.columns
    ) <= set(suite.CHECKED_ARRIVAL_COLUMNS)


def test_asof_join_splits_hot_key_within_one_hour_across_tasks(spark):
    line_id_expr = "if(id % 3 = 0, 'hot', string(id % 500))"
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        f"{line_id_expr} as line", "id as n"
    )
    statuses_df = skewed_df.selectExpr(
        "line as id",
        "timestamp_millis(2 * n) as created",
        "n div 4500 as statusSeverity",
    )
    events_df = skewed_df.selectExpr(
        "line as line_id", "timestamp_millis(2 * n + 1) as at", "n div 4500 as expected"
    )
    with defaulting(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), track_shuffle_read_rows(spark) as shuffle_row_counts:
        assert (
            with_severity_as_of(events_df, statuses_df, "at")
            .where("status_severity = expected")
            .count()
            == 30_000
        )
    assert 0 < max(shuffle_row_counts) < events_df.where("line_id = 'hot'").count()


def test_stop_calls_filters_are_pushed_down_to_scan(spark, small_data, plan):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(expectedArrival\)",
        plan(JOBS["stop_calls"](spark, small_data)),
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("stg_arrivals", 1),
        ("stop_calls", 2),
        ("departure_boards", 2),
        ("vehicle_journeys", 3),
        ("headway_regularity", 4),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_python_udfs(
    spark, small_data, plan, name, n_shuffles
):
    plan_text = plan(JOBS[name](spark, small_data), "simple")
    assert plan_text.count("Exchange ") == n_shuffles
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan_text)


def test_prediction_accuracy_scans_history_once(spark, small_data, plan):
    with defaulting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        accuracy_df = JOBS["prediction_accuracy"](spark, small_data)
        assert accuracy_df.collect()
    final_plan = plan(accuracy_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_payload_is_parsed_once_when_validating_all_fields(spark, small_data, plan):
    records_df = parse_valid_records(
        read_table(spark, small_data, MESSAGES), "payload", ARRIVALS
    )
    assert plan(records_df.where("id is not null")).count("from_json(") == 1


def test_skew_join_splits_hot_key_between_aggregations_without_broadcast(spark, plan):
    line_id_expr = "if(id % 3 = 0, '0', string(id % 500)) as line_id"
    arrivals_df = spark.range(0, 60_000, numPartitions=8).selectExpr("id", line_id_expr)
    statuses_df = stage_statuses(
        make_df(spark, STATUSES, [(str(line),) for line in range(500)])
    )
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with defaulting(spark, skew_join_config):
        line_totals_df = (
            with_status(arrivals_df, statuses_df)
            .groupBy("line_id")
            .agg(F.sum("id").alias("total"))
        )
        assert sum(line.total for line in line_totals_df.collect()) == sum(
            range(60_000)
        )
    assert "skew=true" in plan(line_totals_df, "simple")
