"""Tests for the ML models: holdout accuracy, data leakage and small training sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from kerbside.learning import DEFAULT_CUTOFF, delays, demand, notices, run_times
from kerbside.schemas import ARRIVALS, STATUSES
from kerbside.service.calls import infer_calls
from kerbside.sources.store import CommitFolder
from kerbside.warehouse.staging import stg_arrivals
from tests.support import (
    assert_rows,
    timestamp_at,
    make_df,
    read_arrow,
    run_reference_sql,
    to_tuples,
)

TRAIN_TEST_CUTOFF = pd.Timestamp(DEFAULT_CUTOFF).tz_localize(None)
NOTICES_SCHEMA = "status_severity long, reason string"


def run_reference_sql_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def mean_absolute_error(y_true, y_pred) -> float:
    return np.abs(y_true - y_pred).mean()


@pytest.fixture(scope="module")
def revised_calls(medium_data) -> pd.DataFrame:
    return run_reference_sql_as_pandas(medium_data, "stop_calls").query(
        "n_readings >= 2"
    )


@pytest.fixture(scope="module")
def late_risk(
    spark, medium_data, tmp_path_factory
) -> tuple[pd.DataFrame, delays.DelayModel]:
    model_dir = str(tmp_path_factory.mktemp("model"))
    scored_pdf = delays.learn_late_risk(spark, medium_data, model_dir).toPandas()
    return scored_pdf, delays.DelayModel.load(CommitFolder(spark, model_dir))


def test_arrival_correction_outperforms_uncorrected_feed(
    spark, medium_data, revised_calls
):
    scored_table = delays.learn_arrival_correction(spark, medium_data).toArrow()
    columns = ["call_id", "line_id", "delay_seconds"]
    holdout_pdf = revised_calls[revised_calls.first_seen_at >= TRAIN_TEST_CUTOFF]
    assert_rows(
        scored_table.select(columns), holdout_pdf[columns].itertuples(index=False)
    )
    y_true, y_pred = (
        scored_table[name].to_numpy()
        for name in ("delay_seconds", "predicted_delay_seconds")
    )
    assert mean_absolute_error(y_true, y_pred) < 0.7 * mean_absolute_error(y_true, 0)


def test_late_risk_has_high_auc_and_lower_brier_score_than_base_rate(
    late_risk, revised_calls
):
    scored_pdf, _ = late_risk
    late_scores, on_time_scores = (
        scored_pdf.late_risk[scored_pdf.is_late == label].to_numpy()
        for label in (True, False)
    )
    base_rate = (
        revised_calls[revised_calls.arrived_at < TRAIN_TEST_CUTOFF].delay_seconds > 120
    ).mean()
    assert scored_pdf.late_risk.between(0, 1).all()
    assert (late_scores[:, None] > on_time_scores).mean() > 0.8
    assert ((scored_pdf.is_late - scored_pdf.late_risk) ** 2).mean() < 0.8 * (
        (scored_pdf.is_late - base_rate) ** 2
    ).mean()


def test_saved_model_ignores_future_readings_and_statuses(spark, late_risk):
    _, model = late_risk
    keys = {"id": "p", "vehicleId": "V", "lineId": "x1", "naptanId": "S"}
    first_reading = keys | {
        "timestamp": timestamp_at(0),
        "expectedArrival": timestamp_at(600),
    }
    status = {"id": "x1", "statusSeverity": 10, "created": timestamp_at(0)}

    def score(future_readings: list[dict], future_statuses: list[dict]) -> list[tuple]:
        calls_df = infer_calls(
            make_df(
                spark,
                ARRIVALS,
                [first_reading | overrides for overrides in [{}, *future_readings]],
            )
        )
        statuses_df = make_df(
            spark,
            STATUSES,
            [status | overrides for overrides in [{}, *future_statuses]],
        )
        scored_df = model.with_risk(delays.build_delay_examples(calls_df, statuses_df))
        return to_tuples(scored_df.select("predicted_delay_seconds", "late_risk"))

    baseline_scores = score([{"timestamp": timestamp_at(500)}], [])
    disrupted_scores = score(
        [
            {"timestamp": timestamp_at(200)},
            {
                "timestamp": timestamp_at(4000),
                "expectedArrival": timestamp_at(4100),
                "lineId": "other",
            },
        ],
        [{"statusSeverity": 0, "created": timestamp_at(0.000001)}],
    )
    assert len(baseline_scores) == 1
    assert baseline_scores == disrupted_scores


@pytest.mark.parametrize(("delay", "risk"), [(0, 0.0), (200, 1.0)])
def test_model_trained_on_single_call_predicts_after_save_and_load(
    spark, tmp_path, delay, risk
):
    keys = {"id": "p", "vehicleId": "V", "lineId": "L", "naptanId": "S"}
    rows = [
        keys
        | {
            "timestamp": timestamp_at(seen_at),
            "expectedArrival": timestamp_at(expected_at),
        }
        for seen_at, expected_at in [(0, 600), (600, 600 + delay)]
    ]
    examples_df = delays.build_delay_examples(
        infer_calls(make_df(spark, ARRIVALS, rows)), make_df(spark, STATUSES, [])
    )
    model_store = CommitFolder(spark, str(tmp_path))
    delays.DelayModel.fit(examples_df, with_risk=True).save(model_store)
    scored_df = delays.DelayModel.load(model_store).with_risk(examples_df)
    assert_rows(
        scored_df.select("predicted_delay_seconds", "late_risk"), [(float(delay), risk)]
    )


def test_run_time_model_outperforms_median_baseline(spark, medium_data):
    hops_pdf = run_reference_sql_as_pandas(medium_data, "hops")
    scored_pdf = run_times.learn_run_times(spark, medium_data).toPandas()
    median = hops_pdf[hops_pdf.arrived_at < TRAIN_TEST_CUTOFF].run_seconds.median()
    assert sorted(scored_pdf.call_id) == sorted(
        hops_pdf[hops_pdf.left_at >= TRAIN_TEST_CUTOFF].call_id
    )
    assert mean_absolute_error(
        scored_pdf.run_seconds, scored_pdf.predicted_seconds
    ) < 0.85 * mean_absolute_error(scored_pdf.run_seconds, median)


@pytest.mark.parametrize(
    ("job", "untrained"),
    [
        (delays.learn_arrival_correction, 0.0),
        (delays.learn_late_risk, 0.5),
        (run_times.learn_run_times, 100.0),
    ],
)
def test_models_handle_empty_and_edge_case_training_data(
    spark, awkward_data, job, untrained
):
    untrained_predictions = (
        job(spark, awkward_data, cut=timestamp_at(-86400)).toPandas().iloc[:, -1]
    )
    assert len(untrained_predictions) > 0
    assert np.allclose(untrained_predictions, untrained)

    trained_predictions = (
        job(spark, awkward_data, cut=timestamp_at(86400)).toPandas().iloc[:, -1]
    )
    assert np.isfinite(trained_predictions).all()
    assert trained_predictions.nunique() > 1


def test_severity_classifier_outperforms_majority_class_baseline(spark, large_data):
    raw_pdf = read_arrow(large_data, STATUSES).to_pandas()[
        ["id", "created", "statusSeverity", "reason"]
    ]
    labelled_pdf = (
        raw_pdf.dropna().drop_duplicates().query("reason not in ('', 'No disruptions')")
    )
    majority_class = labelled_pdf[
        labelled_pdf.created < DEFAULT_CUTOFF
    ].statusSeverity.mode()[0]
    scored_pdf = notices.learn_severity_from_reason(spark, large_data).toPandas()
    assert len(scored_pdf) == (labelled_pdf.created >= DEFAULT_CUTOFF).sum()
    accuracy = (scored_pdf.predicted_severity == scored_pdf.status_severity).mean()
    assert accuracy > (scored_pdf.status_severity == majority_class).mean() + 0.2


def test_severity_classifier_ignores_case_and_whitespace(spark):
    train_df = make_df(
        spark, NOTICES_SCHEMA, [(3, "Straße shut")] * 2 + [(9, "slow traffic")] * 3
    )
    test_df = make_df(
        spark,
        NOTICES_SCHEMA,
        [(0, "straße"), (0, " STRASSE\n"), (0, "Slow \t  TRAFFIC")],
    )
    assert_rows(
        notices.predict_severities(train_df, test_df).select("predicted_severity"),
        [(3,), (3,), (9,)],
    )


@pytest.mark.parametrize(("training", "expected"), [([], None), ([(-6, "123")], -6)])
def test_severity_classifier_handles_empty_or_single_row_training_data(
    spark, training, expected
):
    scored_df = notices.predict_severities(
        make_df(spark, NOTICES_SCHEMA, training),
        make_df(spark, NOTICES_SCHEMA, [(0, "flooding")]),
    )
    assert_rows(scored_df, [(0, "flooding", expected)])


def test_causes_are_extracted_from_causal_clauses(spark):
    # These notices are synthetic.
    expected = [
        (
            "OAK ROAD: Because of a burst pipe, until 10:00. Buses are diverted.",
            "burst pipe",
            4,
        ),
        ("Diverted owing to the\nBURST  pipe near Elm Lane", "burst pipe", 4),
        ("Delays due to a large burst pipe. Flooding is possible.", "burst pipe", 4),
        ("Burst pipe: expect delays.", "burst pipe", 4),
        ("OAK ROAD: After flooding. Buses are diverted.", "flooding", 2),
        ("Closed due to flooding", "flooding", 2),
        ("OAK ROAD: Because of an escaped swan. Buses are diverted.", "unexplained", 2),
        ("!!!", "unexplained", 2),
    ]
    assert_rows(
        notices.label_causes(
            make_df(spark, "reason string", [row[:1] for row in expected])
        ),
        expected,
    )


def test_sample_notices_group_into_few_topics_found_in_their_text(spark, large_data):
    labelled_pdf = notices.disruption_topics(spark, large_data).toPandas()
    assert {"resurfacing", "flooding", "burst pipe"} <= set(labelled_pdf.topic)
    assert labelled_pdf.topic.nunique() < len(labelled_pdf) / 20
    assert all(
        topic in reason.lower()
        for topic, reason in zip(labelled_pdf.topic, labelled_pdf.reason)
    )


def test_equal_profiles_share_a_cluster_even_with_fewer_stops_than_clusters(spark):
    rows = [
        ("a", timestamp_at(0)),
        ("a", timestamp_at(3600)),
        *[("b", timestamp_at(3601)), ("b", timestamp_at(86400))] * 3,
        ("c", timestamp_at(7200)),
    ]
    clustered_df = demand.cluster_profiles(
        make_df(spark, "naptan_id string, expected_arrival timestamp", rows)
    )
    cluster_by_stop = dict(to_tuples(clustered_df, "naptan_id", "cluster_no"))
    assert cluster_by_stop["a"] == cluster_by_stop["b"] != cluster_by_stop["c"]


def test_forecast_ignores_data_after_cutoff(spark, awkward_data):
    arrivals_df = stg_arrivals(spark, awkward_data)
    cutoff = timestamp_at(86400)
    expected_df = demand.forecast_hourly_arrivals(
        arrivals_df.where(col("expected_arrival") < cutoff), cutoff
    )
    assert_rows(
        demand.forecast_hourly_arrivals(arrivals_df, cutoff).drop("num_arrivals"),
        expected_df.drop("num_arrivals"),
    )


def test_forecast_is_zero_for_stale_history(spark):
    arrivals_df = make_df(
        spark,
        "line_id string, expected_arrival timestamp",
        [("L", timestamp_at(-86400 * 365 * 56))],
    )
    assert_rows(
        demand.forecast_hourly_arrivals(arrivals_df, timestamp_at(0), n_hours=1),
        [("L", timestamp_at(0), 0, 0.0)],
    )
