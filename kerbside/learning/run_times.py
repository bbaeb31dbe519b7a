"""Predict bus run times between two stops.

Traffic has a multiplicative effect, so the model is trained on log run time. This also keeps predictions positive
and close to the median. Segments not seen in training are estimated from their length.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log, struct

from kerbside.functions.geo import haversine_distance_m, has_valid_coordinates
from kerbside.functions.numbers import clamp
from kerbside.learning import DEFAULT_CUTOFF
from kerbside.learning.regression import KeyedRegression, with_condition_features
from kerbside.operators.joins import join_dimension
from kerbside.reports.statuses import with_severity_as_of
from kerbside.schemas import STATUSES
from kerbside.service.calls import read_calls
from kerbside.service.hops import SEGMENT_KEY, find_hops
from kerbside.service.journeys import MAX_HOP_SECONDS
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import checkpoint, new_folder
from kerbside.sources.store import REPLACE, CommitFolder
from kerbside.warehouse.staging import stg_stoppoints

# Labels are relative to this baseline, so it is also the prediction of an unfitted model.
TYPICAL_HOP_SECONDS = 100


def build_hop_examples(
    hops: DataFrame, raw_statuses: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return hops with their `label` and the features known at departure: hour, line status and distance."""
    stop_coords = stops.filter(has_valid_coordinates()).select(
        "naptan_id", struct("latitude", "longitude")
    )
    hops = with_severity_as_of(hops.drop("vehicle_id"), raw_statuses, "left_at")
    for stop_col in SEGMENT_KEY:
        hops = join_dimension(
            hops,
            stop_coords.toDF(stop_col, f"{stop_col}_at"),
            stop_col,
            "left",
            hot=True,
        )
    examples = with_condition_features(
        hops, "left_at", haversine_distance_m(col("from_stop_at"), col("to_stop_at"))
    )
    label = log(col("run_seconds") / TYPICAL_HOP_SECONDS)
    return checkpoint(
        examples.withColumn("label", label).drop("from_stop_at", "to_stop_at")
    )


def fit_run_time_model(examples: DataFrame) -> KeyedRegression:
    return KeyedRegression.fit(
        examples, {"line": ["line_id"], "segment": SEGMENT_KEY}, prior_rows=3
    )


def predict_run_times(model: KeyedRegression, examples: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, clamped to the valid range of hop durations."""
    predicted_seconds = clamp(TYPICAL_HOP_SECONDS * exp("estimate"), 1, MAX_HOP_SECONDS)
    return model.transform(examples).withColumn("predicted_seconds", predicted_seconds)


def learn_run_times(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save a model on hops completed before the cutoff, then score hops departing at or after it."""
    hops = find_hops(read_calls(spark, data_dir))
    examples = build_hop_examples(
        hops, read_table(spark, data_dir, STATUSES), stg_stoppoints(spark, data_dir)
    )

    model_store = CommitFolder(spark, model_dir or new_folder(spark, "run-time-model"))
    staging_dir = model_store.new_draft()
    fit_run_time_model(examples.filter(col("arrived_at") < cut)).save(
        spark, staging_dir
    )
    model_store.commit(staging_dir, REPLACE)

    model = KeyedRegression.load(spark, model_store.latest_path())
    predictions = predict_run_times(model, examples.filter(col("left_at") >= cut))
    return predictions.select(
        "call_id", *SEGMENT_KEY, "left_at", "run_seconds", "predicted_seconds"
    )
