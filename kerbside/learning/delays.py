"""Predict a bus's delay relative to its first announced arrival time, and the probability of a significant delay.

Delay accumulates along the route, so the regression target is *drift*: seconds of delay per second of lead time.
To avoid leakage, features use only what was known at the first reading: line, lead time, hour and line status.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, rint

from kerbside.functions.numbers import clamp
from kerbside.functions.times import HOUR, MINUTE, seconds_between
from kerbside.learning import DEFAULT_CUTOFF
from kerbside.learning.regression import KeyedRegression, with_condition_features
from kerbside.reports.statuses import with_severity_as_of
from kerbside.schemas import STATUSES
from kerbside.service.calls import read_calls
from kerbside.sources import folders
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import checkpoint, new_folder
from kerbside.sources.store import REPLACE, CommitFolder

LATE_AFTER_SECONDS = 120

# Clock errors can produce arbitrarily large drift, so training labels are clipped to this magnitude.
_MAX_DRIFT = 1.5


def build_delay_examples(calls: DataFrame, raw_statuses: DataFrame) -> DataFrame:
    """Return revised calls with their actual delay and features as of their first announcement."""
    lead_seconds = seconds_between("first_seen_at", "first_reading.expectedArrival")
    revised_calls = calls.filter("was_revised").select(
        "call_id",
        col("line_id").alias("final_line_id"),
        "arrived_at",
        "delay_seconds",
        "first_seen_at",
        col("first_reading.lineId").alias("line_id"),
        # Add a minute because a bus due now can still be late. Cap lead time at an hour, the tracking limit.
        (clamp(lead_seconds, 0, HOUR) + MINUTE).alias("exposure"),
    )
    examples = with_severity_as_of(revised_calls, raw_statuses, "first_seen_at")
    is_late = col("delay_seconds") > LATE_AFTER_SECONDS
    return checkpoint(
        with_condition_features(examples, "first_seen_at", col("exposure")).withColumn(
            "is_late", is_late
        )
    )


def split_train_test(examples: DataFrame, cut: datetime) -> tuple[DataFrame, DataFrame]:
    """Split calls into train (completed before the cutoff) and test (first announced at or after it) sets."""
    seen_before_cutoff = col("first_seen_at") < cut
    return examples.filter(
        seen_before_cutoff & (col("arrived_at") < cut)
    ), examples.filter(~seen_before_cutoff)


def _margin() -> Column:
    """Return predicted delay minus the lateness threshold, normalised by exposure as a proxy for uncertainty."""
    return (col("predicted_delay_seconds") - LATE_AFTER_SECONDS) / col("exposure")


@dataclass
class DelayModel:
    """A drift regression with an optional logistic model that converts its estimate into a lateness probability."""

    drift: KeyedRegression
    risk: LogisticRegressionModel | None = None

    @classmethod
    def fit(cls, examples: DataFrame, with_risk: bool) -> DelayModel:
        drift = clamp(col("delay_seconds") / col("exposure"), -_MAX_DRIFT, _MAX_DRIFT)
        model = cls(
            KeyedRegression.fit(
                examples.withColumn("label", drift),
                {"line": ["line_id"]},
                prior_rows=20,
            )
        )
        if with_risk and model.drift.shared:
            # Aggregate outcomes into margin bins of 0.01 so the iterative solver processes only a few hundred rows.
            outcomes = model.with_delay(examples).groupBy(
                "is_late", (rint(_margin() * 100) / 100).alias("margin")
            )
            counts = outcomes.count().select(
                col("is_late").cast("double").alias("label"),
                array_to_vector(array("margin")).alias("features"),
                "count",
            )
            model.risk = LogisticRegression(
                weightCol="count", family="binomial", regParam=1e-4
            ).fit(checkpoint(counts))
        return model

    def with_delay(self, examples: DataFrame) -> DataFrame:
        """Add `predicted_delay_seconds`."""
        return self.drift.transform(examples).withColumn(
            "predicted_delay_seconds", expr("estimate * exposure")
        )

    def with_risk(self, examples: DataFrame) -> DataFrame:
        """Add `late_risk`, defaulting to 0.5 if no risk model was fitted."""
        if self.risk is None:
            return examples.withColumn("late_risk", lit(0.5))
        features_df = self.with_delay(examples).withColumn(
            "features", array_to_vector(array(_margin()))
        )
        return self.risk.transform(features_df).withColumn(
            "late_risk", vector_to_array("probability")[1]
        )

    def save(self, model_store: CommitFolder) -> None:
        """Save the model and commit it as the current version in `model_store`."""
        staging_dir = model_store.new_draft()
        self.drift.save(model_store.spark, f"{staging_dir}/drift")
        if self.risk:
            self.risk.save(f"{staging_dir}/risk")
        model_store.commit(staging_dir, REPLACE)

    @classmethod
    def load(cls, model_store: CommitFolder) -> DelayModel:
        path = model_store.latest_path()
        has_risk = folders.exists(model_store.spark, f"{path}/risk")
        risk_model = LogisticRegressionModel.load(f"{path}/risk") if has_risk else None
        return cls(KeyedRegression.load(model_store.spark, f"{path}/drift"), risk_model)


def _train_and_save(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    cut: datetime,
    with_risk: bool,
) -> tuple[DelayModel, DataFrame]:
    """Train and save a model, then return the reloaded model and the test set."""
    examples = build_delay_examples(
        read_calls(spark, data_dir), read_table(spark, data_dir, STATUSES)
    )
    train_df, test_df = split_train_test(examples, cut)
    model_store = CommitFolder(spark, model_dir or new_folder(spark, "delay-model"))
    DelayModel.fit(train_df, with_risk).save(model_store)
    return DelayModel.load(model_store), test_df


def learn_arrival_correction(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a delay model and return actual and predicted delays for calls announced at or after the cutoff."""
    model, test_df = _train_and_save(spark, data_dir, model_dir, cut, with_risk=False)
    return model.with_delay(test_df).selectExpr(
        "call_id",
        "final_line_id as line_id",
        "delay_seconds",
        "predicted_delay_seconds",
    )


def learn_late_risk(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return actual lateness (over two minutes) and its predicted risk for calls announced at or after the cutoff."""
    model, test_df = _train_and_save(spark, data_dir, model_dir, cut, with_risk=True)
    return model.with_risk(test_df).selectExpr(
        "call_id", "final_line_id as line_id", "is_late", "late_risk"
    )
