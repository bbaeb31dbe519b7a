"""Linear regression on condition features, plus an additive effect per line, segment or other key.

Condition features (time of day, weekend, line status and one numeric size) have low cardinality, so labels are
averaged per combination and MLlib fits those averages. Key cardinality grows with the network, so per-key effects
are stored as tables, computed by aggregation and applied with joins, which avoids one-hot encoding the keys.
Each effect table is fitted on the residuals of the preceding stages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    map_from_arrays,
    rint,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from kerbside.functions.times import utc_date, utc_hour_of_day
from kerbside.operators.joins import join_dimension
from kerbside.schemas import DISRUPTED, GOOD_SERVICE
from kerbside.session import run_concurrently
from kerbside.sources import folders
from kerbside.sources.scratch import checkpoint

# Offset of each feature group in the feature vector.
_WEEKDAY_HOURS = 0
_WEEKEND_HOURS = 24
_SEVERITIES = 48
_OTHER_STATUS = 59
_UNKNOWN_SIZE = 60
_LOG_SIZE = 61
_SATURDAY = 5


def with_condition_features(df: DataFrame, time_col: str, size: Column) -> DataFrame:
    """Add `conditions`, encoding the hour of `time_col`, `status_severity` and the log of a nullable `size`.

    The encoding is sparse: each of the three is a feature vector index and its value; all other features are 0.
    """
    is_weekend = weekday(utc_date(time_col)) >= _SATURDAY
    severity = col("status_severity")
    log_size = rint(log1p(size) * 10) / 10
    positions = array(
        utc_hour_of_day(time_col)
        + when(is_weekend, _WEEKEND_HOURS).otherwise(_WEEKDAY_HOURS),
        when(
            severity.between(DISRUPTED, GOOD_SERVICE),
            _SEVERITIES + severity.cast("int"),
        ).otherwise(_OTHER_STATUS),
        when(log_size.isNull(), _UNKNOWN_SIZE).otherwise(_LOG_SIZE),
    )
    values = array(lit(1.0), lit(1.0), coalesce(log_size, lit(1.0)))
    return df.withColumn(
        "conditions", struct(positions.alias("positions"), values.alias("values"))
    )


def _feature_vector() -> Column:
    values_by_position = map_from_arrays("conditions.positions", "conditions.values")
    all_positions = sequence(lit(0), lit(_LOG_SIZE))
    return array_to_vector(
        F.transform(
            all_positions, lambda i: zeroifnull(try_element_at(values_by_position, i))
        )
    )


@dataclass
class KeyedRegression:
    """Predict `label` from `conditions` and key columns. Unseen keys have zero effect; an unfitted model predicts 0."""

    shared: LinearRegressionModel | None = None
    effects: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, examples: DataFrame, keys: Mapping[str, Sequence[str]], prior_rows: float
    ) -> KeyedRegression:
        """Fit the shared model and one effect table per entry of `keys`, shrunk toward 0 by pseudo-count `prior_rows`."""
        averages = examples.groupBy("conditions").agg(
            avg("label").alias("label"), count("*").alias("n")
        )
        averages = checkpoint(averages.withColumn("features", _feature_vector()))
        if averages.isEmpty():
            return cls()
        model = cls(
            LinearRegression(weightCol="n", solver="normal", regParam=1e-3).fit(
                averages
            )
        )
        effect = F.sum(col("label") - col("estimate")) / (count("*") + prior_rows)
        for name, key_cols in keys.items():
            model.effects[name] = checkpoint(
                model.transform(examples).groupBy(*key_cols).agg(effect.alias("effect"))
            )
        return model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as the `estimate` column."""
        df = df.withColumn("estimate", self._shared_estimate())
        for effects in self.effects.values():
            df = join_dimension(df, effects, effects.columns[:-1], "left", hot=True)
            df = df.withColumn("estimate", col("estimate") + zeroifnull("effect")).drop(
                "effect"
            )
        return df

    def _shared_estimate(self) -> Column:
        """Evaluate the linear model as a three-term sparse dot product to avoid building a vector per row."""
        if self.shared is None:
            return lit(0.0)
        weights = lit(self.shared.coefficients.toArray())
        positions = col("conditions.positions")
        values = col("conditions.values")
        return sum(
            (weights[positions[i]] * values[i] for i in range(3)),
            lit(self.shared.intercept),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        folders.create(spark, path)
        write_jobs = [
            partial(df.write.parquet, f"{path}/effects/{name}")
            for name, df in self.effects.items()
        ]
        if self.shared:
            write_jobs.append(partial(self.shared.write().save, f"{path}/shared"))
        run_concurrently(spark, write_jobs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyedRegression:
        if not folders.exists(spark, f"{path}/shared"):
            return cls()
        names = sorted(folders.names_in(spark, f"{path}/effects"))
        effects = {name: spark.read.parquet(f"{path}/effects/{name}") for name in names}
        return cls(LinearRegressionModel.load(f"{path}/shared"), effects)
