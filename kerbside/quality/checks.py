"""Data quality checks: unique, not null, accepted values, column types and freshness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kerbside.functions.times import seconds_between
from kerbside.operators.shaping import union_all

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    """A check on one model column. NULL fails only `not_null`; the empty string is treated as a regular value."""

    model: str
    column: str
    name: str
    accepted: tuple[str, ...] = ()

    def is_violated(self) -> Column:
        """Return a predicate matching the `value_counts` rows that violate this check."""
        if self.name == UNIQUE:
            is_invalid = isnotnull("value") & (col("n_records") > 1)
        elif self.name == NOT_NULL:
            is_invalid = isnull("value")
        elif self.name == ACCEPTED_VALUES:
            is_invalid = ~col("value").isin(*self.accepted)
        else:
            raise ValueError(f"unknown check {self.name!r}")
        return (
            (col("model") == self.model)
            & (col("column_name") == self.column)
            & is_invalid
        )

    def failures(self) -> Column:
        """Return a failure count aggregate over `value_counts`: rows for `not_null`, distinct values otherwise."""
        weight = col("n_records") if self.name == NOT_NULL else 1
        return coalesce(F.sum(when(self.is_violated(), weight)), lit(0))


def value_counts(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Count occurrences of each value in each checked column, using one scan per model and a single shuffle."""

    def unpivot_checked_columns(model: str) -> DataFrame:
        columns = sorted({check.column for check in checks if check.model == model})
        string_df = models[model].select(
            lit(model).alias("model"), *(col(name).cast("string") for name in columns)
        )
        return string_df.unpivot("model", columns, "column_name", "value")

    values_df = union_all(
        map(unpivot_checked_columns, sorted({check.model for check in checks}))
    )
    return values_df.groupBy("model", "column_name", "value").agg(
        count("*").alias("n_records")
    )


def find_invalid_values(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the values that violate any check, with their row counts."""
    has_violation = array_contains(
        array(*(check.is_violated() for check in checks)), True
    )
    return (
        value_counts(models, checks)
        .filter(has_violation)
        .withColumnRenamed("value", "bad_value")
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures`. All checks share one plan, so a failure does not stop the rest."""
    results = (
        struct(lit(check.model), lit(check.column), lit(check.name), check.failures())
        for check in checks
    )
    report_df = (
        value_counts(models, checks)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
    )
    return report_df.toDF("model", "column_name", "check_name", "failures").withColumn(
        "passed", col("failures") == 0
    )


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per NULL value in `columns`, prepending the NULL column's name as `column_name`."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    incomplete_df = df.filter(" or ".join(f"`{name}` is null" for name in columns))
    return incomplete_df.select(explode(null_columns).alias("column_name"), "*")


class ColumnTypeError(TypeError):
    """Raised when a model's columns do not match their declared types."""


def validate_column_types(
    model: str, df: DataFrame, expected_types: Mapping[str, str]
) -> None:
    """Raise `ColumnTypeError` if an expected column is missing or has the wrong type. Only inspects the schema."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, not {expected}"
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if mismatches:
        raise ColumnTypeError(f"{model}: {'; '.join(mismatches)}")


def check_freshness(
    df: DataFrame,
    column: str,
    as_of: Sequence[datetime],
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return the latest timestamp's age and freshness status at each `as_of`. The status is `error` if there is none."""
    age = col("age_seconds")
    status = when(age <= warn_after.total_seconds(), "pass").when(
        age <= error_after.total_seconds(), "warn"
    )
    return (
        df.agg(F.max(column).alias("max_loaded_at"))
        .select(explode(lit(list(as_of))).alias("as_of"), "max_loaded_at")
        .withColumn("age_seconds", seconds_between("max_loaded_at", "as_of"))
        .withColumn("freshness", status.otherwise("error"))
    )
