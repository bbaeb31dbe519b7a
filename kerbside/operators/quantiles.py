"""Exact integer quantiles, computed from histograms instead of sorted rows.

A quantile is the smallest value with at least the given percentage of a group's values at or below it.
Counts are partially aggregated before the shuffle, so a group's size is its number of distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, when

from kerbside.functions.numbers import floor_div
from kerbside.operators.joins import join_dimension


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its count `n`."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the inclusive cumulative count `n_up_to` and the group total `n_total` to a histogram.

    A single task sorts each group's distinct values, so use this for low-cardinality data such as whole seconds.
    """
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "n_up_to": F.sum("n").over(window.orderBy(value_col)),
            "n_total": F.sum("n").over(window),
        }
    )


def _reaches_percentile(count: Column, percent: int) -> Column:
    return count * 100 >= col("n_total") * percent


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression that selects a quantile from the output of `with_cumulative_counts`."""
    return F.min(when(_reaches_percentile(col("n_up_to"), percent), col(value_col)))


def mean(value_col: str) -> Column:
    """Return an aggregate expression for the mean of a histogram."""
    return F.sum(col(value_col).cast("double") * col("n")) / F.sum("n")


def high_cardinality_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    band_width: int = 1 << 18,
) -> DataFrame:
    """Compute quantiles of a high-cardinality histogram, with one row per group and a column per `percents` entry.

    Values are first bucketed into bands to find the band containing each quantile. Only those bands, of at
    most `band_width` rows each, are sorted. Keys must not be NULL.
    """
    banded = counts.withColumn("_band", floor_div(col(value_col), band_width))
    band_counts = with_cumulative_counts(
        banded.groupBy(*keys, "_band").agg(F.sum("n").alias("n")), keys, "_band"
    )

    n_before = col("n_up_to") - col("n")
    contains_quantile = [
        _reaches_percentile(col("n_up_to"), percent)
        & ~_reaches_percentile(n_before, percent)
        for percent in percents.values()
    ]
    quantile_bands = band_counts.filter(
        array_contains(array(contains_quantile), True)
    ).select(*keys, "_band", "n_total", n_before.alias("n_before"))

    band_running_count = F.sum("n").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        join_dimension(banded, quantile_bands, [*keys, "_band"], hot=True)
        .withColumn("n_up_to", col("n_before") + band_running_count)
        .groupBy(*keys)
        .agg(
            *(
                quantile(value_col, percent).alias(name)
                for name, percent in percents.items()
            )
        )
    )
