"""Top-N selection, per group and across a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    rank,
    row_number,
)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group in the given order, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so each input partition sends at most `n` rows
    per group, regardless of group size. NULL keys form their own group.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def keep_top_ranked(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows of each group, including ties."""
    ranked = rows.withColumn(
        "_place", rank().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col("_place") == 1).drop("_place")


def top_k(rows: DataFrame, metric_col: str, key: str, k: int) -> DataFrame:
    """Return the `k` rows with the highest metric, breaking ties by ascending key for a deterministic result."""
    return rows.orderBy(desc_nulls_last(metric_col), asc_nulls_first(key)).limit(k)
