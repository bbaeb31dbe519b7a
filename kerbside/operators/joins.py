"""Skew-tolerant joins: dimension lookups, interval joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    last,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from kerbside.functions.numbers import floor_div
from kerbside.functions.text import all_not_null
from kerbside.operators.sequences import SLICE_COLUMN, assign_range_slices


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    hot: bool = False,
) -> DataFrame:
    """Join to a dimension with one row per key and add its non-key columns. NULL keys never match.

    Dimensions grow with the data, so no broadcast is forced. Spark broadcasts a dimension under its size
    threshold; otherwise it shuffles, and adaptive query execution (AQE) splits skewed partitions. However, AQE
    will not split a join that shares its shuffle with an adjacent aggregation on the same key. Set `hot` when
    keys may be skewed: it adds a redundant join condition that forces a separate shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = [f"_{key}_in_dimension" for key in keys]
    conditions = [col(left) == col(right) for left, right in zip(keys, right_keys)]
    if hot:
        conditions.append(array(keys[0]) == array(right_keys[0]))
    return df.join(
        dimension.withColumnsRenamed(dict(zip(keys, right_keys))), conditions, how
    ).drop(*right_keys)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all of its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in `keys_df`: the complement of `semi_join`."""
    return _null_safe_join(df, keys_df, "left_anti")


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    # A null-safe join never shares its shuffle with an aggregation, so skewed partitions can always be split.
    right_keys = [f"_{key}_wanted" for key in keys_df.columns]
    conditions = [
        col(left).eqNullSafe(col(right))
        for left, right in zip(keys_df.columns, right_keys)
    ]
    return df.join(keys_df.distinct().toDF(*right_keys), conditions, how)


def repartition_for_join(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by non-skewed keys ahead of a join with high fan-out.

    AQE sizes tasks by their input, so it would coalesce such a join into very few tasks. An explicit
    partition count prevents that.
    """
    spark = df.sparkSession
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    position_col: str,
    bounds: tuple[str, str],
    bucket_widths: Sequence[int],
) -> DataFrame:
    """Join each point to the intervals of its key that contain it. Positions are integers; bounds are inclusive.

    Bucketing the positions turns the range condition into an equi-join and spreads a hot key over all the
    buckets it covers. Each interval uses the smallest of `bucket_widths` that fits it, so short intervals
    are not compared with every point in a wide bucket.
    """
    start, end = (col(name) for name in bounds)
    *smaller_widths, max_width = widths = [
        lit(width).cast("long") for width in sorted(bucket_widths)
    ]
    width = col("_width")

    best_width = coalesce(
        *(when(end - start < candidate, candidate) for candidate in smaller_widths),
        max_width,
    )
    bucketed_intervals = (
        intervals.filter(start <= end)
        .withColumn("_width", best_width)
        .withColumn(
            "_bucket", explode(sequence(floor_div(start, width), floor_div(end, width)))
        )
    )
    bucketed_points = points.withColumn("_width", explode(array(widths))).withColumn(
        "_bucket", floor_div(col(position_col), width)
    )
    join_keys = [*keys, "_width", "_bucket"]
    pairs = repartition_for_join(bucketed_points, *join_keys).join(
        repartition_for_join(bucketed_intervals, *join_keys), join_keys
    )
    return pairs.filter(col(position_col).between(start, end)).drop("_width", "_bucket")


def asof_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to its key's latest change with `valid_from_col` at or before the row's `time_col`.

    Unmatched rows get NULLs. `changes` must have one row per key and `valid_from_col`.

    To avoid comparing each row with every change for its key, the distinct lookup times are merged with the
    changes in time order and range-partitioned into evenly sized slices. A second pass, over one row per key
    and slice, finds the change in effect at the start of each slice.
    """
    value_cols = [name for name in changes.columns if name != key]
    lookups = df.select(key, time_col).filter(all_not_null(key, time_col)).distinct()
    change_events = changes.select(
        key, col(valid_from_col).alias(time_col), struct(*value_cols).alias("_change")
    )
    timeline = assign_range_slices(
        change_events.unionByName(lookups, allowMissingColumns=True), key, time_col
    )

    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        timeline.groupBy(key, SLICE_COLUMN)
        .agg(max_by("_change", f"_change.{valid_from_col}").alias("_closing"))
        .select(
            key,
            SLICE_COLUMN,
            last("_closing", ignorenulls=True).over(preceding_slices).alias("_opening"),
        )
    )

    is_lookup = col("_change").isNull()
    window = (
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy(time_col, is_lookup)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "_latest", last("_change", ignorenulls=True).over(window)
    )
    lookup_results = (
        forward_filled.filter(is_lookup)
        .join(initial_states, [key, SLICE_COLUMN], "left")
        .select(key, time_col, coalesce("_latest", "_opening").alias("_answer"))
    )
    return join_dimension(df, lookup_results, [key, time_col], "left", hot=True).select(
        *df.columns, "_answer.*"
    )
