"""Operators on ordered rows: lag, running totals, runs of equal values and sessionization.

A window partitioned only by key would sort all of a key's rows in one task. Instead, rows are split into
ordered slices that are processed independently, then combined using only one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from kerbside.functions.numbers import floor_div
from kerbside.functions.times import DAY, MICROS_PER_SECOND, micros_between
from kerbside.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, *order: str, position: str | None = None
) -> DataFrame:
    """Range-partition and checkpoint the rows, adding a `SLICE_COLUMN` ID that increases with the sort order.

    Slices are roughly equal in size even with skewed data. Calendar-based slices need no extra pass, but only bound a
    slice's time span, not its row count. If given, `position` names a column that increments by one within a slice.
    """
    sliced = df.repartitionByRange(*order)
    if position:
        sliced = sliced.sortWithinPartitions(*order).withColumn(
            position, monotonically_increasing_id()
        )
    return checkpoint(sliced.withColumn(SLICE_COLUMN, spark_partition_id()))


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Number all rows from 1 in the given order. Rows are shuffled once, and one offset per slice is broadcast."""
    sliced = assign_range_slices(df, *order, position=output_col)
    sizes = sliced.groupBy(col(SLICE_COLUMN).alias("slice")).agg(
        count("*").alias("n"), F.max(output_col).alias("last")
    )
    totals = with_running_total(
        checkpoint(sizes), [], "slice", "n", expr("slice div 4096"), "through"
    )
    offsets = totals.selectExpr(f"slice as {SLICE_COLUMN}", "through - last as _shift")
    return (
        sliced.join(broadcast(offsets), SLICE_COLUMN)
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop(SLICE_COLUMN, "_shift")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    reach: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add `previous`: the key's preceding row if it is at most `reach` seconds older, otherwise NULL.

    `previous` is a struct of `time_col` and the `carry` columns. `df` must be pre-aggregated to one row per
    key and epoch second, so a key has at most 86,400 rows per day. Each day is sorted independently,
    together with a copy of the last `reach` seconds of the previous day.
    """
    epoch_seconds = col(time_col)
    event_day = floor_div(epoch_seconds, DAY)
    window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    previous = col("previous")
    return (
        df.withColumn(
            "_day", explode(sequence(event_day, floor_div(epoch_seconds + reach, DAY)))
        )
        .withColumn("previous", lag(struct(time_col, *carry)).over(window))
        .filter(col("_day") == event_day)
        .withColumn(
            "previous", when(epoch_seconds - previous[time_col] <= reach, previous)
        )
        .drop("_day")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value_col: str,
    slice_id: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of `value_col` per key, up to and including the current row's `position`.

    `slice_id` must not decrease as `position` increases.
    """
    sliced = df.withColumn(SLICE_COLUMN, slice_id)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys, SLICE_COLUMN, F.sum("_sum").over(preceding_slices).alias("_before")
        )
    )
    slice_running_total = F.sum(value_col).over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(position)
    )
    return (
        sliced.join(offsets, [*keys, SLICE_COLUMN], "left")
        .withColumn(output_col, zeroifnull("_before") + slice_running_total)
        .drop(SLICE_COLUMN, "_before")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: str, value_col: str, slice_id: Column
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-NULL `value_col`.

    `df` must have one row per key and position, and `slice_id` must not decrease as `position` increases.
    The result has the keys, `value_col`, `n_rows`, `run_start`, and the `next_start` and `next_value` of the
    following run, which are NULL for a key's last run.

    Runs in the interior of a slice are final after the first pass. Only the first and last run of each slice
    are merged across slices.
    """
    sliced = df.select(
        *keys, slice_id.alias(SLICE_COLUMN), col(position).alias("run_start"), value_col
    )
    slice_keys = [*keys, SLICE_COLUMN]
    single_row_runs = sliced.withColumns({"n_rows": lit(1), "_next": lit(None)})
    local_runs = _merge_adjacent_runs(single_row_runs, slice_keys, value_col)

    is_boundary = (col("_run") == 1) | col("_next").isNull()
    boundary_runs = _merge_adjacent_runs(
        local_runs.filter(is_boundary), keys, value_col
    )
    return (
        local_runs.filter(~is_boundary)
        .drop(SLICE_COLUMN)
        .unionByName(boundary_runs)
        .select(
            *keys,
            value_col,
            "n_rows",
            "run_start",
            col("_next.run_start").alias("next_start"),
            col(f"_next.{value_col}").alias("next_value"),
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge adjacent partial runs with the same value. A non-NULL `_next` marks the end of a run."""
    window = Window.partitionBy(*keys).orderBy("run_start")
    is_same_run = (
        lag(when(col("_next").isNull(), col(value_col)))
        .over(window)
        .eqNullSafe(col(value_col))
    )
    next_run = coalesce("_next", lead(struct("run_start", value_col)).over(window))
    return (
        runs.withColumns({"_starts": ~is_same_run, "_following": next_run})
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.sum("n_rows").alias("n_rows"),
            max_by("_following", "run_start").alias("_next"),
        )
    )


def with_session_start(
    spans: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    gap_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add each time span's session start. A key's spans share a session if they are at most `gap_seconds` apart.

    Group by the keys and the new column to get sessions. Pre-aggregate events into periods as long as the gap
    first: events in one such period always share a session, the aggregation happens before the shuffle, and
    it leaves a few dozen spans per key and day regardless of event volume.
    """
    start, end = bounds
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        micros_between(max_previous_end, start) <= gap_seconds * MICROS_PER_SECOND,
        lit(False),
    )
    return spans.withColumn(output_col, when(~is_same_session, col(start))).withColumn(
        output_col, F.max(output_col).over(window)
    )
