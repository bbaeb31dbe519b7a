"""Size-balanced sharding by sample-based range partitioning, using only built-in Spark functions.

Rows are ordered by a hash of their group, which interleaves sources and keeps each group contiguous. Keys are sampled
in proportion to row size, and the sample quantiles become range boundaries. Each range's exact size is then computed,
and oversized ranges are resampled and split again, within a group if necessary. Finally, each range is sorted
independently and exact cumulative sizes determine the shard boundaries, so sampling error never affects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.sources.scratch import Materializer, write_scratch_table, workspace

_SAMPLES_PER_RANGE = 32

# Length of a key's group prefix in hex digits, and a sentinel that sorts after every digit.
_GROUP_DIGITS, _AFTER = 16, "~"


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    order: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add or replace a zero-based `shard` column and a contiguous, zero-based `slot` within each shard.

    Rows with the same `group` share a shard, unless their total size exceeds both the largest row and `tolerance`
    times the mean shard size; such groups are split by a hash of `order`. Each shard's total `size` deviates from the
    mean by at most the greater of those two limits. The result is independent of the sample, and also of the input
    partitioning if `order` is unique.

    NULL is an ordinary `group` or `order` value, and sizes that are NULL or below 1 count as 1. Duplicate rows each
    get a slot. With fewer rows than shards, some shards are empty.
    """
    key_parts = (xxhash64(group), xxhash64(order), monotonically_increasing_id())
    keyed = write_scratch_table(
        df.select(
            struct("*").dropFields("shard", "slot").alias("row"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            concat(
                *(lpad(F.hex(part), _GROUP_DIGITS, "0") for part in key_parts)
            ).alias("key"),
        )
    ).withColumn("group", substring("key", 1, _GROUP_DIGITS))
    total_size, max_row_size = keyed.agg(
        coalesce(F.sum("size"), lit(1)), zeroifnull(F.max("size"))
    ).first()
    n_ranges = 2 * max(
        n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    with workspace(df.sparkSession) as materialize:
        partitioned, range_stats = _cut_into_ranges(
            keyed, total_size / n_ranges, materialize
        )
        range_offsets = write_scratch_table(_compute_range_offsets(range_stats))

    key_window = Window.partitionBy("range").orderBy("group", "key")
    range_start = col("weight_before")
    row_end = range_start + F.sum("size").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    group_end = coalesce(
        "lone_end",
        range_start + F.sum("size").over(Window.partitionBy("range").orderBy("group")),
    )
    group_size = coalesce(
        "lone_size", F.sum("size").over(Window.partitionBy("range", "group"))
    )
    colocate_group = group_size <= max(max_row_size, tolerance * total_size / n_shards)
    midpoint = when(colocate_group, group_end - group_size / 2).otherwise(
        row_end - col("size") / 2
    )
    assigned = partitioned.join(broadcast(range_offsets), "range").select(
        "row",
        floor(midpoint * n_shards / total_size).cast("int").alias("shard"),
        (col("n_rows_before") + row_number().over(key_window)).alias("rank"),
    )
    first_ranks = assigned.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return assigned.join(broadcast(first_ranks), "shard").selectExpr(
        "row.*", "shard", "rank - first_rank as slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`, with each file holding consecutive slots in order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_range_offsets(range_stats: DataFrame) -> DataFrame:
    """Compute the cumulative weight and row count before each range.

    A group may span several single-group ranges, so its total size and end offset are also computed here.
    """
    preceding = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"{name}_before": zeroifnull(F.sum(name).over(preceding))
        for name in ("weight", "n_rows")
    }
    single_group_weight = when(isnotnull("lone_group"), col("weight"))
    by_group = Window.partitionBy("lone_group")
    return range_stats.withColumns(offset_cols).select(
        "range",
        *offset_cols,
        F.sum(single_group_weight).over(by_group).alias("lone_size"),
        F.max(col("weight_before") + single_group_weight)
        .over(by_group)
        .alias("lone_end"),
    )


def _cut_into_ranges(
    keyed: DataFrame, target: float, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `range` column, and each range's `weight` and `n_rows`.

    Starts with a single range and splits until no multi-row range exceeds twice the `target` size. Only a few
    boundaries per `target` of data are collected to the driver, regardless of the data distribution.
    """
    boundaries: list[str] = []
    while True:
        partitioned = keyed.withColumn("range", _bisect_right(boundaries, col("key")))
        group_id = conv(substring("group", 1, _GROUP_DIGITS - 1), 16, 10).cast("long")
        range_stats = keep(
            partitioned.groupBy("range").agg(
                F.sum("size").alias("weight"),
                F.count("*").alias("n_rows"),
                when(F.min(group_id) == F.max(group_id), F.min(group_id)).alias(
                    "lone_group"
                ),
            )
        )
        oversized = range_stats.filter(
            (col("weight") > 2 * target) & (col("n_rows") > 1)
        )
        if oversized.isEmpty():
            return partitioned, range_stats
        splits = _sampled_quantiles(
            partitioned.join(broadcast(oversized), "range"),
            target,
            seed=len(boundaries),
        )
        # Add a boundary on both sides to isolate a large group or row in its own range.
        boundaries = sorted(
            {*boundaries, *splits, *(split + _AFTER for split in splits)}
        )


def _sampled_quantiles(oversized: DataFrame, target: float, seed: int) -> list[str]:
    """Return split points where a size-weighted sample's cumulative size crosses each multiple of `target`.

    Split points are group prefixes, or full keys within a single-group range.
    """
    sample_interval = target / _SAMPLES_PER_RANGE
    uniform_draw = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2.0**53
    sample_weight = greatest("size", lit(sample_interval))
    running_total = F.sum(sample_weight).over(
        Window.partitionBy("range").orderBy("key")
    )
    quantiles = (
        oversized.filter(uniform_draw * sample_interval < col("size"))
        .withColumn(
            "passes",
            floor(running_total / target)
            > floor((running_total - sample_weight) / target),
        )
        .filter("passes")
        .select(when(isnotnull("lone_group"), col("key")).otherwise(col("group")))
    )
    return [split for (split,) in quantiles.collect()]


def _bisect_right(boundaries: list[str], key: Column) -> Column:
    """Count the sorted boundaries less than or equal to `key`, using binary search."""
    boundary_array = F.split(lit(",".join(boundaries)), ",")
    steps = lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(boundary_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
