"""Detect changes between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "none"


def compare_snapshots(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its `change_type` and new values (old values for deletes).

    Both snapshots must have the columns of `old` and one row per key, so the join cannot be skewed. Keys and
    values are compared with null-safe equality.
    """
    before, after = col("before"), col("after")
    joined = old.select(struct(*old.columns).alias("before")).join(
        new.select(struct(*old.columns).alias("after")),
        [before[name].eqNullSafe(after[name]) for name in key_columns],
        "full",
    )
    change_type = (
        when(before.isNull(), INSERT)
        .when(after.isNull(), DELETE)
        .when(before.eqNullSafe(after), UNCHANGED)
        .otherwise(UPDATE)
    )
    return joined.select(
        change_type.alias(CHANGE_TYPE), coalesce(after, before).alias("row")
    ).select(CHANGE_TYPE, "row.*")


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old` into `new`."""
    return compare_snapshots(old, new, key_columns).filter(
        col(CHANGE_TYPE) != UNCHANGED
    )
