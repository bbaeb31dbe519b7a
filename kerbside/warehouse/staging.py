"""Staging models: cast, rename and deduplicate to one row per prediction, line and stop.

Deduplication uses a total ordering, so the result does not depend on input order or partitioning.
"""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, desc_nulls_last

from kerbside.operators.ranking import keep_first
from kerbside.schemas import ARRIVALS, FEEDS, STATUSES, STOPS, Feed
from kerbside.session import run_concurrently
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import Materializer

UNKNOWN_PLATFORM = "other"


def _build_column_mapping(feed: Feed, **overrides: str | None) -> dict[str, str]:
    """Map raw column names to staged names, in snake case by default. An override of None drops the column."""
    snake_case = {name: re.sub("(?=[A-Z])", "_", name).lower() for name in feed.columns}
    return {
        raw: staged for raw, staged in {**snake_case, **overrides}.items() if staged
    }


# `trip_id` is the prediction's id. The journey number `tripId` is not staged.
ARRIVAL_COLUMN_MAPPING = _build_column_mapping(
    ARRIVALS,
    id="trip_id",
    tripId=None,
    timestamp="trip_timestamp",
    destinationNaptanId="destination_naptanid",
)
STATUS_COLUMN_MAPPING = _build_column_mapping(
    STATUSES,
    id="line_id",
    name="line_name",
    statusSeverityDescription="severity_description",
    created="created_at",
)
STOP_COLUMN_MAPPING = _build_column_mapping(STOPS, lat="latitude", lon="longitude")

# Keep the row with the earliest read time per prediction, breaking ties on the other columns. NULLs sort first.
ARRIVAL_DEDUP_ORDER = [
    "timing_read",
    *(name for name in ARRIVALS.columns if name not in ("id", "timing_read")),
]

_ASCENDING = "asc nulls first"
_SORT_FUNCTIONS = {
    _ASCENDING: asc_nulls_first,
    "asc nulls last": asc_nulls_last,
    "desc nulls last": desc_nulls_last,
}


class _DedupRule(NamedTuple):
    """Keep the first row per `key`, sorted by `order`. Columns sort ascending unless overridden in `directions`."""

    names: dict[str, str]
    key: str
    order: list[str]
    directions: dict[str, str]

    def sorting(self) -> list[tuple[str, str]]:
        return [(name, self.directions.get(name, _ASCENDING)) for name in self.order]


_DEDUP_RULES = {
    ARRIVALS: _DedupRule(ARRIVAL_COLUMN_MAPPING, "id", ARRIVAL_DEDUP_ORDER, {}),
    STATUSES: _DedupRule(
        STATUS_COLUMN_MAPPING,
        "id",
        [
            "created",
            "statusSeverity",
            "name",
            "modeName",
            "statusSeverityDescription",
            "reason",
        ],
        {"created": "desc nulls last", "statusSeverity": "asc nulls last"},
    ),
    STOPS: _DedupRule(
        STOP_COLUMN_MAPPING, "naptanId", ["commonName", "lat", "lon", "placeType"], {}
    ),
}


class FeedTables(NamedTuple):
    """One DataFrame per feed, raw or staged."""

    arrivals: DataFrame
    statuses: DataFrame
    stops: DataFrame


def read_raw_tables(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables(*(read_table(spark, data_dir, feed) for feed in FEEDS))


def rename(df: DataFrame, feed: Feed, mapping: dict[str, str]) -> DataFrame:
    """Select the mapped raw columns, cast them to their declared types and alias them to their staged names."""
    return df.selectExpr(
        *(
            f"cast(`{raw}` as {feed.schema[raw].dataType.simpleString()}) as {staged}"
            for raw, staged in mapping.items()
        )
    )


def rename_arrivals(
    deduped_df: DataFrame, mapping: dict[str, str] = ARRIVAL_COLUMN_MAPPING
) -> DataFrame:
    """Convert deduplicated raw arrivals to the staging schema and fill in NULL platform names."""
    staged_df = rename(deduped_df, ARRIVALS, mapping)
    return (
        staged_df.fillna(UNKNOWN_PLATFORM, ["platform_name"])
        if "platformName" in mapping
        else staged_df
    )


def stage_arrivals(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest row per prediction id, with all staged columns or only those in `columns`.

    Breaking ties on every column would require reading and shuffling all of them. Rows that tie up to the
    last requested column produce the same output, so the sort key is truncated there to allow column pruning.
    """
    mapping = {
        name: staged
        for name, staged in ARRIVAL_COLUMN_MAPPING.items()
        if staged in columns or not columns
    }
    n_sort_columns = max(
        (i for i, name in enumerate(ARRIVAL_DEDUP_ORDER, 1) if name in mapping),
        default=1,
    )
    return rename_arrivals(
        keep_first(raw_df, ["id"], ARRIVAL_DEDUP_ORDER[:n_sort_columns]), mapping
    )


def stage_statuses(raw_df: DataFrame) -> DataFrame:
    """Return the latest status per line, breaking ties by the worst status (the lowest severity value)."""
    return _stage_feed(raw_df, STATUSES)


def stage_stops(raw_df: DataFrame) -> DataFrame:
    """Deduplicate stops by id, keeping the first row when sorted by the remaining columns."""
    return _stage_feed(raw_df, STOPS)


def _stage_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    rule = _DEDUP_RULES[feed]
    order_by = [_SORT_FUNCTIONS[direction](name) for name, direction in rule.sorting()]
    return rename(keep_first(raw_df, [rule.key], order_by), feed, rule.names)


def staging_query(feed: Feed, raw_table: str) -> str:
    """Build the Spark SQL that stages a feed from a catalog table. Persistent views can only be defined in SQL.

    When all columns sort ascending, the first row per key is `min(struct(...))`. Unlike a window function, this
    aggregate is pruned from queries that only count rows or select keys, so they scan just the key and skip the sort.
    """
    rule = _DEDUP_RULES[feed]
    defaults = {"platformName": f"coalesce(platformName, '{UNKNOWN_PLATFORM}')"}
    columns = ", ".join(
        f"{defaults.get(raw, f'`{raw}`')} AS {staged}"
        for raw, staged in rule.names.items()
    )
    if not rule.directions:
        min_expr = (
            f"min(struct({', '.join(f'`{name}`' for name in rule.order)})) AS chosen"
        )
        agg_query = (
            f"SELECT `{rule.key}`, {min_expr} FROM {raw_table} GROUP BY `{rule.key}`"
        )
        return (
            f"SELECT {columns} FROM (SELECT `{rule.key}`, chosen.* FROM ({agg_query}))"
        )
    order_by = ", ".join(f"`{name}` {direction}" for name, direction in rule.sorting())
    row_number_expr = (
        f"row_number() OVER (PARTITION BY `{rule.key}` ORDER BY {order_by})"
    )
    return f"SELECT {columns} FROM (SELECT *, {row_number_expr} AS place FROM {raw_table}) WHERE place = 1"


def stage(raw: FeedTables, *arrival_columns: str) -> FeedTables:
    return FeedTables(
        stage_arrivals(raw.arrivals, *arrival_columns),
        stage_statuses(raw.statuses),
        stage_stops(raw.stops),
    )


def materialize_staging(
    raw: FeedTables, materialize: Materializer, *arrival_columns: str
) -> FeedTables:
    """Materialize the staging tables so that jobs building several models deduplicate the history only once."""
    spark = raw.arrivals.sparkSession
    return FeedTables(
        *run_concurrently(
            spark, (partial(materialize, df) for df in stage(raw, *arrival_columns))
        )
    )


def stg_arrivals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and stage the arrival history from `data_dir`."""
    return stage_arrivals(read_table(spark, data_dir, ARRIVALS), *columns)


def stg_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the line status snapshot from `data_dir`."""
    return stage_statuses(read_table(spark, data_dir, STATUSES))


def stg_stoppoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the stop snapshot from `data_dir`."""
    return stage_stops(read_table(spark, data_dir, STOPS))
