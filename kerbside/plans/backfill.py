"""Backfill existing raw tables from an archive of landed files.

The archive is unpacked into a landing directory and loaded by the regular loader, so a backfill follows exactly
the same rules as a live load. The input tables are not modified: each job works on its own stored copy.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from kerbside.functions.times import period_number
from kerbside.ingest.loader import FeedLoader, Loader
from kerbside.ingest.recovery import QuarantineReplayer
from kerbside.schemas import (
    ARRIVALS,
    FEEDS,
    LANDED_FILES,
    STATUSES,
    STOPS,
    TOPICS,
    Feed,
)
from kerbside.session import PARQUET_TIMESTAMP_SETTINGS, defaulting, run_concurrently
from kerbside.sources.inputs import read_table
from kerbside.sources.landing import unpack_archive
from kerbside.sources.scratch import new_folder

LOAD_INTERVAL = timedelta(hours=3)


def replay_schedule(
    files: DataFrame,
    loader: Loader,
    landing_dir: str,
    interval: timedelta = LOAD_INTERVAL,
) -> None:
    """Replay the scheduled runs that have files, in order. Each file is assigned to the first run after it landed.

    The archive is read once, and each run's files are unpacked into a separate landing directory.
    """
    interval_seconds = int(interval.total_seconds())
    files = files.withColumn(
        "run", (period_number("landed_at", interval_seconds) + 1) * interval_seconds
    )
    unpack_archive(files, landing_dir, part=col("run"))
    for run_timestamp, topics in sorted(
        files.groupBy("run").agg(collect_set("topic")).collect()
    ):
        feeds = [feed for feed in FEEDS if feed.topic in topics]
        loader.run(
            f"{landing_dir}/{run_timestamp}",
            datetime.fromtimestamp(run_timestamp, timezone.utc),
            feeds,
        )


def create_seeded_loader(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> Loader:
    """Create a loader whose three raw tables are seeded with copies of those in `data_dir`."""
    loader = Loader(spark, warehouse_dir)
    with defaulting(spark, PARQUET_TIMESTAMP_SETTINGS):
        run_concurrently(
            spark,
            (
                partial(loader.feeds[feed].seed, read_table(spark, data_dir, feed))
                for feed in FEEDS
            ),
        )
    return loader


def _load_as_one_batch(
    spark: SparkSession, data_dir: str, feed: Feed, work_dir: str | None = None
) -> FeedLoader:
    work_dir = work_dir or new_folder(spark, "load")
    landing_dir = f"{work_dir}/landing"
    loader = Loader(spark, f"{work_dir}/warehouse")
    files = read_table(spark, data_dir, LANDED_FILES).filter(col("topic") == feed.topic)
    seed_table = partial(loader.feeds[feed].seed, read_table(spark, data_dir, feed))
    run_concurrently(spark, [seed_table, partial(unpack_archive, files, landing_dir)])
    loader.run(landing_dir, feeds=[feed])
    return loader.feeds[feed]


def load_arrivals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed arrival files to the arrival history and return the result."""
    return _load_as_one_batch(spark, data_dir, ARRIVALS).table.read()


def load_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status table overwritten from all landed status files, or unchanged if none has a valid record."""
    return _load_as_one_batch(spark, data_dir, STATUSES).table.read()


def load_stops_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop table overwritten from all landed stop files, or unchanged if none has a valid record."""
    return _load_as_one_batch(spark, data_dir, STOPS).table.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files in three-hourly runs, and return the ledger of those runs."""
    work_dir = new_folder(spark, "load")
    loader = create_seeded_loader(spark, data_dir, f"{work_dir}/warehouse")
    files = read_table(spark, data_dir, LANDED_FILES).filter(col("topic").isin(*TOPICS))
    replay_schedule(files, loader, f"{work_dir}/landing")
    return loader.ledger()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed arrivals, replay those with unparseable values, and return the rows recovered into the history."""
    work_dir = new_folder(spark, "load")
    replayer = QuarantineReplayer(
        _load_as_one_batch(spark, data_dir, ARRIVALS, work_dir), f"{work_dir}/warehouse"
    )
    replayer.run()
    return replayer.recovered.read()
