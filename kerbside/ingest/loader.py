"""Load each landed file into the raw tables exactly once.

For each feed, the warehouse directory holds a raw table, a quarantine table of invalid lines, the latest load's file
manifest and a log of processed files. The run history is derived from the processed-file logs of all feeds.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    when,
    zeroifnull,
)

from kerbside.ingest.messages import decode
from kerbside.operators.joins import anti_join
from kerbside.operators.shaping import union_all
from kerbside.schemas import FEEDS, TOPICS, Feed
from kerbside.session import run_concurrently
from kerbside.sources import folders
from kerbside.sources.catalog_tables import CatalogTable
from kerbside.sources.landing import (
    LISTING_SCHEMA,
    list_files,
    read_numbered_lines,
    set_aside,
)
from kerbside.sources.scratch import workspace
from kerbside.sources.store import APPEND, REPLACE, StateTable, StoredTable

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = (
    "file_path string, line_no int, problem string, field_name string, line_text string"
)
_RETIRED_FILES_SCHEMA = "topic string, run_at timestamp, load_no int, file_path string, n_loaded long, n_rejected long"


class FeedLoader:
    """Idempotent, incremental loader for a single feed.

    Each load first writes its file manifest to `frozen_files`. After a partial failure, the same manifest is retried
    under the same label, so commits that already succeeded are skipped. If nothing was committed, its files go into
    the next batch. As the last step, files are marked as processed in `retired_files`. File lists are never collected
    to the driver.
    """

    def __init__(self, spark: SparkSession, feed: Feed, warehouse_dir: str):
        self.spark = spark
        self.feed = feed
        self.table = CatalogTable(
            spark, f"{warehouse_dir}/raw/{feed.name}", feed.schema
        )
        self.quarantine = StoredTable(
            spark, f"{warehouse_dir}/quarantine/{feed.topic}", _QUARANTINE_SCHEMA
        )
        self.frozen_files = StoredTable(
            spark, f"{warehouse_dir}/frozen_files/{feed.topic}", LISTING_SCHEMA
        )
        self.retired_files = StateTable(
            spark,
            f"{warehouse_dir}/retired_files/{feed.topic}",
            _RETIRED_FILES_SCHEMA,
            bucket_by=["file_path"],
        )

    def seed(self, df: DataFrame) -> None:
        """Seed the raw table with a copy of existing rows, unless it has already been written."""
        if not self.table.is_written():
            self.table.replace(df.select(self.feed.columns), "seed")

    def load(
        self, landing_dir: str, run_at: datetime, archive_dir: str | None = None
    ) -> None:
        """Load all files that have landed since the last load as a single batch.

        If `archive_dir` is set, processed files are then moved there, including any left by an earlier run, so that
        the next run lists only new files.
        """
        label = self.frozen_files.head().label
        if not self.retired_files.has(label) and (
            self.quarantine.has(label) or self.table.has(label)
        ):
            self.table.update_entries()
            self._load_frozen(landing_dir, run_at)
        with workspace(self.spark) as materialise:
            landed_files = materialise(
                list_files(self.spark, landing_dir, [self.feed.topic])
            )
            new_files = anti_join(
                landed_files,
                self.retired_files.read_near(landed_files).select("file_path"),
            )
            if not new_files.isEmpty():
                self.frozen_files.replace(
                    new_files, f"load-{self.frozen_files.next_number()}"
                )
                self._load_frozen(landing_dir, run_at)
            if archive_dir:
                set_aside(landed_files, landing_dir, archive_dir)

    def _load_frozen(self, landing_dir: str, run_at: datetime) -> None:
        """Load the latest manifest. If no line is valid, skip the raw table commit so a snapshot stays intact."""
        load_no, label, *_ = self.frozen_files.head()
        files = self.frozen_files.read()
        parsed_dir = self._sort_lines(
            read_numbered_lines(files, landing_dir).select(
                "file_path", "line_no", "line_text"
            )
        )
        self.retired_files.merge_if_due()
        file_counts_dir = self._tally_files(files, parsed_dir, run_at, load_no)
        for table, mode, staging_dir in [
            (self.quarantine, APPEND, f"{parsed_dir}/outcome=rejected"),
            (
                self.table,
                APPEND if self.feed.is_history else REPLACE,
                f"{parsed_dir}/outcome=loaded",
            ),
            (self.retired_files, APPEND, file_counts_dir),
        ]:
            if folders.exists(self.spark, staging_dir) and not table.has(label):
                table.commit(staging_dir, mode, label)
        log.info("%s: loaded the files of %s", label, self.feed.topic)

    def _sort_lines(self, lines: DataFrame) -> str:
        """Parse the lines once, write them to a staging directory partitioned by `outcome`, and return its path.

        The partitions share the same columns. Each table's schema selects the ones it needs on read.
        """
        invalid = isnotnull("problem")
        parsed = decode(lines, "line_text", self.feed.schema).withColumns(
            {
                "outcome": when(invalid, "rejected").otherwise("loaded"),
                "line_text": when(invalid, col("line_text")),
            }
        )
        staging_dir = self.table.new_draft()
        parsed.write.parquet(staging_dir, partitionBy="outcome")
        return staging_dir

    def _tally_files(
        self, files: DataFrame, parsed_dir: str, run_at: datetime, load_no: int
    ) -> str:
        """Stage per-file loaded and rejected counts for `retired_files`, including empty files, and return the path."""
        outcomes = self.spark.read.schema("file_path string, outcome string").parquet(
            parsed_dir
        )
        entries = outcomes.unionByName(
            files.select("file_path"), allowMissingColumns=True
        )
        file_counts = entries.groupBy("file_path").agg(
            lit(self.feed.topic).alias("topic"),
            lit(run_at).alias("run_at"),
            lit(load_no).alias("load_no"),
            expr("count_if(outcome = 'loaded') as n_loaded"),
            expr("count_if(outcome = 'rejected') as n_rejected"),
        )
        staging_dir = self.retired_files.new_draft()
        file_counts.write.parquet(staging_dir)
        return staging_dir


class Loader:
    """Runs the periodic load of all three feeds and reports the run history."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.feeds = {feed: FeedLoader(spark, feed, warehouse_dir) for feed in FEEDS}

    def tables(self) -> dict[Feed, CatalogTable]:
        return {feed: loader.table for feed, loader in self.feeds.items()}

    def run(
        self,
        landing_dir: str,
        run_at: datetime | None = None,
        feeds: Sequence[Feed] = FEEDS,
        archive_dir: str | None = None,
    ) -> None:
        """Load all newly landed files and return. `run_at` identifies the run in the history and defaults to now.

        A failing feed does not block the others: they are loaded before its error is raised, and its
        files are retried on the next run.
        """
        run_at = run_at or datetime.now(timezone.utc)
        run_concurrently(
            self.spark,
            (
                partial(self.feeds[feed].load, landing_dir, run_at, archive_dir)
                for feed in feeds
            ),
        )

    def retired_files(self) -> DataFrame:
        """Return every processed file with its run and its loaded and rejected line counts."""
        return union_all(loader.retired_files.read() for loader in self.feeds.values())

    def ledger(self) -> DataFrame:
        """Return the file count, loaded and rejected line counts, and resulting table size per non-empty run and topic.

        The table size includes seeded and loaded rows, but not rows later recovered from quarantine.
        """
        files = self.retired_files()
        run_topics = files.select("run_at", explode(lit(list(TOPICS))).alias("topic"))
        count_cols = ["n_files", "n_loaded", "n_rejected"]
        sum_exprs = [F.sum(zeroifnull(name)).alias(name) for name in count_cols]
        # Group by `load_no` as well: a run loads a feed twice if it first has to resume a failed load.
        loads = (
            files.withColumn("n_files", lit(1))
            .unionByName(run_topics, allowMissingColumns=True)
            .groupBy("run_at", "topic", "load_no")
            .agg(*sum_exprs)
        )
        latest_size = max_by("n_loaded", when(col("n_loaded") > 0, col("load_no")))
        runs = loads.groupBy("run_at", "topic").agg(
            *sum_exprs, latest_size.alias("latest_size")
        )

        seed_counts = union_all(
            loader.table.read_label("seed")
            .select(lit(feed.topic), lit(feed.is_history), count("*"))
            .toDF("topic", "is_history", "n_seeded")
            for feed, loader in self.feeds.items()
        )
        cumulative_window = Window.partitionBy("topic").orderBy("run_at")
        history_rows = col("n_seeded") + F.sum("n_loaded").over(cumulative_window)
        snapshot_rows = coalesce(
            last("latest_size", ignorenulls=True).over(cumulative_window), "n_seeded"
        )
        table_rows = when(col("is_history"), history_rows).otherwise(snapshot_rows)
        return runs.join(seed_counts, "topic").select(
            "run_at", "topic", *count_cols, table_rows.alias("table_rows")
        )
