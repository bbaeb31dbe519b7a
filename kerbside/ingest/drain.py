"""Drain a landing directory safely: stage its files, load them, and archive them only after a successful load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kerbside.ingest.loader import Loader
from kerbside.operators.shaping import union_all
from kerbside.sources.landing import list_files, move_files


class FileLifecycle:
    """Moves landed files through the `processing/` and `cleared/` directories under the job's own `work_dir`.

    A file's location indicates its processing state. Even if a feed's load fails repeatedly, the landing directory
    holds only files that arrived since the last run, plus any from unknown topics. Nothing is deleted or overwritten.
    All directories must be on the same file system.
    """

    def __init__(self, loader: Loader, landing_dir: str, work_dir: str):
        self.spark = loader.spark
        self.loader = loader
        self.landing_dir = landing_dir
        self.processing_dir = f"{work_dir}/processing"
        self.cleared_dir = f"{work_dir}/cleared"

    def run(self, run_at: datetime | None = None) -> None:
        """Move pending files to `processing/`, load its contents as one batch per feed, and archive to `cleared/`.

        If a feed fails, its files remain for the next run and its error is raised after the other feeds finish. After
        an interruption at any point, the next run resumes without loading any file twice.
        """
        move_files(
            list_files(self.spark, self.landing_dir),
            self.landing_dir,
            self.processing_dir,
        )
        self.loader.run(self.processing_dir, run_at, archive_dir=self.cleared_dir)

    def waiting_files(self) -> DataFrame:
        """List pending files from any topic with their `location`: "landing" or "processing"."""
        return union_all(
            list_files(self.spark, folder, topics=None).select(
                "file_path", "topic", lit(location).alias("location")
            )
            for location, folder in [
                ("landing", self.landing_dir),
                ("processing", self.processing_dir),
            ]
        )

    def account_for(self, files: DataFrame, run_at: datetime) -> DataFrame:
        """Return each landed file's current location and its loaded and rejected line counts for the given run.

        Files are keyed by `file_path` and `topic`. Those that are no longer pending get the `location` "cleared".
        """
        join_keys = ["file_path", "topic"]
        count_cols = ["n_loaded", "n_rejected"]
        loaded = (
            self.loader.retired_files()
            .filter(col("run_at") == run_at)
            .select(*join_keys, *count_cols)
        )
        joined = (
            files.select(join_keys)
            .join(self.waiting_files(), join_keys, "left")
            .join(loaded, join_keys, "left")
        )
        return joined.fillna({"location": "cleared", **dict.fromkeys(count_cols, 0)})
