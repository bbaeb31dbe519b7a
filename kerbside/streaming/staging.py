"""Incremental updates to the staged arrivals from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.ingest.messages import parse_valid_records
from kerbside.schemas import ARRIVALS, LANDED_FILES
from kerbside.sources.inputs import read_table, stream_table
from kerbside.sources.landing import explode_file_lines
from kerbside.sources.scratch import new_folder
from kerbside.streaming.live_table import LiveTable
from kerbside.warehouse.upkeep import StagedArrivals


class LiveStagedArrivals(LiveTable):
    """Upserts valid records from landed files into the staged arrivals table, with no cutoff for late data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StagedArrivals(spark, f"{folder}/arrivals")

    def seed(self, history: DataFrame) -> None:
        """Initialise the table from previously loaded raw history. Subsequent calls are no-ops."""
        self.table.upsert(history, "seed")

    def prepare(self, files: DataFrame) -> DataFrame:
        return parse_valid_records(explode_file_lines(files), "line_text", ARRIVALS)

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)


def late_data_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert all landed files into the staged arrivals. Late rows with an earlier reading time replace stored rows."""
    job = LiveStagedArrivals(spark, folder or new_folder(spark, "staged-arrivals"))
    job.seed(read_table(spark, data_dir, ARRIVALS))
    return job.catch_up(stream_table(spark, data_dir, LANDED_FILES))
