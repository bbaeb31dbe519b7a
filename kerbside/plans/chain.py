"""End-to-end pipeline from captured responses to quality-checked data marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.ingest.drain import FileLifecycle
from kerbside.ingest.lander import start_landing_stream
from kerbside.ingest.loader import Loader
from kerbside.ingest.producer import start_producer
from kerbside.ingest.recovery import QuarantineReplayer
from kerbside.plans.release import MartReleases, publish_warehouse
from kerbside.quality.checks import run_checks
from kerbside.quality.suite import DECLARED_CHECKS
from kerbside.schemas import ARRIVALS, FEEDS
from kerbside.sources.scratch import new_folder
from kerbside.sources.store import StoredTable
from kerbside.sources.topics import FolderTopics, Topics
from kerbside.warehouse.staging import FeedTables

_QUALITY_REPORT_SCHEMA = (
    "model string, column_name string, check_name string, failures long, passed boolean"
)


class Deployment:
    """The pipeline steps of one deployment, with all of its state stored under the `home` directory.

    Each step resumes from its own checkpoint, so steps can run on separate schedules and any of them
    can be retried after a failure.
    """

    def __init__(self, spark: SparkSession, home: str, topics: Topics | None = None):
        self.spark = spark
        self.home = home
        self.topics = topics or FolderTopics(spark, f"{home}/topics")
        self.landing_dir = f"{home}/landing"
        self.loader = Loader(spark, home)
        self.recovery = QuarantineReplayer(self.loader.feeds[ARRIVALS], home)
        self.marts = MartReleases(spark, f"{home}/marts")
        self.quality_report = StoredTable(
            spark, f"{home}/quality_report", _QUALITY_REPORT_SCHEMA
        )

    def produce(self, data_dir: str, **options) -> None:
        """Publish the responses in `data_dir`. Options are passed to `start_producer`."""
        checkpoint_dir = f"{self.home}/checkpoints/producer"
        start_producer(
            self.spark, data_dir, self.topics, checkpoint_dir, **options
        ).awaitTermination()

    def land(self, **options) -> None:
        """Write topic messages to the landing directory. Options are passed to `start_landing_stream`."""
        checkpoint_dir = f"{self.home}/checkpoints/landing"
        start_landing_stream(
            self.topics.subscribe(), self.landing_dir, checkpoint_dir, **options
        ).awaitTermination()

    def load(self, landing_dir: str | None = None, archive: bool = False) -> None:
        """Load files from the default landing directory, or one written by a sink connector. See `FeedLoader.load`."""
        landing_dir = landing_dir or self.landing_dir
        self.loader.run(
            landing_dir, archive_dir=f"{landing_dir}/loaded" if archive else None
        )

    def drain(self, landing_dir: str | None = None) -> None:
        """Load files via a processing directory, leaving the landing directory empty. See `FileLifecycle`."""
        FileLifecycle(self.loader, landing_dir or self.landing_dir, self.home).run()

    def raw_tables(self) -> FeedTables:
        return FeedTables(*(self.loader.feeds[feed].table.read() for feed in FEEDS))

    def build(self, namespace: str | None = None) -> None:
        """Publish the marts, register all models in the catalog, and write the data quality report."""
        models = publish_warehouse(self.loader.tables(), self.marts, namespace)
        self.quality_report.replace(run_checks(models, DECLARED_CHECKS))

    def run(self, data_dir: str) -> None:
        """Process all new responses through every pipeline step."""
        self.produce(data_dir)
        self.land()
        self.load()
        self.build()


def feeds_to_marts(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the full pipeline on the captured responses and return the stored `fct_arrivals` fact table."""
    deployment = Deployment(spark, home or new_folder(spark, "deployment"))
    deployment.run(data_dir)
    return deployment.marts.read("fct_arrivals")
