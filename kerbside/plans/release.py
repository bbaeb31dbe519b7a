"""Build all models from the raw tables: three staging views and a release of seven materialized marts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbside.operators.shaping import union_all
from kerbside.plans.backfill import create_seeded_loader
from kerbside.quality.checks import validate_column_types
from kerbside.schemas import FEEDS, LANDED_FILES, TOPICS, Feed
from kerbside.session import PARQUET_TIMESTAMP_SETTINGS, defaulting, run_concurrently
from kerbside.sources.catalog_tables import (
    CatalogTable,
    full_name,
    location_clause,
    register_external_table,
)
from kerbside.sources.inputs import read_table
from kerbside.sources.landing import unpack_archive
from kerbside.sources.scratch import new_folder, workspace
from kerbside.sources.store import REPLACE, CommitFolder, StoredTable
from kerbside.warehouse.marts import (
    FACT_MODEL,
    STAGING_MODELS,
    build_mart_models,
    staging_models,
)
from kerbside.warehouse.staging import FeedTables, read_raw_tables, stage, staging_query

# Column types that downstream consumers of these marts depend on.
DECLARED_TYPES = {
    "fct_arrivals": {
        "trip_id": "string",
        "timing_source": "timestamp",
        "expected_arrival": "timestamp",
        "time_to_station": "bigint",
        "created_at": "timestamp",
    },
    "busiest_stations": {"station_name": "string", "num_arrivals": "bigint"},
    "time_to_station": {"trip_id": "string"},
}

_CATALOG_LOCK = threading.Lock()


class MartReleases(CommitFolder):
    """Versioned mart storage. Each release contains every mart, so readers always see a consistent snapshot."""

    def store(
        self, models: Mapping[str, DataFrame], draft_dir: str
    ) -> dict[str, DataFrame]:
        """Validate the declared column types, write the models to a draft directory, and read them back."""
        for name, df in models.items():
            validate_column_types(name, df, DECLARED_TYPES.get(name, {}))
        write_tasks = (
            partial(df.write.parquet, f"{draft_dir}/{name}")
            for name, df in models.items()
        )
        with defaulting(self.spark, PARQUET_TIMESTAMP_SETTINGS):
            run_concurrently(self.spark, write_tasks)
        return self.stored(models, draft_dir)

    def stored(
        self, models: Mapping[str, DataFrame], path: str
    ) -> dict[str, DataFrame]:
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{path}/{name}")
            for name, df in models.items()
        }

    def release(
        self, marts: Mapping[str, DataFrame], draft_dir: str | None = None
    ) -> None:
        """Write the marts alongside any existing draft contents and commit the draft as the current release."""
        draft_dir = draft_dir or self.new_draft()
        self.store(marts, draft_dir)
        self.commit(draft_dir, REPLACE)

    def read(self, mart_name: str) -> DataFrame:
        """Read a mart from the current release."""
        return self.spark.read.parquet(f"{self.latest_path()}/{mart_name}")

    def build(self, raw_tables: FeedTables) -> dict[str, DataFrame]:
        """Build and release the marts with their staging data, and return all ten models for testing."""
        draft_dir = self.new_draft()
        staging = self.store(staging_models(stage(raw_tables)), draft_dir)

        def write_fact(fact_df: DataFrame) -> DataFrame:
            return self.store({FACT_MODEL: fact_df}, draft_dir)[FACT_MODEL]

        with workspace(self.spark) as materialize:
            marts = build_mart_models(
                FeedTables(*staging.values()), materialize, write_fact
            )
            self.release(
                {name: df for name, df in marts.items() if name != FACT_MODEL},
                draft_dir,
            )
        return self.stored({**staging, **marts}, self.latest_path())


def publish_models(raw_tables: FeedTables, marts_dir: str) -> dict[str, DataFrame]:
    """Release all ten models, register them in the session's current database, and return them.

    The staging views read the release's own staging data, so all ten models reflect the same raw table snapshot.
    """
    spark = raw_tables.arrivals.sparkSession
    releases = MartReleases(spark, marts_dir)
    models = releases.build(raw_tables)
    with _CATALOG_LOCK:
        for name, df in models.items():
            table_name = f"{name}_rows" if name in STAGING_MODELS else name
            register_external_table(
                spark, table_name, f"{releases.latest_path()}/{name}", df.schema
            )
            if name in STAGING_MODELS:
                spark.sql(
                    f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table_name}"
                )
    return models


def publish_warehouse(
    raw_tables: Mapping[Feed, CatalogTable],
    releases: MartReleases,
    namespace: str | None = None,
) -> dict[str, DataFrame]:
    """Release models built from stored raw tables, register them in a catalog namespace, and return them as built.

    The staging views query the raw tables directly, so they reflect each load immediately. The marts change only when
    this is called again; a session that has already read one sees the old release until it runs `REFRESH TABLE`.
    """
    spark = releases.spark
    qualify_name = partial(full_name, spark, namespace)
    raw_table_names = [qualify_name(feed.name) for feed in FEEDS]
    models = releases.build(FeedTables(*(raw_tables[feed].read() for feed in FEEDS)))
    with _CATALOG_LOCK:
        if namespace:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        for feed, table_name, view_name in zip(FEEDS, raw_table_names, STAGING_MODELS):
            raw_tables[feed].enter(table_name)
            spark.sql(
                f"CREATE OR REPLACE VIEW {qualify_name(view_name)} AS {staging_query(feed, table_name)}"
            )
        for name, df in models.items():
            if name not in STAGING_MODELS:
                register_external_table(
                    spark,
                    qualify_name(name),
                    f"{releases.latest_path()}/{name}",
                    df.schema,
                )
    return models


def describe_catalog_models(
    spark: SparkSession, namespace: str, model_names: Iterable[str]
) -> DataFrame:
    """Return each model's catalog type (table or view) and row count."""

    def describe_model(model: str) -> DataFrame:
        name = full_name(spark, namespace, model)
        table_type = (
            "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        )
        return (
            spark.table(name)
            .select(lit(model), lit(table_type), count("*"))
            .toDF("model", "stored_as", "n_rows")
        )

    return union_all(map(describe_model, model_names))


def publish_marts(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Publish all models for a data directory and return each model's type, row count and column count."""
    models = publish_models(
        read_raw_tables(spark, data_dir), marts_dir or new_folder(spark, "marts")
    )

    def describe_model(name: str) -> DataFrame:
        df = models[name]
        return df.select(
            lit(name).alias("model"),
            lit("view" if name in STAGING_MODELS else "table").alias("stored_as"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
        )

    return union_all(map(describe_model, models))


def catalog_models(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Build, load the landed files and rebuild, reporting the catalog models a new session sees after each stage.

    The job uses its own copy of the raw tables. A new namespace is created if `namespace` is not given.
    """
    work_dir = new_folder(spark, "warehouse")
    if namespace is None:
        namespace = f"kerbside_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE NAMESPACE {namespace} {location_clause(spark, f'{work_dir}/namespace')}"
        )
    loader = create_seeded_loader(spark, data_dir, work_dir)
    releases = MartReleases(spark, f"{work_dir}/marts")
    report = StoredTable(
        spark,
        f"{work_dir}/report",
        "stage string, model string, stored_as string, n_rows long",
    )

    def record_catalog_state(stage_name: str) -> None:
        report.append(
            describe_catalog_models(spark.newSession(), namespace, models).withColumn(
                "stage", lit(stage_name)
            )
        )

    models = publish_warehouse(loader.tables(), releases, namespace)
    record_catalog_state("built")
    unpack_archive(
        read_table(spark, data_dir, LANDED_FILES).filter(col("topic").isin(*TOPICS)),
        f"{work_dir}/landing",
    )
    loader.run(f"{work_dir}/landing")
    record_catalog_state("loaded")
    publish_warehouse(loader.tables(), releases, namespace)
    record_catalog_state("rebuilt")
    return report.read()
