"""Incremental updates of stored models from new batches, without deduplicating the full history again."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, expr, xxhash64
from pyspark.sql.types import StructType

from kerbside.functions.text import all_not_null
from kerbside.functions.times import utc_date
from kerbside.ingest.messages import parse_valid_records
from kerbside.operators.changes import CHANGE_TYPE, DELETE, UNCHANGED, compare_snapshots
from kerbside.operators.joins import semi_join
from kerbside.operators.ranking import keep_first
from kerbside.schemas import ARRIVALS, LANDED_FILES, STATUSES, STOPS
from kerbside.session import run_concurrently
from kerbside.sources.inputs import read_table
from kerbside.sources.landing import explode_file_lines
from kerbside.sources.scratch import new_folder, workspace
from kerbside.sources.store import KeyedTable, StoredTable
from kerbside.warehouse.marts import FACT_COLUMNS, with_status
from kerbside.warehouse.staging import (
    ARRIVAL_DEDUP_ORDER,
    STOP_COLUMN_MAPPING,
    rename,
    rename_arrivals,
    stage_statuses,
    stg_stoppoints,
)

# Approximate number of rows that each compaction task holds and writes.
ROWS_PER_FILE = 300_000


class StagedArrivals(KeyedTable):
    """Persisted staged arrivals, where a late-arriving row replaces the stored one if its read time is earlier.

    Writes accept raw rows and reads return staged rows. The raw columns are stored because ties are broken on
    values that staging drops or fills in.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, ARRIVALS.schema, key=["id"], prefer=ARRIVAL_DEDUP_ORDER
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        return rename_arrivals(super().read(keys))


class FactStore:
    """The persisted arrivals fact table and the staging state needed to merge new batches into it."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._arrivals = StagedArrivals(spark, f"{base_dir}/arrivals")
        staged_statuses = stage_statuses(spark.createDataFrame([], STATUSES.schema))
        self._statuses = KeyedTable(
            spark, f"{base_dir}/statuses", staged_statuses.schema, key=["line_id"]
        )
        self.fact = KeyedTable(
            spark, f"{base_dir}/fact", self._fact_rows().schema, key=["trip_id"]
        )

    def merge(self, arrivals: DataFrame, statuses: DataFrame, label: str) -> DataFrame:
        """Merge a batch of raw rows and return the fact table's inserts, updates and deletes.

        Arrivals are upserted into the history. A non-empty status batch replaces the snapshot: a new status
        rewrites all fact rows for its line, and rows for lines missing from the snapshot are deleted. Only
        predictions that were loaded, or whose line status changed, are deduplicated, joined and compared.
        """
        is_initial_load = not self.fact.log.is_written()
        updates = [
            partial(self._arrivals.upsert, arrivals, label),
            partial(self._replace_statuses, statuses, label),
        ]
        run_concurrently(self.spark, updates)
        if is_initial_load:
            self.fact.synchronise(self._fact_rows(), label)
        else:
            with workspace(self.spark) as materialize:
                affected_ids = materialize(self._touched_ids(label))
                self.fact.synchronise(
                    self._fact_rows(affected_ids),
                    label,
                    keys=affected_ids.toDF("trip_id"),
                )
        return self.fact.read_changes(label)

    def _replace_statuses(self, statuses: DataFrame, label: str) -> None:
        if not statuses.isEmpty():
            self._statuses.synchronise(stage_statuses(statuses), label)

    def _touched_ids(self, label: str) -> DataFrame:
        changed_ids = self._arrivals.read_changes(label).select("id")
        changed_lines = self._statuses.read_changes(label).selectExpr(
            "line_id as lineId"
        )
        if changed_lines.isEmpty():
            return changed_ids
        # Superseded rows may match a prediction that is no longer on the line. The comparison finds it unchanged.
        return changed_ids.union(
            semi_join(self._arrivals.log.read(), changed_lines).select("id")
        ).distinct()

    def _fact_rows(self, ids: DataFrame | None = None) -> DataFrame:
        return with_status(self._arrivals.read(ids), self._statuses.read()).select(
            FACT_COLUMNS
        )


def merge_stops(staged_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Upsert the latest landed record per stop into the staged stops, tagging each row with its `change_type`."""
    landing_order = ["landed_at", "file_path", "line_no"]
    parsed_df = parse_valid_records(
        explode_file_lines(files_df), "line_text", STOPS, keep=landing_order
    ).filter(all_not_null("naptanId"))
    latest_df = rename(
        keep_first(parsed_df, ["naptanId"], [desc(name) for name in landing_order]),
        STOPS,
        STOP_COLUMN_MAPPING,
    )
    merged_df = compare_snapshots(
        staged_df.select(latest_df.columns).filter(all_not_null("naptan_id")),
        latest_df,
        ["naptan_id"],
    )
    # Stops missing from the files are kept unchanged rather than deleted.
    return merged_df.replace(DELETE, UNCHANGED, CHANGE_TYPE).select(
        *latest_df.columns, CHANGE_TYPE
    )


def compact_history(
    raw_df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Drop exact duplicates, write the history partitioned by `feed_day`, and return the stored table.

    A single shuffle, range-partitioned by timestamp, co-locates duplicates, keeps the file count per day low, and
    splits days that are too large for one task.
    """
    range_columns = [
        "timestamp",
        *(name for name in raw_df.columns if name != "timestamp"),
    ]
    partitioned_df = _deduplicate_skewed_timestamps(
        raw_df, rows_per_file
    ).repartitionByRange(raw_df.count() // rows_per_file + 1, *range_columns)
    deduped_df = partitioned_df.distinct().withColumn("feed_day", utc_date("timestamp"))
    history_table = StoredTable(raw_df.sparkSession, output_dir, deduped_df.schema)
    history_table.replace(deduped_df, partition_by=["feed_day"])
    return history_table.read()


def _deduplicate_skewed_timestamps(raw_df: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate rows at timestamps with over `max_rows` rows, as range partitioning cannot split identical rows."""
    timestamp_hash = xxhash64("timestamp")
    skewed_keys = (
        raw_df.groupBy(timestamp_hash).count().filter(col("count") > max_rows).collect()
    )
    is_skewed = timestamp_hash.isin([key for key, _ in skewed_keys])
    return (
        raw_df.filter(~is_skewed).union(raw_df.filter(is_skewed).distinct())
        if skewed_keys
        else raw_df
    )


def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fact table from the raw tables, merge all landed files into it, and return the changes."""
    store = FactStore(spark, new_folder(spark, "fact"))
    store.merge(
        read_table(spark, data_dir, ARRIVALS),
        read_table(spark, data_dir, STATUSES),
        "seed",
    )
    lines_df = explode_file_lines(read_table(spark, data_dir, LANDED_FILES))
    return store.merge(
        parse_valid_records(lines_df, "line_text", ARRIVALS),
        parse_valid_records(lines_df, "line_text", STATUSES),
        "landed",
    )


def stop_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed stops into the stop dimension and return it. The first run seeds it from the staged stops."""
    staged_df = stg_stoppoints(spark, data_dir)
    schema = StructType([*staged_df.schema]).add(CHANGE_TYPE, "string")
    stops_table = StoredTable(spark, output_dir or new_folder(spark, "stops"), schema)
    files_df = read_table(spark, data_dir, LANDED_FILES)
    stops_table.replace(
        merge_stops(
            stops_table.read() if stops_table.is_written() else staged_df, files_df
        )
    )
    return stops_table.read()


def history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the arrival history and return daily row counts before and after compaction."""
    raw_df = read_table(spark, data_dir, ARRIVALS)
    compacted_df = compact_history(raw_df, output_dir or new_folder(spark, "history"))
    counts_before = raw_df.groupBy(utc_date("timestamp").alias("day")).agg(
        count("*").alias("rows_before")
    )
    counts_after = compacted_df.groupBy("feed_day").agg(
        count("*").alias("rows_after"), count_distinct("id").alias("n_predictions")
    )
    daily_counts = counts_after.join(counts_before, expr("feed_day <=> day"))
    return daily_counts.select("feed_day", "rows_before", "rows_after", "n_predictions")
