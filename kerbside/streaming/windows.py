"""Streaming aggregations over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    timestamp_seconds,
)

from kerbside.functions.text import all_non_empty, all_not_null
from kerbside.functions.times import HOUR, QUARTER_HOUR, period_number, period_start
from kerbside.ingest.messages import parse_valid_records
from kerbside.operators.joins import semi_join
from kerbside.operators.ranking import top_n_per_group
from kerbside.schemas import ARRIVALS, MESSAGE_KEY, MESSAGES
from kerbside.sources.deliveries import DeliveryLog
from kerbside.sources.inputs import stream_table
from kerbside.sources.scratch import checkpoint, new_folder
from kerbside.sources.store import KeyedTable, StateTable
from kerbside.streaming.live_table import LiveTable
from kerbside.warehouse.marts import REPORT_LENGTH

_QUARTERS_PER_WINDOW = HOUR // QUARTER_HOUR


class LineWindows(LiveTable):
    """Aggregates message counts and wait times from the arrivals topic per line and 15-minute tumbling window.

    Each batch's totals are merged into the stored totals of the affected windows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.deliveries = DeliveryLog(spark, f"{folder}/deliveries")
        self.table = KeyedTable(
            spark,
            f"{folder}/windows",
            """line_id string, window_start timestamp, n_messages long,
               n_waits long, total_wait_seconds double, max_wait_seconds long""",
            key=["line_id", "window_start"],
            looked_up_by=["window_start"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.filter(col("topic") == ARRIVALS.topic)

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.deliveries.record(batch, label)
        records = parse_valid_records(
            batch, "payload", ARRIVALS, keep=MESSAGE_KEY
        ).filter(all_not_null("timestamp"))
        metrics = records.select(
            *MESSAGE_KEY,
            col("lineId").alias("line_id"),
            period_start("timestamp", QUARTER_HOUR).alias("window_start"),
            lit(1).alias("n_messages"),
            isnotnull("timeToStation").cast("int").alias("n_waits"),
            col("timeToStation").cast("double").alias("total_wait_seconds"),
            col("timeToStation").alias("max_wait_seconds"),
        )
        batch_totals = checkpoint(
            self._add_up(self.deliveries.first_deliveries(metrics, label))
        )
        stored_totals = self.table.read(batch_totals.select("window_start"))
        self.table.upsert(self._add_up(stored_totals.unionByName(batch_totals)), label)

    def _add_up(self, metrics: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("n_messages", "n_waits", "total_wait_seconds")
        )
        return metrics.groupBy(*self.table.key).agg(
            *sums, F.max("max_wait_seconds").alias("max_wait_seconds")
        )


class BusiestStations(LiveTable):
    """Ranks the top `k` stations by distinct predictions in one-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str, k: int = REPORT_LENGTH):
        super().__init__(spark, folder)
        self.k = k
        self.sightings = StateTable(
            spark,
            f"{folder}/sightings",
            "quarter long, station_name string, id string",
            bucket_by=["quarter"],
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/lists",
            "window_start timestamp, place int, station_name string, num_arrivals long",
            key=["window_start", "place"],
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.filter(
            all_not_null("id", "timestamp") & all_non_empty("stationName")
        ).select(
            period_number("timestamp", QUARTER_HOUR).alias("quarter"),
            col("stationName").alias("station_name"),
            "id",
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.sightings.append(batch.distinct(), label)
        new_events = self.sightings.read_label(label)

        # A window's ranking never shrinks, so no deletes are needed.
        overlap_quarters = _QUARTERS_PER_WINDOW - 1
        quarter = col("quarter")
        window = explode(sequence(quarter - overlap_quarters, quarter)).alias("window")
        affected_quarters = new_events.select("quarter").distinct()
        candidate_quarters = affected_quarters.select(
            explode(
                sequence(quarter - overlap_quarters, quarter + overlap_quarters)
            ).alias("quarter")
        )
        prior_events = self.sightings.read_near(candidate_quarters, before=label)
        counts = (
            semi_join(
                prior_events.select(window, "station_name", "id"),
                affected_quarters.select(window),
            )
            .union(new_events.select(window, "station_name", "id"))
            .groupBy(
                timestamp_seconds(col("window") * QUARTER_HOUR).alias("window_start"),
                "station_name",
            )
            .agg(count_distinct("id").alias("num_arrivals"))
        )
        rankings = top_n_per_group(
            counts,
            ["window_start"],
            [desc("num_arrivals"), "station_name"],
            self.k,
            "place",
        )
        self.table.upsert(rankings, label)


def stream_line_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the arrival message count and the mean and maximum wait per line and 15-minute window."""
    job = LineWindows(spark, folder or new_folder(spark, "line-windows"))
    return job.catch_up(stream_table(spark, data_dir, MESSAGES)).selectExpr(
        *job.table.key,
        "n_messages",
        "try_divide(total_wait_seconds, n_waits) as avg_wait_seconds",
        "max_wait_seconds",
    )


def stream_busiest_stations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the ten busiest stations per one-hour window, sliding every 15 minutes."""
    job = BusiestStations(spark, folder or new_folder(spark, "busiest-stations"))
    return job.catch_up(stream_table(spark, data_dir, ARRIVALS))
