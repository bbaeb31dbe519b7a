"""Streaming jobs for vehicle positions and service sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from kerbside.functions.text import all_non_empty, all_not_null
from kerbside.functions.times import QUARTER_HOUR, period_number
from kerbside.operators.joins import join_dimension
from kerbside.operators.ranking import keep_first
from kerbside.operators.sequences import with_session_start
from kerbside.schemas import ARRIVALS, WITHDRAWN
from kerbside.sources.inputs import stream_table
from kerbside.sources.scratch import checkpoint, new_folder
from kerbside.sources.store import KeyedTable
from kerbside.streaming.live_table import LiveTable
from kerbside.warehouse.staging import stg_stoppoints


class VehiclePositions(LiveTable):
    """Tracks each vehicle's next stop as of its latest poll, with coordinates from the staged `stops`."""

    def __init__(self, spark: SparkSession, folder: str, stops: DataFrame):
        super().__init__(spark, folder)
        self.stops = stops
        self.table = KeyedTable(
            spark,
            f"{folder}/positions",
            """vehicle_id string, seen_at timestamp, line_id string, naptan_id string, expected_arrival timestamp,
               common_name string, latitude double, longitude double""",
            key=["vehicle_id"],
            prefer=[desc("seen_at"), "expected_arrival", "naptan_id", "line_id"],
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        not_withdrawn = ~col("operationType").eqNullSafe(WITHDRAWN)
        valid_arrivals = arrivals.filter(
            all_not_null("timestamp", "expectedArrival")
            & all_non_empty("vehicleId", "naptanId")
            & not_withdrawn
        )
        return valid_arrivals.selectExpr(
            "vehicleId as vehicle_id",
            "timestamp as seen_at",
            "lineId as line_id",
            "naptanId as naptan_id",
            "expectedArrival as expected_arrival",
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        latest_positions = keep_first(batch, self.table.key, self.table.prefer)
        self.table.upsert(
            join_dimension(latest_positions, self.stops, "naptan_id", "left", hot=True),
            label,
        )


class VehicleSessions(LiveTable):
    """Sessionises vehicle activity. Each batch is merged into the stored sessions, so no separate state is needed."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = QUARTER_HOUR
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.table = KeyedTable(
            spark,
            f"{folder}/sessions",
            "vehicle_id string, first_seen timestamp, last_seen timestamp, n_rows long, max_wait_seconds long",
            key=["vehicle_id", "first_seen"],
            looked_up_by=["vehicle_id"],
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.filter(
            all_not_null("timestamp") & all_non_empty("vehicleId")
        ).selectExpr(
            "vehicleId as vehicle_id",
            "timestamp as first_seen",
            "timestamp as last_seen",
            "1L as n_rows",
            "timeToStation as max_wait_seconds",
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        partial_sessions = checkpoint(
            _merge_sessions(
                batch.withColumn("spell", period_number("first_seen", self.gap_seconds))
            )
        )
        affected_keys = partial_sessions.select("vehicle_id")
        sessions = self.table.read(affected_keys).unionByName(partial_sessions)
        sessionised = with_session_start(
            sessions,
            ["vehicle_id"],
            ("first_seen", "last_seen"),
            self.gap_seconds,
            "spell",
        )
        self.table.synchronise(_merge_sessions(sessionised), label, keys=affected_keys)


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    merged = partial_sessions.groupBy("vehicle_id", "spell").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_rows").alias("n_rows"),
        F.max("max_wait_seconds").alias("max_wait_seconds"),
    )
    return merged.drop("spell")


def stream_vehicle_positions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each vehicle's most recently reported next stop and its coordinates, for a live map."""
    job = VehiclePositions(
        spark,
        folder or new_folder(spark, "vehicle-positions"),
        stg_stoppoints(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, ARRIVALS))


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each vehicle's service sessions. A session ends after 15 minutes without a prediction."""
    job = VehicleSessions(spark, folder or new_folder(spark, "vehicle-sessions"))
    return job.catch_up(stream_table(spark, data_dir, ARRIVALS))
