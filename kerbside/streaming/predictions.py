"""Streaming jobs for current prediction state and delay alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct
from pyspark.sql.types import StructType

from kerbside.functions.text import all_not_null
from kerbside.functions.times import MICROS_PER_SECOND, micros_between
from kerbside.ingest.messages import parse_valid_records
from kerbside.operators.changes import CHANGE_TYPE, DELETE, UPDATE
from kerbside.operators.joins import join_dimension, semi_join
from kerbside.operators.ranking import keep_first
from kerbside.schemas import ARRIVALS, MESSAGES, WITHDRAWN
from kerbside.service.calls import reading_order, readings, filter_valid_readings
from kerbside.sources.inputs import stream_table
from kerbside.sources.scratch import new_folder
from kerbside.sources.store import KeyedTable, StateTable
from kerbside.streaming.live_table import LiveTable

ALERT_AFTER_SECONDS = 180

_MESSAGE_POSITION_COLUMNS = ["partition_id", "message_offset"]


class LivePredictions(LiveTable):
    """Maintains the latest state of every prediction that has not been withdrawn."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/predictions",
            """prediction_id string, line_id string, vehicle_id string, naptan_id string, updated_at timestamp,
               expected_arrival timestamp, time_to_live timestamp, partition_id long, message_offset long""",
            key=["prediction_id"],
            prefer=[desc(name) for name in ["updated_at", *_MESSAGE_POSITION_COLUMNS]],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        records = parse_valid_records(
            messages, "payload", ARRIVALS, keep=_MESSAGE_POSITION_COLUMNS
        ).filter(all_not_null("id", "timestamp"))
        return records.selectExpr(
            "id as prediction_id",
            "lineId as line_id",
            "vehicleId as vehicle_id",
            "naptanId as naptan_id",
            "timestamp as updated_at",
            "expectedArrival as expected_arrival",
            "timeToLive as time_to_live",
            *_MESSAGE_POSITION_COLUMNS,
            f"if(operationType = {WITHDRAWN}, '{DELETE}', '{UPDATE}') as {CHANGE_TYPE}",
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.table.apply(batch, label)


def find_first_delayed_readings(
    raw_arrivals: DataFrame, threshold_seconds: int = ALERT_AFTER_SECONDS
) -> DataFrame:
    """Return each prediction's first reading delayed by at least `threshold_seconds` from the initial estimate."""
    first_expected = F.min(struct("timestamp", "expectedArrival"))["expectedArrival"]
    initial_estimates = (
        filter_valid_readings(raw_arrivals)
        .groupBy("id")
        .agg(first_expected.alias("first_expected"))
    )
    delayed_readings = join_dimension(
        readings(raw_arrivals, "naptanId"), initial_estimates, "id", hot=True
    ).filter(
        micros_between("first_expected", "expectedArrival")
        >= threshold_seconds * MICROS_PER_SECOND
    )
    return keep_first(delayed_readings, ["id"], ["timestamp"]).selectExpr(
        "id as prediction_id",
        "lineId as line_id",
        "naptanId as naptan_id",
        "timestamp as alerted_at",
        "first_expected",
        "expectedArrival as expected_arrival",
    )


class DelayAlerts(LiveTable):
    """Maintains one alert per delayed prediction. Late data can create, update or retract an alert."""

    _READING = ["id", "timestamp", *reading_order("naptanId")]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_seconds: int = ALERT_AFTER_SECONDS,
    ):
        super().__init__(spark, folder)
        self.after_seconds = threshold_seconds
        schema = StructType([ARRIVALS.schema[name] for name in self._READING])
        self.readings = StateTable(
            spark, f"{folder}/readings", schema, bucket_by=["id"]
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/alerts",
            """prediction_id string, line_id string, naptan_id string, alerted_at timestamp,
               first_expected timestamp, expected_arrival timestamp""",
            key=["prediction_id"],
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return filter_valid_readings(arrivals).select(self._READING)

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.readings.append(batch, label)
        new_readings = self.readings.read_label(label)
        prior_readings = semi_join(
            self.readings.read_near(new_readings, before=label),
            new_readings.select("id"),
        )
        alerts = find_first_delayed_readings(
            new_readings.union(prior_readings), self.after_seconds
        )
        self.table.synchronise(
            alerts, label, keys=new_readings.selectExpr("id as prediction_id")
        )


def stream_live_predictions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a serving table of predictions, with upserts for revisions and deletes for withdrawals."""
    job = LivePredictions(spark, folder or new_folder(spark, "live-predictions"))
    return job.catch_up(stream_table(spark, data_dir, MESSAGES)).drop(
        *_MESSAGE_POSITION_COLUMNS
    )


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit one alert per prediction once its expected arrival is at least three minutes after the initial estimate."""
    job = DelayAlerts(spark, folder or new_folder(spark, "delay-alerts"))
    return job.catch_up(stream_table(spark, data_dir, ARRIVALS))
