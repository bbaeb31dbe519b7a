"""Streaming jobs for line status changes and arrivals affected by disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from kerbside.functions.numbers import floor_div
from kerbside.functions.text import all_not_null
from kerbside.functions.times import HOUR, MICROS_PER_SECOND, period_number
from kerbside.ingest.messages import parse_valid_records
from kerbside.operators.joins import interval_join, semi_join, anti_join
from kerbside.reports.statuses import severity_runs, status_reports, status_versions
from kerbside.schemas import ARRIVALS, DISRUPTED, MESSAGES, STATUSES
from kerbside.sources.inputs import stream_table
from kerbside.sources.scratch import checkpoint, new_folder
from kerbside.sources.store import KeyedTable, StateTable
from kerbside.streaming.live_table import LiveTable
from kerbside.warehouse.staging import stg_line_status


class StatusChanges(LiveTable):
    """Maintains one row per change in a line's severity. A late report can insert, update or delete a row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "line_id string, created_at timestamp, status_severity long"
        self.versions = StateTable(
            spark, f"{folder}/versions", schema, bucket_by=["line_id"]
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/changes",
            "line_id string, changed_at timestamp, old_severity long, new_severity long",
            key=["line_id", "changed_at"],
            looked_up_by=["line_id"],
        )

    def seed(self, staged_statuses: DataFrame) -> None:
        """Initialise state from the staged statuses. They have one row per line, so they produce no changes yet."""
        self.versions.append(status_versions(staged_statuses), "seed")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return status_reports(parse_valid_records(messages, "payload", STATUSES))

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.versions.append(status_versions(batch), label)
        new_versions = self.versions.read_label(label)
        affected_keys = new_versions.select("line_id")
        versions = new_versions.union(
            semi_join(
                self.versions.read_near(affected_keys, before=label), affected_keys
            )
        )
        closed_runs = severity_runs(versions).filter(all_not_null("next_start"))
        changes = closed_runs.selectExpr(
            "line_id",
            "next_start as changed_at",
            "status_severity as old_severity",
            "next_value as new_severity",
        )
        self.table.synchronise(changes, label, keys=affected_keys)


class DisruptedArrivals(LiveTable):
    """Joins disruption reports to predictions due soon afterwards on the same line, writing each match once.

    Either side may arrive first, so both are stored in `events`. Each batch's new events are joined to the stored
    events in the same and adjacent time periods.
    """

    def __init__(
        self, spark: SparkSession, folder: str, join_window_seconds: int = 2 * HOUR
    ):
        super().__init__(spark, folder)
        self.reach = join_window_seconds * MICROS_PER_SECOND
        # Times are in microseconds. Events with a NULL `prediction_id` are disruption reports.
        self.events = StateTable(
            spark,
            f"{folder}/events",
            "period long, line_id string, prediction_id string, earliest long, latest long",
            bucket_by=["period"],
        )
        self.table = StateTable(
            spark,
            f"{folder}/matches",
            "line_id string, reported_at timestamp, prediction_id string",
            bucket_by=[period_number("reported_at", join_window_seconds)],
        )

    def prepare(self, arrivals: DataFrame, statuses: DataFrame) -> DataFrame:
        predictions = arrivals.filter(all_not_null("id")).selectExpr(
            "lineId", "id", "unix_micros(expectedArrival)"
        )
        reports = statuses.filter(col("statusSeverity") == DISRUPTED).selectExpr(
            "id", "null", "unix_micros(created)"
        )
        return (
            predictions.union(reports)
            .toDF("line_id", "prediction_id", "at")
            .filter(all_not_null("line_id", "at"))
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        # Revisions of a prediction within one join window of each other match a contiguous range of report times.
        period = floor_div(col("at"), self.reach).alias("period")
        report_time = when(isnull("prediction_id"), col("at")).alias("report_time")
        event_ranges = batch.groupBy(
            period, "line_id", "prediction_id", report_time
        ).agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
        self.events.append(event_ranges.drop("report_time"), label)
        new_events = self.events.read_label(label)

        candidate_periods = (
            new_events.select("period")
            .distinct()
            .selectExpr("explode(sequence(period - 1, period + 1)) as period")
        )
        prior_events = semi_join(
            self.events.read_near(candidate_periods, before=label), candidate_periods
        )
        pairs = self._match(
            reports=new_events, due=new_events.union(prior_events)
        ).union(self._match(reports=prior_events, due=new_events))
        matches = checkpoint(pairs.distinct())
        self.table.append(anti_join(matches, self.table.read_near(matches)), label)

    def _match(self, reports: DataFrame, due: DataFrame) -> DataFrame:
        report_times = reports.filter("prediction_id is null").selectExpr(
            "line_id", "earliest as reported"
        )
        intervals = due.filter("prediction_id is not null").withColumn(
            "earliest", col("earliest") - self.reach + 1
        )
        pairs = interval_join(
            report_times,
            intervals,
            ["line_id"],
            "reported",
            ("earliest", "latest"),
            [self.reach],
        )
        return pairs.selectExpr(
            "line_id", "timestamp_micros(reported) as reported_at", "prediction_id"
        )


def stream_status_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return line severity changes from the status topic, using the loaded statuses as the initial state."""
    job = StatusChanges(spark, folder or new_folder(spark, "status-changes"))
    job.seed(stg_line_status(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, MESSAGES))


def stream_disrupted_arrivals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return predictions due within two hours after a disruption report on their line."""
    job = DisruptedArrivals(spark, folder or new_folder(spark, "disrupted-arrivals"))
    return job.catch_up(
        stream_table(spark, data_dir, ARRIVALS), stream_table(spark, data_dir, STATUSES)
    )
