"""Dry runs that show the output of each ingestion step without publishing or loading anything.

Use these views to debug missing or empty records when the upstream service changes its payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, to_json

from kerbside.ingest import responses as steps
from kerbside.ingest.messages import parse_valid_records
from kerbside.operators.shaping import flatten, union_all
from kerbside.schemas import ARRIVALS, LANDED_FILES, RESPONSES, Feed
from kerbside.sources.inputs import read_table
from kerbside.sources.landing import explode_file_lines


def _elements_to_json(elements: DataFrame) -> DataFrame:
    return elements.select("response_id", "pos", to_json("element").alias("element"))


def _read_prediction_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = steps.explode_arrival_responses(read_table(spark, data_dir, RESPONSES))
    return steps.extract_object_fields(
        elements.select("response_id", "pos", "element"), steps.ARRIVAL_JSON_SCHEMA
    )


def arrival_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element of the valid arrival responses as a JSON string, including non-objects."""
    return _elements_to_json(
        steps.explode_arrival_responses(read_table(spark, data_dir, RESPONSES))
    )


def status_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element of the valid status responses as a JSON string, including non-objects."""
    return _elements_to_json(
        steps.explode_status_responses(read_table(spark, data_dir, RESPONSES))
    )


def stop_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element of the valid stop responses as a JSON string, including non-objects."""
    return _elements_to_json(
        steps.explode_stop_responses(read_table(spark, data_dir, RESPONSES))
    )


def keep_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival elements that are JSON objects, with their top-level fields as raw strings."""
    return _read_prediction_objects(spark, data_dir).drop("timing")


def flatten_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each prediction's five nested `timing` fields into columns."""
    return flatten(
        _read_prediction_objects(spark, data_dir).select(
            "response_id", "pos", "id", "timing"
        ),
        "timing",
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions conformed to the record schema, before missing values are filled with defaults."""
    return steps.extract_raw_arrivals(read_table(spark, data_dir, RESPONSES))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions as they would be published, with defaults applied."""
    return steps.arrival_records(read_table(spark, data_dir, RESPONSES))


def explode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line and status, before missing reasons are filled in."""
    return steps.extract_raw_statuses(read_table(spark, data_dir, RESPONSES))


def default_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses as they would be published, with missing reasons filled in."""
    return steps.status_records(read_table(spark, data_dir, RESPONSES))


def project_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop records, before deduplication within each poll."""
    return steps.extract_raw_stops(read_table(spark, data_dir, RESPONSES))


def first_seen_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops as they would be published, keeping each stop's first occurrence per poll."""
    return steps.stop_records(read_table(spark, data_dir, RESPONSES))


def load_ndjson(spark: SparkSession, data_dir: str, feed: Feed = ARRIVALS) -> DataFrame:
    """Return the typed rows that would be loaded from the landed files, with file path and line number."""
    lines = explode_file_lines(read_table(spark, data_dir, LANDED_FILES))
    return parse_valid_records(lines, "line_text", feed, keep=["file_path", "line_no"])


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be published per feed and poll, omitting polls with no records."""
    responses = read_table(spark, data_dir, RESPONSES)
    extractors = {
        "arrivals": steps.arrival_records,
        "status": steps.status_records,
        "stops": steps.stop_records,
    }
    records = union_all(
        fn(responses).select(lit(feed).alias("feed"), "poll_id")
        for feed, fn in extractors.items()
    )
    return records.groupBy("feed", "poll_id").agg(count("*").alias("n_rows"))
