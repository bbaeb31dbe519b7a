"""Parse captured upstream API responses into flat records.

Bodies are parsed as variants and each element is cast to a fixed schema separately, so a malformed element
does not affect the rest of its array. Only the per-poll deduplication of stops requires a shuffle; the other
transformations also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from kerbside.functions.json_text import as_array, as_object, parse_value
from kerbside.ingest.messages import wire_schema
from kerbside.operators.joins import join_dimension, semi_join
from kerbside.operators.ranking import keep_first
from kerbside.operators.shaping import (
    conform_to_schema,
    flatten,
    with_column_evaluated_once,
)
from kerbside.schemas import (
    ARRIVALS,
    INTEGER,
    NO_REASON,
    NUMBER,
    RESPONSES,
    STATUSES,
    STOPS,
)
from kerbside.sources.inputs import read_table

HTTP_OK = 200
MAX_TRACKED_LINES = 100


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` string" for name in names)


# Schemas for each element type. Numeric fields are read as strings and validated afterwards.
_TIMING_SCHEMA = (
    f"struct<{_string_fields_ddl('source', 'insert', 'read', 'sent', 'received')}>"
)
_FLAT_ARRIVAL_FIELDS = [
    name for name in ARRIVALS.columns if not name.startswith("timing_")
]
ARRIVAL_JSON_SCHEMA = (
    f"struct<{_string_fields_ddl(*_FLAT_ARRIVAL_FIELDS)}, timing {_TIMING_SCHEMA}>"
)
_STATUS_SCHEMA = f"struct<{_string_fields_ddl('statusSeverity', 'statusSeverityDescription', 'reason')}>"
LINE_JSON_SCHEMA = f"struct<{_string_fields_ddl('id', 'name', 'modeName', 'created')}, lineStatuses array<{_STATUS_SCHEMA}>>"
STOP_JSON_SCHEMA = f"struct<{_string_fields_ddl(*STOPS.columns)}>"

_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add `document`, the parsed body: NULL if the request failed or the body is not valid JSON.

    If an object has duplicate keys, the last value is used. Spark only supports this through a session config
    that is read at execution time, so the config is enabled here and not restored.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_evaluated_once(responses, "document", parse_value("body"))


def explode_json_array(
    responses: DataFrame, wrap_lone_object: bool = False
) -> DataFrame:
    """Explode each JSON array body into one row per `element` with its index `pos`, and drop the body."""
    elements = as_array(col("document"))
    if wrap_lone_object:
        elements = coalesce(
            elements, when(as_object(col("document")).isNotNull(), array("document"))
        )
    return (
        with_parsed_body(responses)
        .select("*", posexplode(elements).alias("pos", "element"))
        .drop("body", "document")
    )


def explode_arrival_responses(responses: DataFrame) -> DataFrame:
    """Explode arrival responses. Valid arrays are accepted regardless of HTTP status code."""
    return explode_json_array(responses.filter(col("feed") == "arrivals"))


def explode_status_responses(responses: DataFrame) -> DataFrame:
    """Explode status responses. For a single line, the API returns an object instead of an array."""
    return explode_json_array(
        responses.filter(col("feed") == "status"), wrap_lone_object=True
    )


def explode_stop_responses(responses: DataFrame) -> DataFrame:
    """Explode successful (HTTP 200) stop responses."""
    return explode_json_array(
        responses.filter((col("feed") == "stops") & (col("status_code") == HTTP_OK))
    )


def extract_object_fields(elements: DataFrame, schema: str) -> DataFrame:
    """Filter to JSON objects and replace `element` with one column per field in `schema`."""
    objects = with_column_evaluated_once(
        elements, "fields", col("element").try_cast(schema)
    ).filter("fields is not null")
    return objects.select("*", "fields.*").drop("element", "fields")


def parse_numbers(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the schema's numeric columns from strings. Non-numeric values such as "due" or "NaN" become NULL."""
    parsed_columns = {}
    for field in schema:
        if field.dataType in (INTEGER, NUMBER):
            numeric_text = when(
                col(field.name).rlike(_DECIMAL_PATTERN), col(field.name)
            )
            parsed_columns[field.name] = coalesce(
                numeric_text.try_cast(field.dataType),
                numeric_text.try_cast(NUMBER).try_cast(field.dataType),
            )
    return df.withColumns(parsed_columns)


def extract_raw_arrivals(responses: DataFrame) -> DataFrame:
    """Return one row per prediction with provenance columns and the 26 record fields. Missing fields are NULL."""
    predictions = flatten(
        extract_object_fields(
            explode_arrival_responses(responses), ARRIVAL_JSON_SCHEMA
        ),
        "timing",
    )
    parsed = parse_numbers(predictions, ARRIVALS.schema)
    return conform_to_schema(
        parsed, wire_schema(ARRIVALS), keep=["poll_id", "response_id", "pos"]
    )


def arrival_records(responses: DataFrame) -> DataFrame:
    """Return predictions to publish, filling NULL numbers with 0 and NULL strings with "". Only `id` can be NULL."""
    fill_columns = [name for name in ARRIVALS.columns if name != "id"]
    return (
        extract_raw_arrivals(responses).fillna(0, fill_columns).fillna("", fill_columns)
    )


def extract_raw_statuses(responses: DataFrame) -> DataFrame:
    """Return one row per line status with provenance columns and the 7 record fields, omitting lines with no status."""
    lines = extract_object_fields(
        explode_status_responses(responses), LINE_JSON_SCHEMA
    ).withColumnRenamed("pos", "line_pos")
    statuses = lines.select(
        "*", posexplode("lineStatuses").alias("status_pos", "status")
    )
    parsed = parse_numbers(
        statuses.filter("status is not null").select("*", "status.*"), STATUSES.schema
    )
    return conform_to_schema(
        parsed,
        wire_schema(STATUSES),
        keep=["poll_id", "response_id", "line_pos", "status_pos"],
    )


def status_records(responses: DataFrame) -> DataFrame:
    """Return statuses to publish, filling NULL reasons with `NO_REASON`."""
    return extract_raw_statuses(responses).fillna(NO_REASON, ["reason"])


def extract_raw_stops(responses: DataFrame) -> DataFrame:
    """Return one row per stop in each line's response, with provenance columns and the 5 record fields."""
    stops = parse_numbers(
        extract_object_fields(explode_stop_responses(responses), STOP_JSON_SCHEMA),
        STOPS.schema,
    )
    return conform_to_schema(
        stops,
        STOPS.schema,
        keep=["poll_id", "line_id", "request_seq", "response_id", "pos"],
    )


def stop_records(responses: DataFrame) -> DataFrame:
    """Return deduplicated stops to publish. Lines share stops, so only the first occurrence per poll is kept."""
    deduplicated = keep_first(
        extract_raw_stops(responses),
        ["poll_id", "naptanId"],
        ["request_seq", "response_id", "pos"],
    )
    return deduplicated.select("poll_id", *STOPS.columns)


def extract_listed_lines(
    responses: DataFrame, max_lines: int = MAX_TRACKED_LINES
) -> DataFrame:
    """Return the first `max_lines` entries of each line listing, which are the lines tracked by that run."""
    entries = explode_json_array(responses.filter(col("feed") == "lines")).filter(
        col("pos") < max_lines
    )
    line_id = try_variant_get("element", "$.id", "string")
    return entries.select("response_id", "pos", "run_id", line_id.alias("line_id"))


def filter_tracked_lines(
    responses: DataFrame, listings: DataFrame, max_lines: int = MAX_TRACKED_LINES
) -> DataFrame:
    """Drop arrival and stop responses for lines outside the first `max_lines` of their run's listing."""
    is_per_line = col("feed").isin("arrivals", "stops")
    tracked = semi_join(
        responses.filter(is_per_line),
        extract_listed_lines(listings, max_lines).select("run_id", "line_id"),
    )
    return responses.filter(~is_per_line).unionByName(tracked)


def tracked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's tracked lines with the number of arrival and stop requests per line."""
    request_counts = (
        read_table(spark, data_dir, RESPONSES)
        .filter(col("feed").isin("arrivals", "stops"))
        .groupBy("run_id", "line_id")
        .agg(count("*").alias("n_requests"))
    )
    lines = extract_listed_lines(read_table(spark, data_dir, RESPONSES))
    return join_dimension(lines, request_counts, ["run_id", "line_id"], "left").select(
        *lines.columns, zeroifnull("n_requests").alias("n_requests")
    )
