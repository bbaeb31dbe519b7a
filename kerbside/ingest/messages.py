"""Message encoding and decoding. Each record is a flat JSON object with the fields of its feed's raw table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import StructField, StructType, VariantType

from kerbside.functions.json_text import parse_object
from kerbside.operators.shaping import with_column_evaluated_once
from kerbside.schemas import (
    ARRIVALS,
    INTEGER,
    MESSAGE_KEY,
    MESSAGES,
    NUMBER,
    TEXT,
    TIME,
    Feed,
)
from kerbside.sources.inputs import read_table

_ENCODING_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# An ISO 8601 timestamp with a time zone. A "Z" is appended before matching: it defaults the zone to UTC and is
# ignored if one is already present. Spark's cast alone would also accept partial values such as "2026" or "10:00".
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_CANONICAL_TIMESTAMP_PATTERN = (
    rf"^(\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN}))Z?\z"
)

# ISO 8601 also allows a decimal comma and omitted seconds, minutes or separators. Spark's cast does not.
_ISO_TIMESTAMP_PATTERN = rf"^(\d{{4}})(-?)(\d\d)\2(\d\d)T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?({_TIMEZONE_PATTERN})Z?\z"


def wire_schema(feed: Feed) -> StructType:
    """Return the feed's message schema, in which timestamps are strings."""
    return StructType(
        [
            StructField(field.name, TEXT) if field.dataType == TIME else field
            for field in feed.schema
        ]
    )


def encode(records: DataFrame, feed: Feed) -> DataFrame:
    """Encode each record as a JSON message with every field present. Columns outside the feed schema become headers."""
    field_exprs = (
        (
            f"if(abs(`{field.name}`) < double('inf'), `{field.name}`, null) as `{field.name}`"
            if field.dataType == NUMBER
            else f"`{field.name}`"
        )
        for field in feed.schema
    )
    header_exprs = (
        f"'{name}', `{name}`" for name in records.columns if name not in feed.columns
    )
    return records.select(
        to_json(F.expr(f"struct({', '.join(field_exprs)})"), _ENCODING_OPTIONS).alias(
            "payload"
        ),
        F.expr(f"map({', '.join(header_exprs)})")
        .cast("map<string, long>")
        .alias("headers"),
    )


def decode(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    failed_fields_col: str | None = None,
) -> DataFrame:
    """Parse the JSON in `json_col`, adding the schema's columns and a validation result to each row.

    `problem` is NULL for a valid record, "not_object" if the input is not a single JSON object, or "bad_value" if
    a field fails to cast; `field_name` is then the first such field. Missing or null fields, empty timestamps
    and failed casts all become NULL. Unknown fields are ignored, and string fields never fail.
    If `failed_fields_col` is set, a column with that name lists every field that failed to cast, comma-separated.
    """
    typed_fields = [field for field in schema if field.dataType != TEXT]
    failed_fields_sql = ", ".join(map(_failed_field_name_sql, typed_fields))
    # Parse numbers as variants to distinguish 7 from "7" and so that a type mismatch cannot corrupt the whole record.
    raw_schema = StructType(
        [
            StructField(
                field.name,
                VariantType() if field.dataType in (INTEGER, NUMBER) else TEXT,
            )
            for field in schema
        ]
    )
    parsed = with_column_evaluated_once(df, "_sent", parse_object(json_col, raw_schema))
    converted = with_column_evaluated_once(
        parsed,
        "_typed",
        F.expr(f"struct({', '.join(map(_cast_field_sql, typed_fields))})"),
    )
    return converted.selectExpr(
        *df.columns,
        *(
            f"{'_typed' if field in typed_fields else '_sent'}.`{field.name}`"
            for field in schema
        ),
        f"coalesce({failed_fields_sql}) as field_name",
        "case when _sent is null then 'not_object' when field_name is not null then 'bad_value' end as problem",
        *(
            [f"concat_ws(',', {failed_fields_sql}) as {failed_fields_col}"]
            if failed_fields_col
            else []
        ),
    )


def _cast_field_sql(field: StructField) -> str:
    """Build SQL that casts a numeric or timestamp field to its declared type, returning NULL on failure."""
    raw = f"_sent.`{field.name}`"
    value = (
        _parse_timestamp_sql(raw)
        if field.dataType == TIME
        else f"try_cast(to_json({raw}) as {field.dataType.simpleString()})"
    )
    return f"{value} as `{field.name}`"


def _parse_timestamp_sql(expr: str) -> str:
    """Build SQL to parse an ISO 8601 timestamp. Only non-canonical values are normalised, with 00 for missing parts."""
    matched = f"regexp_extract({expr} || 'Z', r'{_ISO_TIMESTAMP_PATTERN}', 0)"
    reformatted = f"regexp_replace({matched}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$3-$4T$5:$7:$8.$9$10')"
    normalised = rf"regexp_replace({reformatted}, r'(?<=[:.])(?!\d)', '00')"
    canonical = f"regexp_extract({expr} || 'Z', r'{_CANONICAL_TIMESTAMP_PATTERN}')"
    return f"coalesce(try_cast({canonical} as timestamp), try_cast({normalised} as timestamp))"


def _failed_field_name_sql(field: StructField) -> str:
    """Build SQL that returns the field's name if it has a value that failed to cast, and NULL otherwise."""
    raw = f"_sent.`{field.name}`"
    has_value = (
        f"{raw} != ''" if field.dataType == TIME else f"to_json({raw}) != 'null'"
    )
    return f"if(_typed.`{field.name}` is null and {has_value}, '{field.name}', null)"


def parse_valid_records(
    df: DataFrame, json_col: str, feed: Feed, keep: Collection[str] = ()
) -> DataFrame:
    """Parse rows from the feed's topic into typed records, dropping invalid ones."""
    decoded = decode(df.filter(col("topic") == feed.topic), json_col, feed.schema)
    return decoded.filter("problem is null").select(*keep, *feed.columns)


def decode_topic(messages: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate and decode the feed's messages, leaving timestamps as strings. Invalid ones have all fields NULL."""
    deduplicated = messages.filter(col("topic") == feed.topic).dropDuplicates(
        MESSAGE_KEY
    )
    return decode(deduplicated, "payload", wire_schema(feed)).selectExpr(
        "partition_id",
        "message_offset",
        "problem is null as decoded",
        *(f"if(problem is null, `{name}`, null) as `{name}`" for name in feed.columns),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the arrivals topic into records, flagging messages that cannot be parsed."""
    return decode_topic(read_table(spark, data_dir, MESSAGES), ARRIVALS)
