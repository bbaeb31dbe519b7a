"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content, so two concatenated records would be
accepted as one. To detect this, the input is wrapped in an array that ends with a sentinel. The sentinel is
the second element only if the input was exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
)
from pyspark.sql.types import StringType, StructField, StructType

_SENTINEL_KEY = "_end_of_text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_sentinel(text: Column | str) -> Column:
    return concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":""}}]'))


def _unwrap_if_valid(
    elements: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    # Bind the parsed array to a lambda argument to avoid re-parsing the JSON for each reference.
    valid_arrays = F.filter(
        array(elements), lambda parsed: get_sentinel(get(parsed, 1)).isNotNull()
    )
    return get(get(valid_arrays, 0), 0)


def parse_value(text: Column | str) -> Column:
    """Parse `text` as a variant. Return NULL unless it is exactly one valid JSON value."""
    elements = try_parse_json(_wrap_with_sentinel(text)).cast("array<variant>")
    return _unwrap_if_valid(
        elements,
        lambda element: try_variant_get(element, f"$.{_SENTINEL_KEY}", "string"),
    )


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse `text` as a struct with the given schema. Return NULL unless it is exactly one valid JSON object."""
    element_schema = StructType([*schema, StructField(_SENTINEL_KEY, StringType())])
    elements = from_json(
        _wrap_with_sentinel(text),
        f"array<{element_schema.simpleString()}>",
        _STRICT_JSON_OPTIONS,
    )
    return _unwrap_if_valid(elements, lambda element: element[_SENTINEL_KEY])


def as_array(value: Column) -> Column:
    """Cast a variant to an array, or return NULL if it is not a JSON array."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Cast a variant to a map, or return NULL if it is not a JSON object."""
    return value.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_mapping = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return coalesce(try_element_at(type_mapping, spark_type), lit("number"))
