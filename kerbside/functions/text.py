"""Helpers for word tokenisation and missing values, which the feeds send as either NULL or an empty string."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    upper,
)


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is NULL."""
    return reduce(and_, (isnotnull(name) for name in columns))


def all_non_empty(*columns: str) -> Column:
    """Return true where none of the string columns is NULL or empty."""
    return reduce(and_, (col(name) != "" for name in columns))


def empty_to_null(column: str) -> Column:
    return nullif(column, lit(""))


def null_to_empty(column: str) -> Column:
    return coalesce(column, lit(""))


def extract_words(text: Column | str) -> Column:
    """Tokenise text into case-folded words (sequences of letters), preserving their order.

    Converting to upper case first normalises spellings such as "Straße" and "STRASSE" to the same token.
    """
    return regexp_extract_all(lower(upper(text)), lit(r"[\p{L}\p{M}]+"), 0)
