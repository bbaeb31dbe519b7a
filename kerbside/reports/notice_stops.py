"""Link disruption notices to the stops they mention, for display at stops and on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    upper,
    when,
)

from kerbside.functions.text import all_non_empty
from kerbside.learning.notices import find_notices
from kerbside.operators.joins import join_dimension
from kerbside.operators.shaping import with_column_evaluated_once
from kerbside.reports.coverage import LINE_STOP_KEY
from kerbside.sources.scratch import checkpoint_all
from kerbside.warehouse.staging import read_raw_tables, stage_arrivals, stage_stops

_NOTICE_TEXT_KEY = ["line_id", "reason_digest"]


def link_notices_to_stops(
    notices: DataFrame, arrivals: DataFrame, raw_stops: DataFrame
) -> DataFrame:
    """Return one row per notice and mentioned stop on its line, with the stop's staged coordinates.

    A stop matches if any of its current or historical names appears in the reason as consecutive tokens, ignoring
    case. Stops that share a name are therefore all linked, as are those whose name is contained in a longer one.

    To avoid comparing each notice with every stop on its line, each distinct reason is split into n-grams sized to
    the line's stop names, which are then equi-joined to the names. A SHA-256 digest replaces the text in join keys.
    """
    notices = notices.withColumn("reason_digest", unhex(sha2("reason", 256)))
    notices, stop_names = checkpoint_all(
        notices, _stop_names_by_line(arrivals, raw_stops)
    )
    name_lengths = stop_names.groupBy("line_id").agg(
        collect_set("n_words").alias("lengths")
    )
    reasons = join_dimension(
        notices.select(*_NOTICE_TEXT_KEY, "reason").distinct(),
        name_lengths,
        "line_id",
        hot=True,
    )
    ngrams = (
        with_column_evaluated_once(reasons, "words", _tokenize("reason"))
        .select(*_NOTICE_TEXT_KEY, "words", explode("lengths").alias("n_words"))
        .select(
            *_NOTICE_TEXT_KEY,
            explode(_ngrams(col("words"), col("n_words"))).alias("phrase"),
        )
    )
    matches = (
        ngrams.join(stop_names, ["line_id", "phrase"])
        .select(*_NOTICE_TEXT_KEY, "naptan_id")
        .distinct()
    )
    matched_stops = join_dimension(
        matches, stage_stops(raw_stops), "naptan_id", hot=True
    )
    return notices.join(matched_stops, _NOTICE_TEXT_KEY).select(
        "line_id",
        "created_at",
        "status_severity",
        "reason",
        "naptan_id",
        "latitude",
        "longitude",
    )


def _tokenize(text_col: str) -> Column:
    """Split a text column into uppercase tokens of Unicode letters, marks and digits."""
    return transform(
        regexp_extract_all(text_col, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0),
        lambda token: upper(token),
    )


def _ngrams(tokens: Column, n: Column) -> Column:
    """Return the distinct n-grams of `tokens` as space-separated strings."""
    starts = when(size(tokens) >= n, sequence(lit(1), size(tokens) - n + 1))
    return array_distinct(
        transform(starts, lambda start: array_join(F.slice(tokens, start, n), " "))
    )


def _stop_names_by_line(arrivals: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Return all names of each line's stops, normalised as `phrase`, with the token count in `n_words`."""
    tokenized = raw_stops.select(
        col("naptanId").alias("naptan_id"), _tokenize("commonName").alias("words")
    ).distinct()
    names = tokenized.selectExpr(
        "naptan_id", "array_join(words, ' ') as phrase", "size(words) as n_words"
    )
    return (
        arrivals.filter(all_non_empty(*LINE_STOP_KEY))
        .select(LINE_STOP_KEY)
        .distinct()
        .join(names.filter("n_words > 0"), "naptan_id")
    )


def notice_stop_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stops that each disruption notice mentions on its line."""
    raw = read_raw_tables(spark, data_dir)
    return link_notices_to_stops(
        find_notices(raw.statuses),
        stage_arrivals(raw.arrivals, *LINE_STOP_KEY),
        raw.stops,
    )
