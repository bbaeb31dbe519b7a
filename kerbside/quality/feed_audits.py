"""Audits of the upstream feed: data that the producer silently skips or that never reaches the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.functions.json_text import as_array, as_object, json_type
from kerbside.functions.text import all_non_empty, all_not_null
from kerbside.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from kerbside.ingest.responses import HTTP_OK, explode_json_array, with_parsed_body
from kerbside.operators.joins import join_dimension
from kerbside.operators.quantiles import histogram, high_cardinality_quantiles
from kerbside.operators.sequences import with_previous_row
from kerbside.operators.shaping import with_column_evaluated_once
from kerbside.schemas import ARRIVALS, MISSED_POLL_SECONDS, RESPONSES
from kerbside.session import narrow_shuffles
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import checkpoint
from kerbside.warehouse.staging import FeedTables, read_raw_tables, stage

# A prediction's timestamps in pipeline order. Each stage is named after its end timestamp.
TIMING_STEPS = ["source", "insert", "read", "sent", "received"]


def count_response_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count requests by response outcome for each feed and hour."""
    length = col("length")
    outcomes_df = with_parsed_body(responses_df).select(
        "feed",
        "poll_id",
        "status_code",
        period_start("fetched_at", HOUR).alias("hour_start"),
        isnull("body").alias("failed"),
        isnotnull("document").alias("parsed"),
        array_size(as_array(col("document"))).alias("length"),
    )
    return outcomes_df.groupBy("feed", "hour_start").agg(
        count("*").alias("n_requests"),
        count_distinct("poll_id").alias("n_polls"),
        count_if("failed").alias("n_failed"),
        count_if(~col("failed") & ~col("parsed")).alias("n_unparsable"),
        count_if(col("parsed") & length.isNull()).alias("n_not_array"),
        count_if(length == 0).alias("n_empty"),
        count_if(length > 0).alias("n_filled"),
        count_if(col("status_code") != HTTP_OK).alias("n_bad_code"),
        F.sum(zeroifnull(length)).alias("n_elements"),
    )


def profile_json_fields(responses_df: DataFrame) -> DataFrame:
    """Count objects per feed, top-level field and JSON type, with first-seen and last-seen timestamps."""
    objects_df = with_column_evaluated_once(
        explode_json_array(responses_df), "fields", as_object(col("element"))
    )
    fields = transform(
        map_entries("fields"),
        lambda field: struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    # Append a NULL sentinel per object so that a single pass counts both objects and fields.
    entries_df = objects_df.select(
        "feed", "fetched_at", inline(array_append(fields, lit(None)))
    )
    counts_df = checkpoint(
        entries_df.groupBy("feed", "field_name", "json_type").agg(
            count("*").alias("n_values"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    totals_df = counts_df.filter("field_name is null").selectExpr(
        "feed", "n_values as n_objects"
    )
    return join_dimension(
        counts_df.filter("field_name is not null"), totals_df, "feed", hot=True
    ).selectExpr(
        "feed",
        "field_name",
        "json_type",
        "n_values",
        "n_values / n_objects as share",
        "first_seen",
        "last_seen",
    )


def find_poll_gaps(
    raw_df: DataFrame, min_gap: int = MISSED_POLL_SECONDS, max_gap: int = HOUR
) -> DataFrame:
    """Find gaps in each line's history that are too long for a polling interval and too short for a service break.

    A gap must exceed `min_gap` seconds and cannot fit in a time bucket of that size, so each bucket is
    pre-aggregated to its first and last timestamps before sorting.
    """
    buckets_df = (
        raw_df.filter(all_not_null("timestamp") & all_non_empty("lineId"))
        .groupBy(
            col("lineId").alias("line_id"),
            (period_number("timestamp", min_gap) * min_gap).alias("second"),
        )
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    intervals_df = with_previous_row(
        buckets_df, ["line_id"], "second", max_gap + min_gap, carry=["last"]
    ).selectExpr("line_id", "previous.last as gap_start", "first as gap_end")
    is_gap = micros_between("gap_start", "gap_end").between(
        min_gap * MICROS_PER_SECOND + 1, max_gap * MICROS_PER_SECOND
    )
    return intervals_df.filter(is_gap).withColumn(
        "gap_seconds", seconds_between("gap_start", "gap_end")
    )


def _fingerprint(df: DataFrame) -> list[Column]:
    """Return a 128-bit row hash as two columns. `xxhash64` skips NULLs, so null flags are hashed as well."""
    columns = [col(f"`{name}`") for name in df.columns]
    return [
        xxhash64(lit(seed), *columns, *map(isnull, columns)).alias(
            f"fingerprint_{seed}"
        )
        for seed in (1, 2)
    ]


def measure_latency(raw_df: DataFrame) -> DataFrame:
    """Compute exact latency quantiles in microseconds over distinct rows, per day and feed stage.

    Rows are deduplicated on their day, latencies and a hash of all columns to avoid shuffling string columns.
    """
    stages = TIMING_STEPS[1:]
    latencies = (
        micros_between(f"timing_{start}", f"timing_{end}").alias(end)
        for start, end in zip(TIMING_STEPS, stages)
    )
    latencies_df = (
        raw_df.filter(all_not_null("timestamp"))
        .select(
            utc_date("timestamp").alias("feed_day"), *latencies, *_fingerprint(raw_df)
        )
        .distinct()
        .unpivot("feed_day", stages, "stage", "lag")
        .filter(all_not_null("lag"))
    )
    keys = ["feed_day", "stage"]
    with narrow_shuffles(raw_df.sparkSession):
        histogram_df = checkpoint(histogram(latencies_df, keys, "lag"))
    totals_df = histogram_df.groupBy(*keys).agg(
        F.sum("n").alias("n_lags"),
        F.sum(when(col("lag") < 0, col("n")).otherwise(0)).alias("n_negative"),
        F.max("lag").alias("max_micros"),
    )
    quantiles_df = high_cardinality_quantiles(
        histogram_df, keys, "lag", {"p50_micros": 50, "p95_micros": 95}
    )
    return totals_df.join(quantiles_df, keys).select(
        *keys, "n_lags", "n_negative", "p50_micros", "p95_micros", "max_micros"
    )


def count_unmatched_arrivals(staged: FeedTables) -> DataFrame:
    """Count staged arrivals with no matching status or stop, per line. Arrivals are aggregated before the joins."""
    counts_df = staged.arrivals.groupBy("line_id", "naptan_id").agg(
        count("*").alias("n")
    )
    counts_df = join_dimension(
        counts_df,
        staged.statuses.selectExpr("line_id", "true as has_status"),
        "line_id",
        "left",
        hot=True,
    )
    counts_df = join_dimension(
        counts_df,
        staged.stops.selectExpr("naptan_id", "true as has_stop"),
        "naptan_id",
        "left",
        hot=True,
    )
    return counts_df.groupBy("line_id").agg(
        expr("sum(n) as n_staged"),
        expr("sum(if(has_status, 0, n)) as n_without_status"),
        expr("sum(if(has_stop, 0, n)) as n_without_stop"),
        expr("sum(if(has_status and has_stop, n, 0)) as n_enriched"),
        expr("count(if(has_stop, null, naptan_id)) as n_unknown_stops"),
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests failed or returned no usable data, per feed and hour."""
    return count_response_outcomes(read_table(spark, data_dir, RESPONSES))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the feeds, to detect drift from the declared schemas."""
    return profile_json_fields(read_table(spark, data_dir, RESPONSES))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the arrival history where polls of a monitored line are missing."""
    return find_poll_gaps(read_table(spark, data_dir, ARRIVALS))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily prediction latency for each feed stage."""
    return measure_latency(read_table(spark, data_dir, ARRIVALS))


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many staged arrivals per line the mart joins drop because of a missing status or stop."""
    return count_unmatched_arrivals(
        stage(read_raw_tables(spark, data_dir), "line_id", "naptan_id")
    )
