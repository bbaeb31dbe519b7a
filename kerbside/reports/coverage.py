"""Coverage reports: the stops each line serves and the overlap between lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from kerbside.functions.text import all_non_empty
from kerbside.ingest.responses import extract_raw_stops
from kerbside.operators.joins import join_dimension, repartition_for_join
from kerbside.schemas import RESPONSES
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import checkpoint
from kerbside.warehouse.staging import stg_arrivals

LINE_STOP_KEY = ["line_id", "naptan_id"]
LINES_PER_TILE = 250


def build_line_stop_bridge(
    responses_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Return one row per (line, stop) pair that is listed in the feed, has arrivals, or both."""
    listed_df = extract_raw_stops(responses_df).selectExpr(
        "line_id", "naptanId as naptan_id", "true as is_listing"
    )
    served_df = arrivals_df.selectExpr(
        *LINE_STOP_KEY, "false as is_listing", "expected_arrival"
    )
    return (
        served_df.unionByName(listed_df, allowMissingColumns=True)
        .filter(all_non_empty(*LINE_STOP_KEY))
        .groupBy(*LINE_STOP_KEY)
        .agg(
            bool_or("is_listing").alias("is_listed"),
            count_if(~col("is_listing")).alias("num_arrivals"),
            F.max("expected_arrival").alias("last_expected"),
        )
    )


def find_overlapping_lines(
    arrivals_df: DataFrame, lines_per_tile: int = LINES_PER_TILE
) -> DataFrame:
    """Return each pair of lines that share a stop, with the Jaccard similarity of their stop sets.

    Lines are self-joined on stop, so each pair is generated once per shared stop. To limit skew, the lines of a
    busy stop are hashed into buckets, and each pair of buckets forms a tile that is joined independently.
    """
    served_df = checkpoint(
        arrivals_df.filter(all_non_empty(*LINE_STOP_KEY))
        .select(LINE_STOP_KEY)
        .distinct()
    )
    stop_counts_df = served_df.groupBy("line_id").agg(count("*").alias("n_stops"))
    shared_stops_df = (
        served_df.groupBy("naptan_id")
        .count()
        .filter("count > 1")
        .select("naptan_id", ceil(col("count") / lines_per_tile).alias("n_groups"))
    )
    bucketed_df = join_dimension(
        join_dimension(served_df, shared_stops_df, "naptan_id", hot=True),
        stop_counts_df,
        "line_id",
        hot=True,
    ).withColumn("group", pmod(xxhash64("line_id"), col("n_groups")))

    line_expr = "struct(line_id, n_stops)"
    low_buckets = "explode(sequence(0, group))"
    high_buckets = "explode(sequence(group, n_groups - 1))"
    left_df = bucketed_df.selectExpr(
        "naptan_id", f"{line_expr} as one", "group as low", f"{high_buckets} as high"
    )
    right_df = bucketed_df.selectExpr(
        "naptan_id", f"{line_expr} as other", f"{low_buckets} as low", "group as high"
    )
    join_keys = ["naptan_id", "low", "high"]
    return (
        repartition_for_join(left_df, *join_keys)
        .join(repartition_for_join(right_df, *join_keys), join_keys)
        .filter("low < high or one < other")
        .groupBy(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .agg(count("*").alias("n_shared"))
        .select("a.line_id", "b.line_id", "n_shared", "a.n_stops", "b.n_stops")
        .toDF("line_a", "line_b", "n_shared", "stops_a", "stops_b")
        .withColumn("similarity", expr("n_shared / (stops_a + stops_b - n_shared)"))
    )


def line_stop_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stops that the feed lists for each line with the stops where it has predicted arrivals."""
    arrivals_df = stg_arrivals(spark, data_dir, *LINE_STOP_KEY, "expected_arrival")
    return build_line_stop_bridge(read_table(spark, data_dir, RESPONSES), arrivals_df)


def line_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of lines that share stops and can serve as alternatives to each other."""
    return find_overlapping_lines(stg_arrivals(spark, data_dir, *LINE_STOP_KEY))
