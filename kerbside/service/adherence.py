"""Route adherence: detect partial journeys, skipped stops and deviations from a line's most common route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from kerbside.operators.alignment import compute_lcs
from kerbside.operators.joins import join_dimension
from kerbside.service.calls import read_calls
from kerbside.service.journeys import (
    PATTERN_KEY,
    ROUTE_KEY,
    STOPS_PER_CHUNK,
    distinct_patterns,
    journey_patterns,
    build_stop_chunks,
    select_most_common_patterns,
)
from kerbside.sources.scratch import checkpoint

_STACK_SEQUENCES_EXPR = """
    stack(2, journey, n_stops, stops, n_stops <= n_usual,
             usual_journey, n_usual, usual_stops, n_stops > n_usual) as (journey, n_stops, stops, is_shorter)
"""

_OUTCOME_EXPR = """
    case when n_matched < n_stops then 'deviated'
         when n_matched = n_usual then 'complete'
         when is_stretch then 'part_route'
         else 'skipped_stops' end
"""


def compare_with_routes(
    calls: DataFrame, stops_per_chunk: int = STOPS_PER_CHUNK
) -> DataFrame:
    """Compare each inbound or outbound journey of at least two calls with its most common route, one row per journey.

    `n_matched` is the length of their longest common subsequence (LCS). `n_missed` counts the route's unmatched stops
    and `n_extra` the journey's. Any extra stop makes the `outcome` "deviated", including on the line's other branches.
    Otherwise it is "complete", "part_route" for a contiguous subsequence of the route, or "skipped_stops".

    Journeys share a few patterns, so the LCS is computed once per full pattern and skipped for the reference pattern.
    """
    chunks = build_stop_chunks(calls, stops_per_chunk)
    journeys = journey_patterns(chunks, stops_per_chunk)
    patterns = checkpoint(distinct_patterns(journeys))
    reference_routes = select_most_common_patterns(
        patterns.withColumn("usual_stops", col("stops")), chunks
    ).selectExpr(
        *ROUTE_KEY, "journey as usual_journey", "n_stops as n_usual", "usual_stops"
    )
    pairs = join_dimension(patterns, reference_routes, ROUTE_KEY, hot=True).withColumn(
        "pair", struct(*PATTERN_KEY, "n_usual")
    )
    is_reference = col("journey") == col("usual_journey")

    # Each pattern row already holds its first chunk, so only the remaining chunks need a join.
    sequences = pairs.filter(~is_reference).selectExpr(
        "pair", *ROUTE_KEY, _STACK_SEQUENCES_EXPR
    )
    multi_chunk = sequences.filter(col("n_stops") > stops_per_chunk).drop("stops")
    remaining_chunks = multi_chunk.join(
        chunks.filter("chunk_no > 0"), [*ROUTE_KEY, "journey"]
    )
    all_chunks = sequences.withColumn("chunk_no", lit(0)).unionByName(remaining_chunks)

    lcs_results = compute_lcs(
        all_chunks.selectExpr("pair", "is_shorter", "chunk_no", "stops as items")
    )
    exact_matches = pairs.filter(is_reference).selectExpr(
        "pair", "n_stops as n_matched", "true as is_stretch"
    )
    results = lcs_results.union(exact_matches).select(
        "pair.*", "n_matched", "is_stretch"
    )
    return join_dimension(journeys, results, PATTERN_KEY, hot=True).selectExpr(
        "journey.vehicle_id",
        "line_id",
        "journey.journey_no",
        "journey.started_at",
        "direction",
        "n_matched",
        "n_usual - n_matched as n_missed",
        "n_stops - n_matched as n_extra",
        f"{_OUTCOME_EXPR} as outcome",
    )


def route_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how closely each journey followed its line's most common route."""
    return compare_with_routes(read_calls(spark, data_dir))
