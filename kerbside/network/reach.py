"""Reachability and travel times on the bus network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    timestamp_seconds,
    unix_seconds,
)

from kerbside.functions.text import all_non_empty
from kerbside.functions.times import DAY, HOUR, epoch_day_to_date, period_number
from kerbside.operators.components import connected_components
from kerbside.operators.graphs import cheapest_paths
from kerbside.operators.ranking import top_k
from kerbside.service.calls import read_calls
from kerbside.service.hops import SEGMENT_KEY, find_hops, build_segment_graph
from kerbside.service.journeys import WORKING_KEY
from kerbside.sources.scratch import checkpoint
from kerbside.warehouse.staging import stg_arrivals

MIN_HUB_LINES = 3
DEFAULT_DEPARTURE_SECONDS = 7 * HOUR


def _materialize_calls(calls: DataFrame) -> DataFrame:
    """Checkpoint the calls so that deriving both stops and hops does not recompute them."""
    return checkpoint(calls.select(*WORKING_KEY, "call_id", "naptan_id", "arrived_at"))


def find_hubs(calls: DataFrame, min_lines: int = MIN_HUB_LINES) -> DataFrame:
    """Return the `naptan_id` of each stop served by at least `min_lines` lines."""
    line_counts = calls.groupBy("naptan_id").agg(
        count_distinct("line_id").alias("n_lines")
    )
    return line_counts.filter(col("n_lines") >= min_lines).select("naptan_id")


def find_stop_components(calls: DataFrame) -> DataFrame:
    """Assign each stop to a connected component, treating segments as undirected edges."""
    calls = _materialize_calls(calls)
    edges = (
        find_hops(calls)
        .select(SEGMENT_KEY)
        .union(calls.select("naptan_id", "naptan_id"))
        .distinct()
    )
    return connected_components(edges.toDF("a", "b")).toDF(
        "naptan_id", "component_id", "component_size"
    )


def find_nearest_hubs(calls: DataFrame) -> DataFrame:
    """Find each stop's nearest hub by median run time, using a multi-source search on the reversed graph."""
    calls = _materialize_calls(calls)
    reversed_edges = build_segment_graph(find_hops(calls)).selectExpr(
        "dst as src", "src as dst", "length"
    )
    hubs = find_hubs(calls).selectExpr(
        "naptan_id as node", "0L as cost", "naptan_id as origin"
    )
    paths = cheapest_paths(reversed_edges, hubs).selectExpr(
        "node as naptan_id", "origin as hub_id", "cost as travel_seconds"
    )
    return calls.select("naptan_id").distinct().join(paths, "naptan_id", "left")


def earliest_arrivals(
    calls: DataFrame, departure_seconds: int = DEFAULT_DEPARTURE_SECONDS
) -> DataFrame:
    """Compute the earliest arrival per stop and day when leaving the hubs at the given time of day.

    Each day is a separate graph layer with that day's hops as edges. A hop can only be boarded at its departure time.
    """
    calls = _materialize_calls(calls)
    day = period_number("left_at", DAY)
    departure = unix_seconds("left_at")
    hops = checkpoint(
        find_hops(calls)
        .filter(day == period_number("arrived_at", DAY))
        .withColumns({"layer": day, "opens": departure, "closes": departure})
        .selectExpr(
            "layer",
            "from_stop as src",
            "to_stop as dst",
            "opens",
            "closes",
            "run_seconds as length",
        )
    )
    # The array has one entry per calendar day. Exploding it is safe, as every (hub, day) pair is also an output row.
    days = hops.select(collect_set("layer")).scalar()
    sources = (
        find_hubs(calls)
        .withColumn("days", days)
        .selectExpr("naptan_id as node", "explode(days) as layer")
        .withColumn("cost", col("layer") * DAY + departure_seconds)
    )
    return cheapest_paths(hops, sources).select(
        epoch_day_to_date(col("layer")).alias("service_day"),
        col("node").alias("naptan_id"),
        timestamp_seconds("cost").alias("reached_at"),
    )


def min_rides_from_busiest_stop(arrivals: DataFrame) -> DataFrame:
    """Compute the fewest rides from the stop with the most arrivals to each served stop, or NULL if unreachable.

    Lines are also modelled as nodes: boarding costs one ride and alighting costs nothing. This needs two edges per
    (line, stop) pair, whereas connecting a line's stops directly would need a quadratic number.
    """
    line_stops = checkpoint(
        arrivals.filter(all_non_empty("line_id", "naptan_id"))
        .groupBy("line_id", "naptan_id")
        .count()
    )
    stops = line_stops.groupBy("naptan_id").agg(F.sum("count").alias("num_arrivals"))
    origin = top_k(stops, "num_arrivals", "naptan_id", 1).select("naptan_id")

    stop_node = "'stop ' || naptan_id"
    line_node = "'line ' || line_id"
    boarding = f"{stop_node}, {line_node}, 1L"
    alighting = f"{line_node}, {stop_node}, 0L"
    edges = line_stops.selectExpr(
        f"stack(2, {boarding}, {alighting}) as (src, dst, length)"
    )
    paths = cheapest_paths(
        edges, origin.selectExpr(f"{stop_node} as node", "0L as cost")
    )
    return stops.join(paths, expr(f"node = {stop_node}"), "left").select(
        "naptan_id",
        origin.scalar().alias("origin_id"),
        col("cost").cast("int").alias("n_rides"),
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the stop network, to identify isolated areas."""
    return find_stop_components(read_calls(spark, data_dir))


def travel_time_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from each stop to a stop served by at least three lines."""
    return find_nearest_hubs(read_calls(spark, data_dir))


def earliest_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival per stop and day when leaving the hubs at 07:00, based on observed journeys."""
    return earliest_arrivals(read_calls(spark, data_dir))


def rides_from_busiest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of bus rides from the busiest stop to every other stop."""
    return min_rides_from_busiest_stop(
        stg_arrivals(spark, data_dir, "line_id", "naptan_id")
    )
