"""Find stops within walking distance of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.geo import has_valid_coordinates
from kerbside.functions.text import all_not_null
from kerbside.operators.components import connected_components
from kerbside.operators.spatial import find_nearest_neighbours, build_proximity_edges
from kerbside.sources.scratch import checkpoint
from kerbside.warehouse.staging import stg_stoppoints


def _stops_to_points(stops: DataFrame) -> DataFrame:
    return checkpoint(
        stops.filter(all_not_null("naptan_id")).selectExpr(
            "naptan_id as id", "latitude", "longitude"
        )
    )


def nearest_stops(stops: DataFrame, k: int = 3, radius_m: float = 400.0) -> DataFrame:
    """Find the `k` nearest neighbours within `radius_m` metres of each staged stop with valid coordinates."""
    return find_nearest_neighbours(
        _stops_to_points(stops).filter(has_valid_coordinates()), k, radius_m
    ).withColumnRenamed("id", "naptan_id")


def find_interchanges(stops: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Cluster staged stops transitively connected by short walks. Stops without valid coordinates are singletons."""
    points = _stops_to_points(stops)
    edges = build_proximity_edges(
        points.filter(has_valid_coordinates()), radius_m
    ).union(points.select("id", "id"))
    return connected_components(edges).toDF("naptan_id", "cluster_id", "cluster_size")


def nearby_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest stops within 400 metres of each stop, as alternatives when it is closed."""
    return nearest_stops(stg_stoppoints(spark, data_dir))


def interchange_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into interchanges by walks of up to 200 metres, which is more reliable than grouping by name."""
    return find_interchanges(stg_stoppoints(spark, data_dir))
