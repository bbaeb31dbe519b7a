"""Exact nearest-neighbour search and proximity graphs, using an adaptive grid that is finer in dense areas.

Points have a unique string `id`, a `latitude` and a `longitude`. With a fixed grid, a cell containing a large
share of the points would need an all-pairs comparison. Both operators avoid this, whether the points have
identical coordinates or are just tightly clustered.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from kerbside.functions.geo import (
    AXES,
    to_cartesian,
    chord_length_m,
    haversine_distance_m,
)
from kerbside.operators.joins import join_dimension, semi_join, repartition_for_join
from kerbside.operators.ranking import top_n_per_group
from kerbside.operators.shaping import union_all
from kerbside.sources.scratch import checkpoint

# Cells with more points than this are subdivided instead of having their points compared pairwise.
DENSE_CELL_THRESHOLD = 64

_COORDINATE_COLUMNS = ["latitude", "longitude"]

# Halving a walking-distance radius this many times reduces it to a few micrometres.
_MAX_SEARCH_LEVEL = 26

# Allows for floating-point error in coordinates as large as the Earth's radius.
_TOLERANCE_M = 1e-7


def _grid_cell(cell_size: Column | float) -> Column:
    return array(*(floor(col(axis) / cell_size) for axis in AXES))


def _explode_grid_cells(
    df: DataFrame, ranges: Iterable[tuple[Column, Column]], cell_size: Column | float
) -> DataFrame:
    """Explode each row into one row per `cell` intersecting the bounding box given by the per-axis `ranges`."""
    index_cols = [f"_cell_{axis}" for axis in AXES]
    for index_col, (low, high) in zip(index_cols, ranges):
        df = df.withColumn(
            index_col,
            explode(sequence(floor(low / cell_size), floor(high / cell_size))),
        )
    return df.withColumn("cell", array(*index_cols)).drop(*index_cols)


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    within_m: float,
    density_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each point's `k` nearest neighbours in range, as `id`, `nearness`, `neighbour_id` and `distance_m`.

    Ties are broken by smallest ID. Points at the same location share one search, and only the `k + 1` smallest
    IDs at a location are candidate neighbours. Each location's search radius is halved as long as it is still
    guaranteed to contain `k` other locations, and the grid is sized to match.
    """
    candidates = checkpoint(
        top_n_per_group(
            points, _COORDINATE_COLUMNS, ["id"], k + 1, "place"
        ).withColumns(to_cartesian())
    )
    locations, levels = _with_search_level(
        candidates.filter("place = 1"), k, within_m, density_threshold
    )

    radius = within_m / F.pow(2.0, "level") + _TOLERANCE_M
    ranges = ((col(axis) - radius, col(axis) + radius) for axis in AXES)
    search_cells = _explode_grid_cells(
        repartition_for_join(locations, *_COORDINATE_COLUMNS), ranges, 2 * radius
    )
    targets = candidates.withColumn("level", explode(lit(levels))).select(
        "level",
        _grid_cell(2 * radius).alias("cell"),
        struct("id", *_COORDINATE_COLUMNS).alias("target"),
    )
    matches = (
        search_cells.join(targets, ["level", "cell"])
        .withColumn(
            "distance_m",
            haversine_distance_m(struct(*_COORDINATE_COLUMNS), col("target")),
        )
        .filter(col("distance_m") <= least(radius, lit(within_m)))
        .select(*_COORDINATE_COLUMNS, "distance_m", "target.id")
    )
    nearest_by_location = (
        top_n_per_group(
            matches, _COORDINATE_COLUMNS, ["distance_m", "id"], k + 1, "place"
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(sort_array(collect_list(struct("distance_m", "id"))).alias("shortlist"))
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda entry: entry["id"] != col("id")), 1, k
    )
    return (
        join_dimension(points, nearest_by_location, _COORDINATE_COLUMNS, hot=True)
        .select("id", posexplode(neighbours).alias("pos", "other"))
        .selectExpr(
            "id", "pos + 1 as nearness", "other.id as neighbour_id", "other.distance_m"
        )
    )


def _with_search_level(
    locations: DataFrame, k: int, within_m: float, density_threshold: int
) -> tuple[DataFrame, list[int]]:
    """Add `level`, the number of times a location's search radius can be halved, and list the levels in use."""
    gridded = locations.withColumn("cell", _grid_cell(within_m))
    dense_cells = (
        gridded.groupBy("cell")
        .count()
        .filter(col("count") > density_threshold)
        .select("cell")
    )
    if dense_cells.isEmpty():
        return locations.withColumn("level", lit(0)), [0]

    # A cubic cell with a side of half the radius lies entirely within that radius of any point inside it.
    subcells = (
        semi_join(gridded, dense_cells)
        .withColumn("level", explode(sequence(lit(1), lit(_MAX_SEARCH_LEVEL))))
        .select(
            *_COORDINATE_COLUMNS,
            "level",
            _grid_cell(within_m / F.pow(2.0, col("level") + 1)).alias("cell"),
        )
    )
    eligible_subcells = (
        subcells.groupBy("level", "cell").count().filter(col("count") > k)
    )
    levels = checkpoint(
        join_dimension(subcells, eligible_subcells, ["level", "cell"])
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.max("level").alias("level"))
    )
    distinct_levels = [
        level for (level,) in levels.select("level").distinct().collect()
    ]
    return locations.join(levels, _COORDINATE_COLUMNS, "left").fillna(0, ["level"]), [
        0,
        *distinct_levels,
    ]


def build_proximity_edges(
    points: DataFrame,
    within_m: float,
    density_threshold: int = DENSE_CELL_THRESHOLD // 4,
) -> DataFrame:
    """Build a sparse edge list (`a`, `b`) with the same connected components as linking all pairs within `within_m`.

    Cells are small enough that all points in a cell are in range of each other, so each is linked to the cell's
    leader. Connecting two cells then takes just one pair of points in range. To find it, bounding boxes are
    compared: pairs that are too far apart are pruned, pairs whose sample points are in range produce an edge,
    and only unresolved pairs are subdivided and compared again.
    """
    radius = chord_length_m(within_m)
    cell_size = radius / 1.75
    gridded = points.withColumns(to_cartesian()).withColumn(
        "box", _grid_cell(cell_size).cast("array<double>")
    )
    cells = gridded.groupBy("box").agg(
        F.min("id").alias("leader"), count("*").alias("n")
    )
    box_points = checkpoint(
        _subdivide_boxes(
            join_dimension(gridded, cells, "box", hot=True),
            cell_size,
            density_threshold,
        )
    )
    edge_dfs = [box_points.selectExpr("id as a", "leader as b")]

    pairs = _find_candidate_box_pairs(
        _aggregate_bounding_boxes(box_points), radius, cell_size
    )
    while True:
        box_distance = _euclidean_norm(
            greatest(*_axis_gaps(axis), lit(0.0)) for axis in AXES
        )
        sample_distance = _euclidean_norm(
            col(f"one.sample.{axis}") - col(f"other.sample.{axis}") for axis in AXES
        )
        compared = checkpoint(
            pairs.filter(box_distance <= radius)
            .withColumn("in_reach", sample_distance <= radius)
            .selectExpr(
                "one.leader as a",
                "other.leader as b",
                "one.box as box_a",
                "other.box as box_b",
                "in_reach",
            )
        )
        edge_dfs.append(compared.filter("in_reach").select("a", "b").distinct())
        unresolved = compared.filter("not in_reach").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return union_all(edge_dfs)

        cell_size /= 4
        unresolved_points = semi_join(
            box_points, unresolved.select(explode(array("box_a", "box_b")).alias("box"))
        )
        box_counts = unresolved_points.groupBy("box").agg(count("*").alias("n"))
        box_points = checkpoint(
            _subdivide_boxes(
                join_dimension(unresolved_points, box_counts, "box", hot=True),
                cell_size,
                density_threshold,
            )
        )
        child_boxes = _aggregate_bounding_boxes(box_points)
        pairs = unresolved.join(
            child_boxes.selectExpr("parent as box_a", "part as one"), "box_a"
        ).join(child_boxes.selectExpr("parent as box_b", "part as other"), "box_b")


def _subdivide_boxes(
    points: DataFrame, cell_size: float, density_threshold: int
) -> DataFrame:
    """Assign each point a child box: a grid cell if its `box` of `n` points is dense, otherwise its exact location."""
    cell = array_append(_grid_cell(cell_size).cast("array<double>"), cell_size)
    child_box = when(col("n") > density_threshold, cell).otherwise(array(*AXES))
    return points.select(
        "id", "leader", *AXES, col("box").alias("parent"), child_box.alias("box")
    )


def _aggregate_bounding_boxes(box_points: DataFrame) -> DataFrame:
    """Return one row per box, with its `parent` and a `part` struct holding its extent and one sample point."""
    extents = box_points.groupBy("parent", "leader", "box").agg(
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        F.min(struct(*AXES)).alias("sample"),
    )
    return extents.select(
        "parent", struct("leader", "box", "low", "high", "sample").alias("part")
    )


def _find_candidate_box_pairs(
    boxes: DataFrame, radius: float, max_box_size: float
) -> DataFrame:
    """Pair boxes (`one`, `other`) from different cells that may be in range. No box may exceed `max_box_size`."""
    cell_size = 2 * radius + max_box_size
    margin = radius + _TOLERANCE_M
    ranges = (
        (
            col(f"one.low.{axis}") - margin - max_box_size,
            col(f"one.high.{axis}") + margin,
        )
        for axis in AXES
    )
    search_cells = _explode_grid_cells(
        boxes.selectExpr("part as one"), ranges, cell_size
    )
    corners = boxes.selectExpr("part as other", "part.low.*").select(
        "other", _grid_cell(cell_size).alias("cell")
    )
    return search_cells.join(corners, "cell").filter("one.leader < other.leader")


def _axis_gaps(axis: str) -> tuple[Column, Column]:
    """Return the signed gap between `one` and `other` in each direction of an axis; both are negative on overlap."""
    return expr(f"one.low.{axis} - other.high.{axis}"), expr(
        f"other.low.{axis} - one.high.{axis}"
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))
