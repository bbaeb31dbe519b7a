"""Partition a graph into blocks of bounded size by connectivity, regardless of node naming.

Each node starts as a cluster weighted by its out-degree. Each coarsening pass assigns clusters to tasks by the minimum
hash in their neighbourhood, and each task merges adjacent clusters as long as they fit in a block. A pass roughly
halves the number of clusters, and passes repeat until no two adjacent clusters fit in one block.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from kerbside.operators.components import edges_per_block
from kerbside.operators.joins import join_dimension
from kerbside.sources.scratch import Materializer, ship_package


def partition_edges(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each (`layer`, `src`, `dst`) edge a `block`. A node is split only if its out-degree exceeds capacity."""
    ship_package(edges.sparkSession)
    capacity = edges_per_block(edges.sparkSession)
    edges = materialize(edges.withColumn("cluster", xxhash64("layer", "src")))
    weights = edges.groupBy("cluster").agg(count("*").alias("weight"))
    cluster_edges = edges.select(
        col("cluster").alias("a"), xxhash64("layer", "dst").alias("b")
    )
    assigned = join_dimension(
        edges,
        _coarsen_clusters(weights, cluster_edges, capacity, materialize),
        "cluster",
        hot=True,
    )

    # Small clusters, such as whole layers or components, share blocks.
    salt = pmod(xxhash64(*edges.columns), ceil(col("weight") / capacity))
    block = pmod(xxhash64("grown", salt), lit(4 * (edges.count() // capacity + 1)))
    return assigned.withColumn("block", block.cast("int")).drop(
        "cluster", "grown", "weight"
    )


def _coarsen_clusters(
    weights: DataFrame,
    edges: DataFrame,
    capacity: int,
    materialize: Materializer,
    level: int = 0,
) -> DataFrame:
    """Recursively merge clusters, adding a `grown` column with the final cluster ID of each input `cluster`."""
    weighted_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )
    for side in "ab":
        weighted_edges = join_dimension(
            weighted_edges, weights.toDF(side, f"weight_{side}"), side, hot=True
        )
    candidates = materialize(
        weighted_edges.filter(col("weight_a") + col("weight_b") <= capacity)
    )
    n_tasks = math.ceil(candidates.count() / capacity)
    if not n_tasks:
        return weights.withColumn("grown", col("cluster"))

    min_hash = least(xxhash64("a", lit(level)), xxhash64("b", lit(level)))
    endpoints = candidates.select(
        explode(array("a", "b")).alias("cluster"), min_hash.alias("first")
    )
    tasks = endpoints.groupBy("cluster").agg(pmod(F.min("first"), lit(n_tasks)))
    edges_with_task = join_dimension(candidates, tasks.toDF("a", "task"), "a", hot=True)
    task_groups = join_dimension(
        edges_with_task, tasks.toDF("b", "task"), ["b", "task"], hot=True
    ).groupBy("task")
    merges = materialize(
        task_groups.applyInArrow(
            lambda group: _merge_clusters(group, capacity), "cluster long, merged long"
        )
    )

    def relabel(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
        joined = join_dimension(
            df, merges.toDF(input_column, "merged"), input_column, "left", hot=True
        )
        return joined.withColumn(output_column, coalesce("merged", input_column)).drop(
            "merged"
        )

    members = materialize(relabel(weights, "cluster", "parent"))
    parent_weights = members.groupBy(col("parent").alias("cluster")).agg(
        F.sum("weight").alias("weight")
    )
    coarsened = _coarsen_clusters(
        parent_weights,
        relabel(relabel(candidates, "a", "a"), "b", "b"),
        capacity,
        materialize,
        level + 1,
    )
    return materialize(
        join_dimension(
            members, coarsened.selectExpr("cluster as parent", "grown"), "parent"
        ).drop("parent")
    )


def _merge_clusters(edges: pa.Table, capacity: int) -> pa.Table:
    """Greedily merge adjacent clusters up to `capacity` using union-find, lowest combined weight first."""
    pairs = list(
        zip(*(edges[name].to_pylist() for name in ("a", "weight_a", "b", "weight_b")))
    )
    weights = dict(endpoint for pair in pairs for endpoint in (pair[:2], pair[2:]))
    parents = {cluster: cluster for cluster in weights}

    def find_root(cluster: int) -> int:
        while parents[cluster] != cluster:
            parents[cluster] = parents[parents[cluster]]
            cluster = parents[cluster]
        return cluster

    for a, _, b, _ in sorted(pairs, key=lambda pair: (pair[1] + pair[3], pair)):
        a, b = find_root(a), find_root(b)
        if a != b and weights[a] + weights[b] <= capacity:
            parents[b] = a
            weights[a] += weights[b]
    return pa.table({"cluster": list(weights), "merged": list(map(find_root, weights))})
