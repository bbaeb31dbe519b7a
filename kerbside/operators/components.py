"""Connected components for graphs of any size.

Edges are hash-partitioned into blocks of bounded size, so neither node degree nor node naming causes skew. Each block
contracts its local components to one root each. A node that appears in several blocks adds edges between its local
roots, and those edges form a much smaller graph that is processed recursively.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from kerbside.operators.joins import join_dimension
from kerbside.sources.scratch import (
    Materializer,
    write_scratch_table,
    ship_package,
    workspace,
)

# Approximate number of edges a task holds in memory at once. Can be overridden in the session config.
EDGES_PER_BLOCK = 250_000
EDGES_PER_BLOCK_SETTING = "spark.kerbside.graph.edgesPerBlock"


def edges_per_block(spark: SparkSession) -> int:
    return int(spark.conf.get(EDGES_PER_BLOCK_SETTING, str(EDGES_PER_BLOCK)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` and that component's `size`.

    A component is identified by its smallest node. Add a self-loop to include an isolated node in the result.
    """
    with workspace(edges.sparkSession) as materialize:
        roots = write_scratch_table(
            component_roots(materialize(edges.select("a", "b")), materialize)
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_dimension(roots, components, "root", hot=True).drop("root")


def component_roots(
    edges: DataFrame, materialize: Materializer, min_blocks: int = 2
) -> DataFrame:
    """Assign each `node` of the edges (`a`, `b`) a `root` shared by its whole component. Scans `edges` twice."""
    n_edges = edges.count()
    if n_edges == 0:
        return edges.toDF("node", "root").limit(0)
    ship_package(edges.sparkSession)
    n_blocks = max(min_blocks, math.ceil(n_edges / edges_per_block(edges.sparkSession)))
    node_type = edges.schema["a"].dataType.simpleString()
    # Choose roots by hash. If chosen by ID, a path with increasing IDs could shrink by only one node per pass.
    ranked = edges.withColumns({"rank_a": xxhash64("a"), "rank_b": xxhash64("b")})
    blocks = ranked.withColumn(
        "block", pmod(xxhash64("a", "b"), lit(n_blocks))
    ).groupBy("block")
    block_roots = materialize(
        blocks.applyInArrow(_local_roots, f"node {node_type}, root {node_type}")
    )
    min_roots = block_roots.groupBy("node").agg(F.min("root").alias("chosen"))
    root_edges = (
        block_roots.join(min_roots, "node")
        .filter("root != chosen")
        .selectExpr("root as a", "chosen as b")
    )
    merged_roots = component_roots(
        materialize(root_edges.distinct()), materialize, 1
    ).toDF("chosen", "merged")
    return join_dimension(
        min_roots, merged_roots, "chosen", "left", hot=True
    ).selectExpr("node", "coalesce(merged, chosen) as root")


def _local_roots(edges: pa.Table) -> pa.Table:
    """Map each node in a block to the lowest-ranked node of its component within that block."""
    sides = (
        edges.select([side, f"rank_{side}"]).rename_columns(["node", "rank"])
        for side in "ab"
    )
    endpoints = pa.concat_tables(sides, promote_options="default")
    nodes = endpoints.sort_by([("rank", "ascending"), ("node", "ascending")])[
        "node"
    ].unique()
    a, b = pc.index_in(endpoints["node"], nodes).to_numpy().reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes.take(root)})
