"""Shortest paths and shortest-path aggregations on graphs of any size.

Road networks have a large diameter: paths span hundreds of edges, so one Spark job per hop would be far too slow.
Instead, edges are partitioned into connected blocks of bounded size, each task processes its block to local
convergence, and Spark shuffles only the messages between blocks (Tian et al., "From 'Think Like a Vertex' to 'Think
Like a Graph'", 2013). Results do not depend on the partitioning, and every loop runs to convergence with no iteration
limit. Each superstep writes its updates to shared storage, and only blocks that receive updates are active in the next.

Node IDs are strings. A DataFrame may hold several independent graphs, identified by an integer `layer` column. Several
independent searches, identified by an integer `search` column, share one copy of the edges.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, shiftright

from kerbside.operators import graph_blocks
from kerbside.operators.graph_cuts import partition_edges
from kerbside.operators.ranking import keep_first
from kerbside.operators.shaping import union_all
from kerbside.sources.scratch import Materializer, new_folder, workspace
from kerbside.sources.store import KeyedTable

NODE_KEY = ["layer", "node"]
STATE_KEY = ["layer", "search", "node"]

# Searches whose IDs differ only in this many low bits run in one task, which holds one cost per search and node.
SEARCH_GROUP_BITS = 16

_STATE_SCHEMA = "layer long, search long, node string, sender int"
_NO_BLOCK = -1
_MAX_TIME = 1 << 62


def cheapest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a single `Graph` search and return the `layer`, `node`, `cost` and `origin` of each reachable node."""
    with workspace(edges.sparkSession) as keep:
        return Graph(edges, keep).cheapest_paths(seeds).drop("search")


class Graph:
    """A graph of edges with `src`, `dst` and a non-negative integer `length`, materialized in blocks by `keep`.

    If edges have `opens` and `closes` columns, costs are times: an edge cannot be entered after `closes`, and a path
    that arrives early waits until `opens`.
    """

    def __init__(self, edges: DataFrame, keep: Materializer):
        self._keep = keep
        blocks = keep(partition_edges(_with_defaults(edges, layer=0), keep))
        self.edges = _with_defaults(blocks, opens=-_MAX_TIME, closes=_MAX_TIME)

    def cheapest_paths(self, seeds: DataFrame) -> DataFrame:
        """Return the minimum `cost` to reach each node and that path's `origin`, breaking ties by smallest origin.

        `seeds` has one row per `node`, with a `cost` and optionally an `origin`. Unreachable nodes are omitted.
        """
        spark = seeds.sparkSession
        value_schema = "cost long, origin string"
        state = KeyedTable(
            spark,
            new_folder(spark, "costs"),
            f"{_STATE_SCHEMA}, {value_schema}",
            key=STATE_KEY,
        )
        updates = _with_defaults(seeds, layer=0, search=0, origin="").withColumn(
            "sender", lit(_NO_BLOCK)
        )
        for step in map(str, count()):
            state.upsert(updates, step)
            messages = self._addressed(state.read_changes(step), self.edges)
            if messages.isEmpty():
                return state.read().drop("sender")
            candidates = self._step(
                self.edges, messages, graph_blocks.relax, value_schema
            )
            # Existing costs get a NULL sender so that they sort first and win ties.
            existing = state.read(candidates.select(STATE_KEY)).withColumn(
                "sender", lit(None)
            )
            updates = keep_first(
                candidates.union(existing), STATE_KEY, ["cost", "origin", "sender"]
            ).filter("sender is not null")

    def path_sums(
        self, costs: DataFrame, sources: DataFrame, backward: bool = False
    ) -> DataFrame:
        """Sum the source `amount` over all shortest paths ending at each node, including the node's own amount.

        `costs` is the output of `cheapest_paths`, and edge lengths must be positive. With an amount of 1 at a search's
        seed, this counts the shortest paths from that seed. If `backward` is set, amounts follow reversed edges.
        """
        edges = self.edges
        if backward:
            edges = edges.withColumns(
                {"src": col("dst"), "dst": col("src"), "length": -col("length")}
            )
        block_nodes = edges.select(
            "block", "layer", explode(array("src", "dst")).alias("node")
        ).distinct()
        node_state = _with_search_group(
            costs.select(*STATE_KEY, "cost").join(block_nodes, NODE_KEY)
        )

        sources = _with_defaults(sources, layer=0, search=0)
        contributions = [
            sources.select(*STATE_KEY, lit(_NO_BLOCK).alias("sender"), "amount")
        ]
        while not (messages := self._addressed(contributions[-1], edges)).isEmpty():
            contributions.append(
                self._step(
                    edges, messages, graph_blocks.pass_on, "amount double", node_state
                )
            )
        return (
            union_all(contributions)
            .groupBy(*STATE_KEY)
            .agg(F.sum("amount").alias("amount"))
        )

    def _addressed(self, updates: DataFrame, edges: DataFrame) -> DataFrame:
        """Route each node update to every block with an outgoing edge from that node, except the sender."""
        node_blocks = edges.selectExpr("block", "layer", "src as node").distinct()
        return _with_search_group(
            self._keep(updates.join(node_blocks, NODE_KEY).filter("block != sender"))
        )

    def _step(
        self,
        edges: DataFrame,
        messages: DataFrame,
        func: Callable,
        value_schema: str,
        node_state: DataFrame | None = None,
    ) -> DataFrame:
        """Run one superstep: apply `func` to the edges, messages and `node_state` of each block and search group."""
        keys = ["block", "group"]
        active = messages.select(keys).distinct()
        if node_state is not None:
            messages = messages.unionByName(
                node_state.join(active, keys, "left_semi"), allowMissingColumns=True
            )
        cogrouped = (
            edges.join(active.toDF(*keys), "block")
            .groupBy(keys)
            .cogroup(messages.toDF(*messages.columns).groupBy(keys))
        )
        return self._keep(
            cogrouped.applyInArrow(func, f"{_STATE_SCHEMA}, {value_schema}")
        )


def _with_search_group(df: DataFrame) -> DataFrame:
    return df.withColumn("group", shiftright("search", SEARCH_GROUP_BITS))


def _with_defaults(df: DataFrame, **defaults: int | str) -> DataFrame:
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(
        {
            name: lit(value).cast("long" if isinstance(value, int) else "string")
            for name, value in missing.items()
        }
    )
