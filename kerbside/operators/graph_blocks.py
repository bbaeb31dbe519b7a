"""NumPy kernels that process one block of a graph's edges within a single task.

Spark partitions the graph into blocks and passes messages between them; see `kerbside.operators.graphs`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNREACHED = np.iinfo(np.int64).max


def _concat_columns(*columns: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([column.combine_chunks() for column in columns])


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


class _StateIndex:
    """Dense indices for a block's nodes and (search, node) states: state = search index * n_nodes + node index."""

    def __init__(self, edges: pa.Table, messages: pa.Table):
        layers = _concat_columns(edges["layer"], edges["layer"], messages["layer"])
        names = _concat_columns(edges["src"], edges["dst"], messages["node"])
        _, first_indices, node_indices = np.unique(
            (_codes(layers) << 32) | _codes(names),
            return_index=True,
            return_inverse=True,
        )
        self._block = messages["block"][0]
        self._layers = layers.take(first_indices)
        self._names = names.take(first_indices)
        self._searches, search_indices = np.unique(
            messages["search"].to_numpy(), return_inverse=True
        )
        self.n_nodes, self.count = len(first_indices), len(first_indices) * len(
            self._searches
        )
        self.src, self.dst, message_nodes = np.split(
            node_indices, [len(edges), 2 * len(edges)]
        )
        self.addressed = search_indices * self.n_nodes + message_nodes

    def report(self, states: np.ndarray, **values) -> pa.Table:
        searches, nodes = np.divmod(states, self.n_nodes)
        keys = {
            "layer": self._layers.take(nodes),
            "search": self._searches[searches],
            "node": self._names.take(nodes),
        }
        return pa.table(
            {**keys, "sender": pa.repeat(self._block, len(states)), **values}
        )


class OutgoingEdgeIndex:
    """Adjacency index for looking up outgoing edges by source."""

    def __init__(self, sources: np.ndarray, n_sources: int):
        self._edges = np.argsort(sources, stable=True)
        self._degrees = np.bincount(sources, minlength=n_sources)
        self._ends = np.cumsum(self._degrees)

    def of(self, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edge indices and, for each edge, the position of its source in `sources`."""
        degrees = self._degrees[sources]
        positions = np.repeat(np.arange(len(sources)), degrees)
        return (
            self._edges[
                (self._ends[sources] - np.cumsum(degrees))[positions]
                + np.arange(len(positions))
            ],
            positions,
        )


def relax(edges: pa.Table, messages: pa.Table) -> pa.Table:
    """Relax the block's edges from the costs in `messages` until convergence, and return the improved states."""
    states = _StateIndex(edges, messages)
    origins = messages["origin"].unique().sort()
    outgoing = OutgoingEdgeIndex(states.src, states.n_nodes)
    length, opens, closes = (
        edges[name].to_numpy() for name in ("length", "opens", "closes")
    )
    cost = np.full(states.count, UNREACHED)
    origin = np.zeros(states.count, np.int32)
    frontier = states.addressed
    improved = np.zeros(states.count, bool)
    cost[frontier], origin[frontier] = (
        messages["cost"].to_numpy(),
        pc.index_in(messages["origin"], origins).to_numpy(),
    )

    while len(frontier):
        edge_indices, positions = outgoing.of(frontier % states.n_nodes)
        source = frontier[positions]
        target = source - states.src[edge_indices] + states.dst[edge_indices]
        new_origin = origin[source]
        new_cost = np.maximum(cost[source], opens[edge_indices]) + length[edge_indices]
        is_better = (new_cost < cost[target]) | (
            (new_cost == cost[target]) & (new_origin < origin[target])
        )
        candidates = np.flatnonzero(is_better & (cost[source] <= closes[edge_indices]))

        order = candidates[
            np.lexsort(
                (new_origin[candidates], new_cost[candidates], target[candidates])
            )
        ]
        frontier, best = np.unique(target[order], return_index=True)
        cost[frontier], origin[frontier], improved[frontier] = (
            new_cost[order[best]],
            new_origin[order[best]],
            True,
        )
    return states.report(
        np.flatnonzero(improved),
        cost=cost[improved],
        origin=origins.take(origin[improved]),
    )


def pass_on(edges: pa.Table, messages: pa.Table) -> pa.Table:
    """Propagate amounts along the shortest paths implied by the message costs; return each state's total received."""
    states = _StateIndex(edges, messages)
    has_cost = messages["cost"].is_valid().to_numpy()
    cost = np.full((states.count // states.n_nodes, states.n_nodes), np.nan)
    cost.flat[states.addressed[has_cost]] = messages["cost"].drop_null().to_numpy()
    searches, tight_edges = np.nonzero(
        cost[:, states.src] + edges["length"].to_numpy() == cost[:, states.dst]
    )
    source, target = (
        searches * states.n_nodes + endpoint[tight_edges]
        for endpoint in (states.src, states.dst)
    )

    # Process states in topological order, so each propagates its amount only after all of its predecessors.
    initial_amounts = np.bincount(
        states.addressed, messages["amount"].fill_null(0).to_numpy(), states.count
    )
    outgoing = OutgoingEdgeIndex(source, states.count)
    in_degree = np.bincount(target, minlength=states.count)
    received = np.zeros(states.count)
    frontier = np.flatnonzero(in_degree == 0)
    while len(frontier):
        edge_indices, _ = outgoing.of(frontier)
        np.add.at(
            received,
            target[edge_indices],
            initial_amounts[source[edge_indices]] + received[source[edge_indices]],
        )
        np.subtract.at(in_degree, target[edge_indices], 1)
        frontier = np.unique(target[edge_indices][in_degree[target[edge_indices]] == 0])
    return states.report(np.flatnonzero(received), amount=received[received != 0])
