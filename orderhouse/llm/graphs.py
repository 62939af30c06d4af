"""Connected-component helpers for clustering linked items."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.components import connected_components
from orderhouse.operators.joins import lookup_join
from orderhouse.scratch import Materializer

_LINKS_HELD = 2**19


def min_value_per_component(
    nodes: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """For each node with an edge ``(a, b)``, return its component's minimum value as ``smallest``.

    ``nodes`` maps each ``node`` to its ``value``. Null values are ignored.
    """
    members = connected_components(edges, store)
    values = members.join(nodes, "node")
    min_values = values.groupBy("component").agg(F.min("value").alias("smallest"))
    return lookup_join(members, min_values, ["component"]).select("node", "smallest")


def build_spanning_edges(edge_blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce a task's edges, given as arrays of shape ``(2, n)``, to at most one per node.

    Connectivity is preserved, so a clique of near-duplicates is emitted as a star graph.
    """
    buffer = [np.empty((2, 0), np.int64)]
    pending_count = 0
    for block in edge_blocks:
        buffer.append(block)
        pending_count += block.shape[1]
        if pending_count > _LINKS_HELD:
            buffer = [_to_star_edges(np.hstack(buffer))]
            pending_count = 0
    return _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
