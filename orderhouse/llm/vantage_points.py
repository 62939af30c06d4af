"""Exact Hamming range search over 64-bit fingerprints using vantage-point trees (VP-trees).

Based on Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces" (SODA 1993). The top levels form a routing tree, built from a sample, whose leaves are
shards. Each shard builds a subtree over its own fingerprints and also handles queries from
fingerprints close enough to its boundary.

Distances between unrelated fingerprints concentrate around their mean, so a large search radius
crosses most boundaries. Two trees are therefore used, each indexing half of the bits. A matching
pair is within half the distance in at least one tree, and the triangle inequality prunes far more
at that smaller radius.
"""

from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.batches import iter_sorted_groups
from orderhouse.llm.graphs import build_spanning_edges

MAX_SHARDS = 2**15
SAMPLE_PER_SHARD = 32
_LEAF_SIZE = 256
_NUM_VANTAGE_CANDIDATES = 16
_TRIAL_POINTS = 512
_QUERIES_PER_BLOCK = 256
_ALL_BITS = np.uint64(2**64 - 1)
_LOW_BITS = np.uint64(2**32 - 1)


class HammingMetric(NamedTuple):
    """Hamming distance over the bitmask ``bits``, with search radius ``reach``."""

    bits: np.uint64
    reach: int

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b) & self.bits)


class SearchSpec(NamedTuple):
    """Search criteria for one tree: pairs must be in range under both ``half`` and ``whole``."""

    half: HammingMetric
    whole: HammingMetric


class Leaf(NamedTuple):
    number: int
    points: np.ndarray


class Ball(NamedTuple):
    """Internal node. Points within ``radius`` of ``vantage`` go ``inside``, the rest ``outside``."""

    metric: HammingMetric
    vantage: np.uint64
    radius: int
    inside: "Ball | Leaf"
    outside: "Ball | Leaf"


def plan_searches(max_distance: int) -> list[SearchSpec]:
    """Plan searches over the low and high 32 bits that together cover all matching pairs.

    A pair with more than half the allowed distance in its low bits has less in its high bits.
    """
    halves = HammingMetric(_LOW_BITS, max_distance // 2), HammingMetric(
        ~_LOW_BITS, (max_distance - 1) // 2
    )
    return [
        SearchSpec(half, HammingMetric(_ALL_BITS, max_distance))
        for half in halves
        if half.reach >= 0
    ]


def build_tree(points: np.ndarray, leaf_size: int, spec: SearchSpec) -> Ball | Leaf:
    """Build a VP-tree over distinct points, choosing vantage points by highest distance variance.

    Points that are identical in the tree's half of the bits are split on all 64 bits, so no leaf
    exceeds ``leaf_size``.
    """
    leaf_ids = count()

    def build_subtree(points: np.ndarray) -> Ball | Leaf:
        if len(points) <= leaf_size:
            return Leaf(next(leaf_ids), points)
        metric = (
            spec.half if spec.half.distances(points, points[0]).any() else spec.whole
        )
        candidates = points[:: len(points) // _NUM_VANTAGE_CANDIDATES + 1]
        sample = points[:: len(points) // _TRIAL_POINTS + 1]
        vantage = candidates[
            metric.distances(candidates[:, None], sample).var(axis=1).argmax()
        ]
        distances = metric.distances(points, vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        inside = distances <= radius
        return Ball(
            metric,
            vantage,
            radius,
            build_subtree(points[inside]),
            build_subtree(points[~inside]),
        )

    return build_subtree(np.sort(points))


def visits(
    tree: Ball | Leaf, queries: np.ndarray, *, home_only: bool = False
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield each visited leaf with the indices of the queries that may have a match in it.

    By the triangle inequality, two matching points' distances to a vantage point differ by at most
    the search radius. With ``home_only``, each query visits only the leaf that would contain it.
    """
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, query_indices = stack.pop()
        if not len(query_indices):
            continue
        if isinstance(node, Leaf):
            yield node, query_indices
            continue
        distances = node.metric.distances(queries[query_indices], node.vantage)
        search_radius = 0 if home_only else node.metric.reach
        stack.append(
            (
                node.inside,
                query_indices.compress(distances <= node.radius + search_radius),
            )
        )
        stack.append(
            (
                node.outside,
                query_indices.compress(distances > node.radius - search_radius),
            )
        )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    shard_rows: int = 2**14,
    spanning: bool = False
) -> DataFrame:
    """Return all fingerprint pairs ``(a, b)`` within Hamming distance ``max_distance``.

    The input must be materialized and have distinct ``fingerprint`` values. With ``spanning``,
    tasks return only enough edges to preserve the connected components. Shards hold up to about
    ``shard_rows`` fingerprints, or more once a tree reaches ``MAX_SHARDS``. The sample used to
    choose shard boundaries affects only load balance, never the result.
    """
    fingerprints = fingerprints.select("fingerprint")
    shard_rows = max(shard_rows, fingerprints.count() // MAX_SHARDS)
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(shard_rows)) < SAMPLE_PER_SHARD
    sample = _get_unsigned_fingerprints(
        fingerprints.filter(is_sampled).limit(MAX_SHARDS * SAMPLE_PER_SHARD).toArrow()
    )
    specs = plan_searches(max_distance)
    routing_trees = [build_tree(sample, SAMPLE_PER_SHARD, spec) for spec in specs]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in map(_get_unsigned_fingerprints, batches):
            for tree_index, routing_tree in enumerate(routing_trees):
                for leaf_id, shard_points, is_replica in _route_to_shards(
                    routing_tree, points
                ):
                    yield pa.record_batch(
                        {
                            "shard": np.full(
                                len(shard_points),
                                leaf_id * len(routing_trees) + tree_index,
                            ),
                            "visitor": is_replica.astype(np.int8),
                            "fingerprint": shard_points.view(np.int64),
                        }
                    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in iter_sorted_groups(batches, "shard"):
            tree_index = shard % len(specs)
            pairs = _exclude_earlier_pairs(
                _find_pairs_in_shard(rows, specs[tree_index]), specs[:tree_index]
            )
            for a, b in [build_spanning_edges(pairs)] if spanning else pairs:
                yield pa.record_batch({"a": a, "b": b})

    routed = fingerprints.mapInArrow(
        route_batches, "shard long, visitor byte, fingerprint long"
    )
    by_shard = routed.repartition("shard").sortWithinPartitions("shard", "visitor")
    return by_shard.mapInArrow(search_shards, "a long, b long")


def _route_to_shards(
    routing_tree: Ball | Leaf, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard's ID, its routed points, and a mask of those replicated from other shards."""
    home_shards = np.empty(len(points), int)
    for shard, local_indices in visits(routing_tree, points, home_only=True):
        home_shards[local_indices] = shard.number
    for shard, query_indices in visits(routing_tree, points):
        # A cross-shard pair only needs to be searched from one side.
        query_indices = query_indices[home_shards[query_indices] <= shard.number]
        yield shard.number, points[query_indices], home_shards[
            query_indices
        ] != shard.number


def _find_pairs_in_shard(
    rows: Iterator[pa.RecordBatch], spec: SearchSpec
) -> Iterator[np.ndarray]:
    """Index the local points, which sort first, then query with them and the streamed replicas."""
    groups = (batches for _, batches in iter_sorted_groups(rows, "visitor"))
    local_points = np.concatenate(
        [_get_unsigned_fingerprints(batch) for batch in next(groups)]
    )
    tree = build_tree(local_points, _LEAF_SIZE, spec)
    for pairs in _query_tree(tree, local_points, spec):
        yield pairs[:, pairs[0] < pairs[1]]
    for replica_batch in chain.from_iterable(groups):
        yield from _query_tree(tree, _get_unsigned_fingerprints(replica_batch), spec)


def _query_tree(
    tree: Ball | Leaf, queries: np.ndarray, spec: SearchSpec
) -> Iterator[np.ndarray]:
    half, whole = spec
    for leaf, query_indices in visits(tree, queries):
        for start in range(0, len(query_indices), _QUERIES_PER_BLOCK):
            block = queries[query_indices[start : start + _QUERIES_PER_BLOCK]]
            matches = np.flatnonzero(
                whole.distances(block[:, None], leaf.points) <= whole.reach
            )
            if len(matches):
                block_indices, point_indices = np.divmod(matches, len(leaf.points))
                pairs = np.stack([block[block_indices], leaf.points[point_indices]])
                yield pairs[:, half.distances(*pairs) <= half.reach]


def _exclude_earlier_pairs(
    pair_batches: Iterator[np.ndarray], earlier_specs: list[SearchSpec]
) -> Iterator[np.ndarray]:
    """Drop pairs covered by an earlier search and yield the rest as signed integers."""
    for pairs in pair_batches:
        for half, _ in earlier_specs:
            pairs = pairs[:, half.distances(*pairs) > half.reach]
        yield pairs.astype(np.int64)


def _get_unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
