"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
pass merges nodes into a nearby node chosen by hash, so the graph shrinks by a steady factor
regardless of id order. A chain needs a number of passes logarithmic in its length, and fully
contracted components drop out of later passes.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.scratch import Materializer, materialize

# Backtracking from the last pass keeps the tables small; batching passes reduces writes.
_PASSES_PER_BACKTRACK = 4


def connected_components(
    edges_df: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge ``(a, b)`` to another node.

    ``component`` is an arbitrary representative node. Every pass is materialized, which truncates
    the lineage and lets Spark broadcast small passes and split skewed hub joins in large ones.
    """
    remaining_df = store(_normalize_edges(edges_df))
    merges = []
    while not remaining_df.isEmpty():
        # Use each seed twice: a hub first merges into its lowest-hash neighbour, which then
        # absorbs the hub's other neighbours.
        merge_df = store(_find_merge_targets(remaining_df, seed=len(merges) // 2))
        remaining_df = store(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_df, "a", merge_df), "b", merge_df
                )
            )
        )
        merges.append(merge_df)

    labels_df = remaining_df.select(
        F.col("a").alias("node"), F.col("b").alias("target")
    )
    for *later_merges, earliest_merge_df in batched(
        reversed(merges), _PASSES_PER_BACKTRACK
    ):
        resolved_df = earliest_merge_df
        for merge_df in (*reversed(later_merges), labels_df):
            resolved_df = _relabel_nodes(resolved_df, "target", merge_df)
        labels_df = store(resolved_df)
    return labels_df.withColumnRenamed("target", "component")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges_df.filter(F.col("a") != F.col("b")).select(endpoints).distinct()


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates_df.groupBy("node").agg(F.min_by("target", "hash").alias("target"))


def _relabel_nodes(df: DataFrame, column: str, merge_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``merge_df``, if it has one."""
    targets_df = merge_df.select(
        F.col("node").alias(column), F.col("target").alias("_next")
    )
    mapped_df = df.join(targets_df, column, "left").withColumn(
        column, F.coalesce("_next", column)
    )
    return mapped_df.select(df.columns)
