"""Detect near-duplicate vectors by cosine similarity.

Collisions are counted among vectors in the same cell, an LSH bucket defined by the signs of a few
random projections. Bucketing is repeated over several independent draws so that a similar pair
shares a cell at least once. As the data grows, the number of cells increases rather than their size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.collision_counting import CollisionTest
from orderhouse.llm.graphs import min_value_per_component, build_spanning_edges
from orderhouse.llm.workspace import workspace
from orderhouse.operators.joins import lookup_join
from orderhouse.scratch import Materializer, materialize

MIN_COSINE = 0.95
MAX_CELL_ROWS = 2**14


def cluster_embeddings(
    vectors: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    projections: int = 32,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    Vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. Pairs
    at the threshold are found with probability ``recall``, closer pairs with higher probability,
    and identical vectors always. ``component_id`` is the smallest id in the connected component,
    and that vector is marked ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked; nor
    are vectors of different lengths. Every row counts as a vector, even with a null or duplicate
    id. A component with only null ids has a null ``component_id`` and all its rows are kept.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1 and 0 < cell_rows <= MAX_CELL_ROWS):
        raise ValueError(
            f"Cosine and recall lie between 0 and 1, cells hold up to {MAX_CELL_ROWS}"
        )
    # Split the false-negative budget evenly between bucketing and the collision test.
    miss_rate = (1 - recall) / 2
    collision_test = CollisionTest.calibrated(min_cosine, projections, miss_rate)
    valid_embedding = F.when(
        _is_finite_nonzero(F.col("embedding")), F.col("embedding")
    ).alias("embedding")
    rows = vectors.select(F.col("vec_id").cast("long"), valid_embedding)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, collision_test, min_cosine)

    with workspace(vectors.sparkSession) as store:
        grouped = rows.dropna(subset="embedding").groupBy("embedding")
        distinct = grouped.agg(
            F.min("vec_id").alias("value"), F.count("*").alias("copies")
        )
        nodes = store(distinct.withColumn("node", F.monotonically_increasing_id()))

        n_hyperplanes = max((nodes.count() // cell_rows).bit_length(), 1)
        p_same_cell = (1 - math.acos(min_cosine) / math.pi) ** n_hyperplanes
        n_draws = math.ceil(math.log(miss_rate) / math.log1p(-p_same_cell))
        tiles = _assign_tiles(
            _assign_cells(nodes.drop("value"), n_draws, n_hyperplanes),
            2 * cell_rows,
            store,
        )
        tiles = tiles.groupBy("draw", "length", "cell", "low", "high")
        matches = store(tiles.applyInArrow(search, "node long, links long, root long"))

        edges = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
        min_ids = min_value_per_component(nodes.select("node", "value"), edges, store)
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        clusters = nodes.join(degrees.join(min_ids, "node"), "node", "left")
        n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
            "links", F.lit(0)
        )
        component_id = F.coalesce("smallest", "value", "vec_id")
        return materialize(
            lookup_join(rows, clusters, ["embedding"]).select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # NaN sorts above infinity, so checking the min and max catches every non-finite value.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.get(F.sort_array(vector), 0).isNotNull()
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def _assign_cells(nodes: DataFrame, n_draws: int, n_hyperplanes: int) -> DataFrame:
    """Add ``cells``: one id per draw, packing the sign bits of ``n_hyperplanes`` projections."""

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        cell_ids = np.empty((len(vectors), n_draws), np.int64)
        for length in np.unique(lengths):
            directions = np.random.default_rng([n_hyperplanes, length]).normal(
                size=(length, n_draws * n_hyperplanes)
            )
            signs = _normalize_rows(vectors.filter(lengths == length)) @ directions > 0
            cell_ids[lengths == length] = signs.reshape(-1, n_draws, n_hyperplanes) @ (
                1 << np.arange(n_hyperplanes)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(cell_ids) + 1) * n_draws, cell_ids.ravel()
        )

    return nodes.withColumns(
        {"cells": hash_vectors("embedding"), "length": F.size("embedding")}
    )


def _assign_tiles(nodes: DataFrame, block_rows: int, store: Materializer) -> DataFrame:
    """Replicate each vector to every tile in which it is searched.

    An oversized cell is split into blocks, and each pair of blocks (``low``, ``high``) forms a
    tile. A task therefore holds at most two blocks, and no vector pair is skipped.
    """
    members = store(nodes).select("*", F.posexplode("cells").alias("draw", "cell"))
    cell_keys = ["draw", "length", "cell"]
    block_counts = members.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    members = lookup_join(
        members, store(block_counts.filter(F.col("blocks") > 1)), cell_keys
    ).fillna(1, "blocks")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_columns = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).drop("blocks", "other")


def _search_tile(
    tile: pa.Table, collision_test: CollisionTest, min_cosine: float
) -> pa.Table:
    """Return each linked node's number of matching rows and its component root within the tile."""
    draw, low, high = (tile[name][0].as_py() for name in ("draw", "low", "high"))
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = _normalize_rows(tile["embedding"].combine_chunks())
    earlier_cells = _to_matrix(tile["cells"].combine_chunks()).T[:draw]
    queries = np.flatnonzero(blocks == low)
    points = np.flatnonzero(blocks == high)
    link_counts = np.zeros(len(tile), np.int64)

    def iter_verified_pairs() -> Iterator[np.ndarray]:
        for block, is_candidate in collision_test.candidates(
            unit_vectors[queries], unit_vectors[points], seed=draw
        ):
            if low == high:
                is_candidate &= block[:, None] < np.arange(len(points))
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            a = queries[block[rows]]
            b = points[columns]
            is_candidate = is_candidate[rows][:, columns]
            # Deduplicate across draws: count a pair only in the first draw where it shares a cell.
            for cells in earlier_cells:
                is_candidate &= cells[a, None] != cells[b]
            matched_a, matched_b = np.nonzero(
                is_candidate & (unit_vectors[a] @ unit_vectors[b].T >= min_cosine)
            )
            pairs = np.stack([a[matched_a], b[matched_b]])
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
            yield pairs

    roots = nodes.copy()
    member_indices, root_indices = build_spanning_edges(iter_verified_pairs())
    roots[member_indices] = nodes[root_indices]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    rows = _to_matrix(vectors).astype(np.float64)
    # Rescale first so that squaring extreme values does not overflow or underflow a double.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
