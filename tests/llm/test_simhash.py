"""Test SimHash clustering and vantage-point tree search against brute-force comparison."""

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from orderhouse.llm import queries
from orderhouse.llm.simhash import drop_near_duplicates, cluster_by_simhash
from orderhouse.llm.vantage_points import (
    build_tree,
    find_hamming_pairs,
    plan_searches,
    visits,
)
from tests.llm.corpora import (
    TextGenerator,
    make_corpus,
    make_edge_case_rows,
    reference_connected_components,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lowercase=True)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def test_matches_reference_on_sample_documents_and_edit_chain(
    spark, supplied, tmp_path
):
    generator = TextGenerator(2)
    edit_chain = accumulate([2] * 30, generator.edited, initial=generator.text(1_000))
    rows = [*supplied, *enumerate(edit_chain, 5_000)]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    assert any(hashes[a] != hashes[b] for a, b in edges)
    components = reference_connected_components(hashes, edges)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(hashes)
    ]
    assert rows_of(queries.near_duplicate_documents(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_every_pair_is_found_once_across_shards(spark, distance):
    rng = np.random.default_rng(distance)
    centres = np.append(
        rng.integers(0, 2**64, 500, np.uint64), np.zeros(250, np.uint64)
    )
    bit_flips = np.uint64(1) << rng.integers(0, 64, (3_000, 2), np.uint64)
    points = np.unique(np.repeat(centres, 4) ^ np.bitwise_xor.reduce(bit_flips, axis=1))
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= distance, 1)
    )
    expected = sorted(map(sorted, points.view(np.int64)[pair_indices].tolist()))

    df = spark.createDataFrame(pa.table({"fingerprint": points.view(np.int64)}))
    assert (
        sorted(map(sorted, rows_of(find_hamming_pairs(df, distance, shard_rows=400))))
        == expected
    )


def test_triangle_inequality_pruning_keeps_comparisons_sublinear():
    def comparisons_per_query(size: int) -> float:
        points = np.random.default_rng(0).integers(0, 2**64, size, np.uint64)
        trees = [build_tree(points, 16, search) for search in plan_searches(3)]
        leaf_visits = (visit for tree in trees for visit in visits(tree, points[:100]))
        return (
            sum(
                len(leaf.points) * len(leaf_queries)
                for leaf, leaf_queries in leaf_visits
            )
            / 100
        )

    small_cost = comparisons_per_query(2**14)
    large_cost = comparisons_per_query(2**17)
    assert small_cost < 0.03 * 2**14
    assert large_cost < 2.5 * small_cost


def test_leaf_size_is_bounded_when_low_bits_are_identical():
    high_bits = (
        np.unique(np.random.default_rng(0).integers(0, 2**32, 5_000, np.uint64)) << 32
    )
    for search in plan_searches(3):
        assignments = list(
            visits(build_tree(high_bits, 16, search), high_bits, home_only=True)
        )
        assert max(len(leaf_points) for _, leaf_points in assignments) <= 16
        assert sum(len(leaf_points) for _, leaf_points in assignments) == len(high_bits)


def test_handles_edge_cases_and_large_duplicate_cluster(spark):
    text = TextGenerator(1).text(50)
    rows = [
        *make_edge_case_rows(),
        (None, text),
        *((n, text.replace("a", "A")) for n in range(10, 500)),
    ]
    docs = make_corpus(spark, rows)
    actual = rows_of(cluster_by_simhash(docs), "doc_id", "fingerprint", "component_id")
    components = {0: -(2**63), reference_fingerprint(text): 10}
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (doc_id, value, components.get(value, doc_id)) for doc_id, value in fingerprints
    ]
    assert_same_rows(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        expected,
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, -(2**63), -3, -2, 10, 9001, 9002, 9002, 9003, 2**63 - 1]
    assert [doc_id for (doc_id,) in rows_of(deduplicated_df, "doc_id")] == expected_ids
