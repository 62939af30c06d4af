"""Test shard balance, consistent hash ring assignment and data movement when resharding."""

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from xxhash import xxh64_digest

from orderhouse.llm import queries
from orderhouse.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import make_corpus, make_edge_case_rows
from tests.support import assert_same_rows, rows_of


def assert_balanced_and_contiguous(
    assignment_df, num_rows: int, num_shards: int
) -> None:
    shard_slots = rows_of(assignment_df, "shard", "slot")
    assert shard_slots == sorted(
        (n % num_shards, n // num_shards) for n in range(num_rows)
    )


def test_sample_manifest_is_balanced_and_colocates_duplicates(spark, folder, supplied):
    manifest_df = queries.shard_manifest(spark, folder)
    assert_balanced_and_contiguous(manifest_df, len(supplied), 16)
    expected = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows", None)
        for n, t in supplied
    ]
    assert_same_rows(rows_of(manifest_df.drop("shard", "slot")), expected)

    shard_by_id = dict(rows_of(manifest_df, "doc_id", "shard"))
    shards_by_text = defaultdict(set)
    for doc_id, text in supplied:
        shards_by_text[text].add(shard_by_id[doc_id])
    assert len(shards_by_text) < len(supplied) and set(
        map(len, shards_by_text.values())
    ) == {1}


def test_hash_ring_assignment_matches_sequential_reference(spark):
    rows = [(n, f"text {n}") for n in range(600)]
    ring = HashRing(6, 4)
    ring_entries = []
    for doc_id, text in rows:
        text_hash = int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)
        node = bisect_right(ring.points, text_hash) % 24
        ring_entries.append((ring.replicas[node], node, text_hash, doc_id))
    loads, expected = Counter(), []
    for _, node, _, doc_id in sorted(ring_entries):
        shard = next(s for s in ring.owners[node:] + ring.owners if loads[s] < 100)
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assignment_df = assign_shards(make_corpus(spark, rows), 6, virtual_nodes=4)
    assert_same_rows(rows_of(assignment_df, "doc_id", "shard", "slot"), expected)


def test_adding_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(num_rows: int, num_shards: int) -> list[tuple]:
        docs_df = spark.range(num_rows).selectExpr(
            "id AS doc_id", "CAST(id AS string) AS text"
        )
        return rows_of(assign_shards(docs_df, num_shards), "doc_id", "shard")

    baseline = get_assignments(40_000, 16)
    assert (
        sum(a != b for a, b in zip(baseline, get_assignments(40_000, 17)))
        < 2 * 40_000 / 17
    )
    assert (
        sum(a != b for a, b in zip(baseline, get_assignments(44_000, 16)))
        < 0.04 * 40_000
    )


def test_writes_edge_case_rows_and_overflowing_duplicates_in_slot_order(
    spark, tmp_path
):
    rows = make_edge_case_rows() + [(n, f"text {n % 3 and n}") for n in range(3_000)]
    docs_df = make_corpus(spark, rows)
    assignment_df = assign_shards(docs_df, 7)
    assert_balanced_and_contiguous(assignment_df, len(rows), 7)

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards").to_pydict()
    assert_same_rows(list(zip(written["doc_id"], written["text"])), rows)
    assert list(zip(written["shard"], written["slot"])) == rows_of(
        assignment_df, "shard", "slot"
    )
