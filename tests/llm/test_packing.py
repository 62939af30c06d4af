"""Test bin packing against a list-based reference, and packed sequences against the tokenizer."""

import random
import zlib
from itertools import batched, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderhouse.llm import queries
from orderhouse.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from orderhouse.llm.vocabularies import get_tokenizer_path
from tests.llm.corpora import make_corpus, make_edge_case_rows
from tests.support import assert_same_rows, rows_of


def reference_chunks(
    rows: list[tuple], tokenizer_path: str, max_length: int
) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, n, n * max_length, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), encoding in zip(rows, encodings)
        for n, ids in enumerate(batched([*encoding.ids, 0], max_length))
    ]


def sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = []
    for _, chunks in groupby(
        rows_of(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        lengths.append(0)
        for _, offset, length in chunks:
            assert offset == lengths[-1]
            lengths[-1] += length
    return lengths


@pytest.mark.parametrize("limit", [1, 2, 7])
def test_bitset_best_fit_matches_linear_search(limit):
    rng, bins, loads = random.Random(limit), OpenBins(50, limit), []
    for size in (rng.randint(1, 50) for _ in range(2_000)):
        load = max((load for load in loads if load + size <= 50), default=0)
        assert bins.place(size)[1] == load
        if load:
            loads.remove(load)
        if load + size < 50:
            loads = [*sorted(loads)[: limit - 1], load + size]


def test_packs_sample_documents_with_high_utilization(spark, folder, supplied):
    packed_df = queries.packed_pieces(spark, folder)
    chunks = reference_chunks(
        supplied, get_tokenizer_path(queries.PACKING_TOKENIZER), 2048
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_same_rows(rows_of(packed_df.drop("sequence_id", "offset")), expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_rows_round_trip_through_packing(spark, supplied, name, word_by_word):
    rows = make_edge_case_rows() + supplied[:100]
    tokenizer_path = get_tokenizer_path(name)

    def pack_corpus(num_partitions: int):
        docs_df = make_corpus(spark, rows, num_partitions)
        chunks_df = tokenize_and_split(
            docs_df, tokenizer_path, length=300, word_by_word=word_by_word
        )
        return pack_pieces(chunks_df, len(rows), length=300, open_bins=2)

    packed_df = pack_corpus(3)
    expected = reference_chunks(rows, tokenizer_path, 300)
    assert_same_rows(rows_of(packed_df.drop("sequence_id", "offset")), expected)
    assert max(sequence_lengths(packed_df)) == 300 and rows_of(
        pack_corpus(1)
    ) == rows_of(packed_df)

    unpacked = []
    for sequence in assemble_sequences(packed_df).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        unpacked += [
            (doc_id, ids.tobytes()) for doc_id, ids in zip(sequence.doc_ids, chunks)
        ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])
