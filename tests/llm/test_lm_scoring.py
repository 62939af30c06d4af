"""Test document scores against brute-force segmentation and reference word counts."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderhouse.llm import queries
from orderhouse.llm.lattice import Lattices, PieceTrie
from orderhouse.llm.lm_scoring import score_documents
from orderhouse.llm.vocabularies import read_piece_scores, get_tokenizer_path
from tests.llm.corpora import make_corpus, make_edge_case_rows, split_words
from tests.support import rows_of

PIECE_SCORES = {
    " ": -2,
    " a": -1.5,
    " ab": -3,
    "a": -1,
    "b": -1.2,
    "ab": -2,
    "bab": -4,
    "é": -5,
}
VOCAB_BYTES = [bytes([byte]) for byte in range(255)]
VOCAB_BYTES += [piece.encode() for piece in PIECE_SCORES if len(piece.encode()) > 1]


def iter_segmentations(data: bytes) -> Iterator[list[int]]:
    if not data:
        yield []
    for piece_id, piece in enumerate(VOCAB_BYTES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(data[len(piece) :])
            )


def plain_log_likelihood(word: str) -> float:
    probabilities = PieceTrie(PIECE_SCORES).probabilities
    return math.log(
        sum(
            probabilities[path].prod()
            for path in iter_segmentations(f" {word}".encode())
        )
    )


def assert_base_scores(result_df, rows: list[tuple], is_training) -> None:
    tokenized_docs = [
        (doc_id, [*split_words(text, lowercase=True), " end"]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                str(doc_id),
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                base_score,
            )
        )
    id_col = F.coalesce(F.col("doc_id").cast("string"), F.lit("None"))
    actual = rows_of(
        result_df, id_col, "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual == [
        (*row[:4], pytest.approx(row[4], rel=1e-9)) for row in sorted(expected)
    ]


def test_forward_backward_matches_brute_force():
    words = ["ababab", "b", "éa🛒", "babé"]
    counts = np.array([3, 1, 2, 5])
    trie = PieceTrie(PIECE_SCORES)
    lattices = Lattices(trie, pa.array(words), trie.probabilities)
    assert lattices.log_likelihoods() == pytest.approx(
        list(map(plain_log_likelihood, words))
    )

    expected_counts = np.zeros(len(trie.probabilities))
    for word, count in zip(words, counts):
        for path in iter_segmentations(f" {word}".encode()):
            posterior = trie.probabilities[path].prod() / math.exp(
                plain_log_likelihood(word)
            )
            np.add.at(expected_counts, path, count * posterior)
    assert lattices.expected_uses(counts) == pytest.approx(expected_counts)


def test_long_word_likelihood_is_product_of_segment_likelihoods():
    # No piece spans "é", so each repetition multiplies the likelihood by the same factor.
    num_repeats = 200_000
    trie = PieceTrie(PIECE_SCORES)
    single_score = plain_log_likelihood("ababé")
    double_score = plain_log_likelihood("ababé" * 2)
    lattices = Lattices(
        trie, pa.array(["ababé" * num_repeats, "b"]), trie.probabilities
    )
    expected = [
        single_score + (num_repeats - 1) * (double_score - single_score),
        plain_log_likelihood("b"),
    ]
    assert lattices.log_likelihoods() == pytest.approx(expected, rel=1e-9)
    counts = lattices.expected_uses(np.array([2, 1]))
    piece_count = counts[VOCAB_BYTES.index("é".encode())]
    byte_fallback_count = counts["é".encode()[0]]
    assert piece_count + byte_fallback_count == pytest.approx(2 * num_repeats)


def test_uses_initial_piece_scores_without_training_rows(spark):
    rows = [(1, "Abab\n b b é"), (2, None)]
    result_df = score_documents(
        make_corpus(spark, rows), PIECE_SCORES, F.lit(None), broadcast_words=0
    )
    eos_score = math.log10(PieceTrie(PIECE_SCORES).probabilities[-1])
    words_score = sum(map(plain_log_likelihood, ["abab", "b", "b", "é"])) / math.log(10)
    assert [s for _, s in rows_of(result_df, "doc_id", "score")] == pytest.approx(
        [words_score + eos_score, eos_score]
    )
    assert_base_scores(result_df, rows, lambda _: False)


def test_scores_edge_case_rows_when_vocabulary_exceeds_broadcast_limit(spark):
    docs_df = make_corpus(spark, make_edge_case_rows())
    is_training = F.col("doc_id") != 9002
    result_df = score_documents(
        docs_df, PIECE_SCORES, is_training, iterations=1, broadcast_words=500
    )
    assert_base_scores(
        result_df, make_edge_case_rows(), lambda doc_id: doc_id not in (None, 9002)
    )
    assert all(-math.inf < score < 0 for (score,) in rows_of(result_df, "score"))


def test_training_improves_held_out_likelihood_on_sample_documents(
    spark, folder, supplied
):
    result_df = queries.document_likelihoods(spark, folder)
    assert_base_scores(
        result_df, supplied, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )

    piece_scores = read_piece_scores(get_tokenizer_path(queries.SUBWORD_VOCABULARY))
    docs_df = queries.read_table(spark, folder)
    baseline_df = score_documents(docs_df, piece_scores, F.lit(True), iterations=0)
    joined_df = result_df.filter("held_out").join(baseline_df, "doc_id")
    gains = rows_of(joined_df, result_df["score"] - baseline_df["score"])
    assert sum(gain > 0 for (gain,) in gains) > 0.95 * len(gains) > 100
