"""Test duplicate passage removal against a reference that indexes every sliding window."""

from hashlib import sha256

import pytest

from orderhouse.llm import queries, substrings
from orderhouse.llm.de_bruijn import repeated_paths
from orderhouse.llm.substrings import remove_duplicate_passages
from orderhouse.scratch import materialize
from tests.llm.corpora import (
    TextGenerator,
    make_corpus,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def reference_substring_removal(rows: list[tuple], k: int) -> list[tuple]:
    """Return each row's document ID, word count, removed word count and remaining text."""

    def iter_windows(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return (
            (" ".join(words[i : i + k]), (doc_id, i)) for i in range(len(words) - k + 1)
        )

    first_seen = {}
    for window, pos in (
        occurrence for row in rows for occurrence in iter_windows(*row)
    ):
        first_seen[window] = min(first_seen.get(window, pos), pos)
    results = []
    for doc_id, text in rows:
        starts = [
            pos[1]
            for window, pos in iter_windows(doc_id, text)
            if first_seen[window] < pos
        ]
        removed = {start + n for start in starts for n in range(k)}
        remaining = [
            word for n, word in enumerate(split_words(text)) if n not in removed
        ]
        results.append(
            (doc_id, len(remaining) + len(removed), len(removed), " ".join(remaining))
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], k: int, **partitioning: int
) -> None:
    result = remove_duplicate_passages(
        make_corpus(spark, rows), window_words=k, **partitioning
    )
    actual = rows_of(
        result,
        "doc_id",
        "n_words",
        "n_removed",
        substrings.normalize_whitespace("text"),
    )
    assert_same_rows(actual, reference_substring_removal(rows, k))


def test_matches_reference_on_sample_documents(spark, folder, supplied):
    reference = reference_substring_removal(supplied, 20)
    expected = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in reference
    ]
    assert_same_rows(rows_of(queries.deduplicated_passages(spark, folder)), expected)


@pytest.mark.parametrize("k", [2, 9])
def test_handles_highly_branched_graph_across_multiple_shuffles(spark, k):
    generator = TextGenerator(k)
    ids = generator.sample(range(-50, 50), 60)
    rows = [
        (doc_id, " ".join(generator.choices("aaabbc", k=generator.randint(0, 60))))
        for doc_id in ids
    ]
    assert_matches_reference(
        spark, rows + rows[:5], k, part_bytes=300, bits_per_shuffle=2
    )


def test_handles_edge_cases_cycles_and_frequent_passage(spark):
    generator = TextGenerator(1)
    passage = generator.text(60)
    rows = [
        (n, f"{generator.text(n % 7)}\n{generator.edited(passage, n % 3)}")
        for n in range(10, 300)
    ]
    rows += [
        (1, "la " * 100),
        (2, "a b c " * 30),
        (3, "la " * 19),
        (4, "la " * 20),
        (None, passage),
    ]
    assert_matches_reference(spark, rows + make_edge_case_rows(), 20, part_bytes=30_000)


def test_long_duplicate_yields_single_path(spark):
    text = TextGenerator(2).text(5_000)
    docs = make_corpus(spark, [(1, f"intro {text} one"), (2, f"{text} two")]).select(
        "doc_id", "text"
    )
    paths = repeated_paths(docs, 20, materialize, part_bytes=5_000)
    assert rows_of(paths) == [(2, 0, 5_000, 1, 1)]


def test_fully_removes_long_duplicates_with_small_vocabulary(spark):
    # With this many synthetic words, unrelated nodes collide on short hash and adjacent word.
    generator = TextGenerator(3)
    text = " ".join(generator.choices("abcd", k=200_000))
    assert_matches_reference(
        spark, [(1, text), (2, text), (3, generator.edited(text, 50))], 20
    )


def test_fully_removes_duplicates_colocated_between_shuffles(spark):
    generator = TextGenerator(4)
    passages = [generator.text(30) for _ in range(10)]
    rows = list(enumerate(passages * 6))
    assert_matches_reference(spark, rows, 20, part_bytes=300, bits_per_shuffle=2)


def test_preserves_whitespace_and_ignores_false_positive_path(spark, monkeypatch):
    # The second path simulates a false positive caused by a hash collision.
    schema = "doc_id long, start int, end int, source_id long, source_start int"
    paths = spark.createDataFrame([(2, 1, 3, 1, 0), (2, 3, 5, 1, 1)], schema)
    monkeypatch.setattr(substrings, "repeated_paths", lambda *_: paths)
    docs = make_corpus(spark, [(1, "a b c"), (2, " x\n\na  b\ty\nz ")])
    (result,) = (
        remove_duplicate_passages(docs, window_words=2).filter("doc_id = 2").collect()
    )
    assert (result.text, result.removed) == (" x\n\ny\nz ", [(1, 3)])
