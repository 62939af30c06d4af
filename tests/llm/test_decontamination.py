"""Test benchmark decontamination with a reference Smith-Waterman scorer and injected leaks."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from orderhouse.llm import queries
from orderhouse.llm.alignment import align
from orderhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.corpora import TextGenerator, make_corpus, make_edge_case_rows
from tests.support import assert_same_rows, rows_of


def reference_score(passage: list[int], item: list[int]) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_token in item:
        row = [0]
        for n, passage_token in enumerate(passage):
            diagonal_score = prev_row[n] + (2 if item_token == passage_token else -1)
            row.append(max(0, diagonal_score, prev_row[n + 1] - 1, row[n] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def items(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_alignments_match_reference_smith_waterman():
    rng = random.Random(0)
    passages, patterns = (
        [rng.choices(range(4), k=rng.randint(0, max_length)) for _ in range(300)]
        for max_length in (40, 15)
    )
    alignments = align(pa.array(passages), pa.array(patterns))
    for passage, pattern, score, start, end in zip(passages, patterns, *alignments):
        assert (
            score
            == reference_score(passage, pattern)
            == reference_score(passage[start:end], pattern)
        )


def test_flags_sample_documents_containing_benchmark_items(spark, folder, supplied):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    item_texts = list(
        map(normalize, pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist())
    )
    expected = [
        (n, any(map(normalize(text).__contains__, item_texts))) for n, text in supplied
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flags_df = queries.benchmark_contamination(spark, folder)
    assert_same_rows(rows_of(flags_df, "doc_id", "contaminated"), expected)


def test_detects_edited_copies_without_false_positives(spark):
    generator = TextGenerator(1)
    question = generator.words(30)
    essay = generator.words(1_000)
    common_phrase = "to be or not to be or not to"
    cjk_text = "東京都の人口は何人ですか"
    benchmark = [
        (1, " ".join(question)),
        (2, " ".join(essay)),
        (3, common_phrase),
        (4, cjk_text),
    ]
    benchmark += [
        (None, generator.text(9)),
        (5, "yes"),
        (6, None),
        (6, None),
        benchmark[0],
    ]
    leaks = {
        1: (1, f"{generator.text(500)} {' '.join(question)} {generator.text(5)}"),
        2: (1, ",\n".join(question).upper()),
        3: (1, generator.edited(" ".join(question), 6)),
        4: (1, " ".join(question[:10] + generator.words(5) + question[12:])),
        5: (2, " ".join(generator.words(70) + essay[505:520])),
        6: (4, f"問題:{cjk_text}?"),
        7: benchmark[4],
        None: benchmark[0],
    } | dict.fromkeys(range(100, 400), (3, common_phrase))
    clean_rows = [
        (10, " ".join(sorted(question))),
        (11, " ".join(question[:7])),
        (12, "yes, to be or"),
    ]
    docs_df = make_corpus(
        spark,
        [(n, text) for n, (_, text) in leaks.items()]
        + clean_rows
        + make_edge_case_rows(),
    )

    matches_df = find_contamination(docs_df, items(spark, benchmark))
    assert_same_rows(
        rows_of(matches_df, "doc_id", "item_id"),
        [(n, i) for n, (i, _) in leaks.items()],
    )
    details = rows_of(
        matches_df.filter("doc_id = 1"), "score", "similarity", "start", "end"
    )
    assert details == [(60, 1.0, 500, 530)]

    clean_df = drop_contaminated(docs_df, items(spark, benchmark))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        rows_of(clean_df, "doc_id", "text"), clean_rows + make_edge_case_rows()
    )


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated(
        make_corpus(spark, make_edge_case_rows()), items(spark, [])
    )
    assert_same_rows(
        rows_of(flags_df), [(n, False, 0, None, 0.0) for n, _ in make_edge_case_rows()]
    )
