"""Test line deduplication against a brute-force pairwise comparison."""

import re
from itertools import combinations

from pyspark.sql import functions as F

from orderhouse.llm.lines import find_duplicate_lines, remove_duplicate_lines
from orderhouse.llm.minhash import MinHashConfig, compute_lsh_buckets
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_corpus,
    make_edge_case_rows,
    reference_connected_components,
)
from tests.support import assert_same_rows, rows_of


def shingles(line: str) -> frozenset[str]:
    return frozenset(line[start : start + 8] for start in range(max(len(line) - 7, 1)))


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)


def test_duplicate_clusters_match_brute_force(spark):
    generator = TextGenerator(1)
    common_line = generator.text(45)
    chain = [generator.text(60)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    lines = [generator.edited(common_line, generator.randint(0, 4)) for _ in range(200)]
    lines += [
        *chain,
        *(generator.text(20) for _ in range(100)),
        "ok",
        "ok",
        "-" * 12,
        "-" * 900,
    ]
    generator.shuffle(lines)
    shingles_by_pos = {divmod(n, 5): shingles(line) for n, line in enumerate(lines)}
    edges = [
        (a, b)
        for a, b in combinations(shingles_by_pos, 2)
        if jaccard(shingles_by_pos[a], shingles_by_pos[b]) >= 0.8
    ]
    components = reference_connected_components(shingles_by_pos, edges)

    docs_df = make_corpus(
        spark, [(n // 5, "\n".join(lines[n : n + 5])) for n in range(0, len(lines), 5)]
    )
    duplicates_df = find_duplicate_lines(
        docs_df, MinHashConfig(recall=0.9999, tile_lines=16)
    ).drop("version")
    assert rows_of(duplicates_df) == [
        (*pos, *root) for pos, root in components.items() if pos != root
    ]


def test_lsh_meets_target_recall_at_similarity_threshold(spark):
    generator, lines = TextGenerator(2), []
    while len(lines) < 2_000:
        line = generator.text(num_words := generator.randint(15, 120))
        edited_line = generator.edited(line, num_words // 20 + 1)
        if 0.8 <= jaccard(shingles(line), shingles(edited_line)) < 0.82:
            lines += [line, edited_line]
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line string"
    )
    buckets_df = (
        compute_lsh_buckets(lines_df, MinHashConfig())
        .groupBy("line_id")
        .agg(F.collect_list("bucket"))
    )
    buckets = [set(line_buckets) for _, line_buckets in rows_of(buckets_df)]
    assert sum(bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])) >= 980
    assert not any(a & b for a, b in zip(buckets[1::2], buckets[2::2]))


def test_removes_duplicate_lines_and_preserves_other_data(spark, capsys):
    menu = "Home | About | Contact"
    story = TextGenerator(3).text(40)
    rows = [
        (1, f"{menu}\n\n{story}\n"),
        (2, f" \n{story}!\nnew\n\n{menu}"),
        (3, f"{menu}\n{menu}"),
    ]
    rows += [(None, f"{menu}\nunnamed")]
    deduped_df = remove_duplicate_lines(
        make_corpus(spark, rows + make_edge_case_rows()), count_as="n_removed"
    )
    expected = [(*rows[0], 0), (2, " \nnew\n", 2), (3, "", 2), (None, "unnamed", 1)]
    expected += [(*row, 0) for row in make_edge_case_rows()]
    assert_same_rows(rows_of(deduped_df, "doc_id", "text", "n_removed"), expected)
    assert set(
        rows_of(deduped_df, *(F.col(f"`{name}`") for name in CONFLICTING_COLUMNS))
    ) == {CONFLICTING_COLUMNS}

    deduped_df.explain()
    assert not re.search("Python|InArrow|Pandas", capsys.readouterr().out)
