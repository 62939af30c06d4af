"""Test each pipeline stage, and run every query on empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderhouse.llm.__main__ import main
from orderhouse.llm.queries import QUERIES
from orderhouse.scratch import materialize
from tests.llm.corpora import TextGenerator, make_corpus, make_edge_case_rows
from tests.support import rows_of


def test_each_stage_drops_only_expected_documents(spark, folder):
    generator = TextGenerator(1)
    story = generator.text(300)
    benchmark_text = pq.read_table(f"{folder}/benchmark.parquet")["text"][0].as_py()
    rows = [
        (n, f"{generator.text(50)}\nAll rights reserved.", "xx") for n in range(10, 30)
    ]
    rows += [
        (1, story, "xx"),
        (2, generator.edited(story, 3)),
        (3, story.encode().upper().decode()),
    ]
    rows += [(4, f"{generator.text(20)} {benchmark_text}"), *make_edge_case_rows()]
    docs_df = make_corpus(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    dropped_ids, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )
        input_ids_df, docs_df = docs_df.select("doc_id"), materialize(
            stage(spark, docs_df, folder)
        )
        dropped_ids[name] = [
            n for (n,) in rows_of(input_ids_df.exceptAll(docs_df.select("doc_id")))
        ]
        if name == "line_dedup":
            assert rows_of(
                docs_df.filter(F.col("text").contains("rights")), "doc_id"
            ) == [(10,)]
    assert dropped_ids == {
        "language_id": [None, -(2**63), -5, -4, -2],
        "line_dedup": [2],
        "simhash_near_dedup": [3, 9001],
        "benchmark_decontamination": [4],
        "best_fit_packing": [],
    }
    assert docs_df.filter(F.length("ids") != 4 * F.col("length")).isEmpty()


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_queries_return_no_rows_for_empty_tables(spark, folder, tmp_path, query):
    for name in ("documents.parquet", "benchmark.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{folder}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, folder, supplied, tmp_path):
    main(
        [
            "document_token_counts",
            "--data",
            folder,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert pq.read_table(tmp_path / "counts").num_rows == len(supplied)
