"""Test language identification: the n-gram kernel, held-out accuracy and edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from orderhouse.llm import queries
from orderhouse.llm.language import (
    Landmarks,
    CharNgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import TextGenerator, make_corpus, make_edge_case_rows
from tests.support import rows_of

ALPHABETS = {"el": "αβγδεζηθικλμ", "la": "abcdefghijkl", "ru": "абвгдежзиклм"}


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        padded = f" {text} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    texts = [TextGenerator(n).text(n + 1, letters="abcé") for n in range(11)]
    hasher = CharNgramHasher(3)
    landmarks = Landmarks.of(list(map(hasher, texts)))
    query_ngrams = extract_ngrams("aébba cab")
    expected = [
        len(query_ngrams & extract_ngrams(t))
        / math.sqrt(len(query_ngrams) * len(extract_ngrams(t)))
        for t in texts
    ]
    assert landmarks.kernel(hasher("AÉbba,cab")) == pytest.approx(expected)


def test_classifies_held_out_documents_without_label_leakage(spark, folder, tmp_path):
    docs_df = queries.read_table(spark, folder)
    result_df = queries.document_languages(spark, folder)
    held_out_pdf = result_df.where("held_out").join(docs_df, "doc_id").toPandas()
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() >= 0.98
    )
    assert held_out_pdf.score.between(0, 1).all()

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_df = queries.document_languages(spark, str(tmp_path))
    assert rows_of(rerun_df, "doc_id", "lang_pred") == rows_of(
        result_df, "doc_id", "lang_pred"
    )


def test_sampling_retains_rare_language_and_model_handles_edge_cases(spark):
    generator = TextGenerator(1)
    langs = ["la"] * 600 + ["ru"] * 100 + ["el"] * 3
    labelled_rows = [
        (n, generator.text(30, letters=ALPHABETS[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    model = fit_language_model(
        make_corpus(spark, labelled_rows + make_edge_case_rows()),
        max_rows=60,
        landmarks=20,
    )
    assert model.languages == tuple(ALPHABETS)

    mixed_text = generator.text(50, letters=ALPHABETS["la"]) + generator.text(
        50_000, letters=ALPHABETS["ru"]
    )
    rows = [
        (n, generator.text(3, letters=letters))
        for n, letters in enumerate(ALPHABETS.values())
    ]
    docs_df = make_corpus(spark, [*rows, (3, mixed_text), *make_edge_case_rows()])
    predictions = rows_of(identify_languages(docs_df, model))
    predictions_by_id = {doc_id: prediction for doc_id, *prediction in predictions}
    assert len(predictions) == docs_df.count()
    assert [predictions_by_id[n][0] for n in range(4)] == [*ALPHABETS, "ru"]
    assert [predictions_by_id[n] for n in (-(2**63), -5, -4, -2)] == [["und", 0.0]] * 4

    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        {0, 1, 2, 3}
        <= {row.doc_id for row in filtered_df.collect()}
        <= predictions_by_id.keys() - {-5, -4, -2}
    )


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    docs_df = make_corpus(spark, [(1, "some words"), (2, "123"), (3, None, "en")])
    model = fit_language_model(docs_df)
    assert set(rows_of(identify_languages(docs_df, model), "lang_pred", "score")) == {
        ("und", 0.0)
    }
    assert rows_of(filter_by_language_score(docs_df, model), "doc_id") == [(1,)]
