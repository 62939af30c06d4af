"""Document log-likelihood under a unigram subword model and a word-level baseline.

Pieces never cross word boundaries, so a document's likelihood over all segmentations is the product
of its word likelihoods. Lattices are therefore built per distinct word rather than per occurrence.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm import documents
from orderhouse.llm.batches import lengths_to_offsets, iter_chunks, map_texts
from orderhouse.llm.lattice import Lattices, PieceTrie
from orderhouse.llm.words import Words
from orderhouse.llm.workspace import workspace
from orderhouse.operators.joins import lookup_join
from orderhouse.scratch import Materializer, materialize

# Per-word terms summed for each document: 1 if seen in training, log10(training count + 1), and the
# log10 probability under the subword model.
_TERMS = ("known", "log_count", "score")
_BROADCAST_WORD_BYTES = 32
_LATTICE_BYTES = 2**17


def score_documents(
    docs_df: DataFrame,
    piece_scores: Mapping[str, float],
    training: Column,
    *,
    iterations: int = 2,
    broadcast_words: int = 300_000,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    Tokens are the ASCII-lowercased words plus an end-of-document token. ``score`` is their log10
    probability, marginalized over all subword segmentations. Piece weights are initialized from
    ``piece_scores`` and refined by ``iterations`` expectation-maximization (EM) steps on the rows
    where ``training`` is true. ``base_score`` is the log10 probability under a word model fitted on
    the same rows with add-one smoothing. ``train_tokens`` is the total number of training tokens,
    and ``n_known`` is the number of the document's tokens seen in training.

    A null or blank text has only the end token. With no training rows, the initial scores are used.
    Rows with a null or duplicate id are scored and used for training normally. Up to
    ``broadcast_words`` short, frequent words use a broadcast lookup, and the rest use a join.
    """
    is_training = F.coalesce(training, F.lit(False)).alias("training")
    texts_df = docs_df.select(documents.doc_id(), documents.text(), is_training)
    trie = PieceTrie(piece_scores)
    with workspace(docs_df.sparkSession) as store:
        counts_df = store(_count_words(texts_df))
        vocab_df = counts_df.filter(F.col("trained") > 0).select("word", "trained")
        vocab_size, n_train_words = vocab_df.agg(
            F.count("*"), F.coalesce(F.sum("trained"), F.lit(0))
        ).first()
        n_train_docs = texts_df.filter("training").count()

        probabilities = trie.probabilities
        for _ in range(iterations):
            probabilities = _run_em_step(vocab_df, n_train_docs, trie, probabilities)
        terms_df = store(_compute_word_terms(counts_df, trie, probabilities))
        sums_df = _sum_terms_by_document(texts_df, terms_df, broadcast_words, store)

        n_tokens = F.col("n_words") + 1
        log_total = math.log10(
            n_train_words + n_train_docs + vocab_size + (n_train_docs > 0) + 1
        )
        base_score = (
            F.col("log_count") + math.log10(n_train_docs + 1) - n_tokens * log_total
        )
        return materialize(
            sums_df.select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
                F.lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                (F.col("score") + math.log10(probabilities[-1])).alias("score"),
            )
        )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Count each word's occurrences in all rows (``total``) and in training rows (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(pc.ascii_lower(chunk["text"]))
            is_training = np.asarray(chunk["training"])[words.owners()]
            total_counts = np.bincount(words.codes, minlength=len(words.distinct))
            train_counts = np.bincount(
                words.codes[is_training], minlength=len(words.distinct)
            )
            counts = pa.record_batch(
                {"word": words.distinct, "total": total_counts, "trained": train_counts}
            )
            yield counts.filter(total_counts > 0)

    partial_df = map_texts(
        texts_df.drop("doc_id"),
        count_partition,
        "word string, total long, trained long",
    )
    return partial_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("total", "trained"))
    )


def _run_em_step(
    vocab_df: DataFrame, n_train_docs: int, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Update the piece probabilities with one EM step, using the initial scores as the prior."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(probabilities))
        for chunk in iter_chunks(batches, "word", _LATTICE_BYTES):
            lattices = Lattices(trie, chunk["word"], probabilities)
            piece_counts += lattices.expected_uses(chunk["trained"].to_numpy())
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    partial_df = vocab_df.mapInArrow(compute_expected_counts, "piece long, uses double")
    expected_counts = (
        partial_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_counts = trie.probabilities * len(probabilities)
    piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
        "uses"
    ].to_numpy()
    piece_counts[-1] += n_train_docs
    return piece_counts / piece_counts.sum()


def _compute_word_terms(
    counts_df: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> DataFrame:
    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "word", _LATTICE_BYTES):
            log_likelihoods = Lattices(
                trie, chunk["word"], probabilities
            ).log_likelihoods()
            yield chunk.append_column("score", pa.array(log_likelihoods / math.log(10)))

    scored_df = counts_df.mapInArrow(
        score_words, "word string, total long, trained long, score double"
    )
    train_count = F.col("trained")
    terms = {
        "known": (train_count > 0).cast("double"),
        "log_count": F.log10(train_count + 1),
    }
    return scored_df.withColumns(terms).drop("trained")


def _collect_frequent_words(terms_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, in whole log2 frequency buckets."""
    short_words_df = terms_df.filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
    freq_bucket = F.floor(F.log2("total"))
    running_total, min_bucket = 0, math.inf
    for bucket, n_words in sorted(
        short_words_df.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_words) <= limit:
            min_bucket = bucket
    return (
        short_words_df.filter(freq_bucket >= min_bucket)
        .select("word", *_TERMS)
        .toArrow()
        .combine_chunks()
    )


def _sum_terms_by_document(
    texts_df: DataFrame, terms_df: DataFrame, broadcast_words: int, store: Materializer
) -> DataFrame:
    """Return ``doc_id, n_words`` and the sum of each term over the words in each row."""
    frequent_bc = texts_df.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(terms_df, broadcast_words)
    )

    def sum_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(pc.ascii_lower(chunk["text"]))
            indices = pc.index_in(words.distinct, frequent_bc.value["word"])
            matched_terms = frequent_bc.value.select(_TERMS).take(indices)
            sums = {
                name: words.totals(matched_terms[name].fill_null(0).to_numpy())
                for name in _TERMS
            }
            is_unmatched = np.asarray(indices.is_null())[words.codes]
            unmatched_words = pa.ListArray.from_arrays(
                lengths_to_offsets(is_unmatched)[words.bounds],
                words.distinct.take(words.codes[is_unmatched]),
            )
            doc_cols = {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "rest": unmatched_words,
            }
            yield pa.record_batch(doc_cols | sums)

    schema = "doc_id long, n_words long, rest array<string>, "
    schema += ", ".join(f"{name} double" for name in _TERMS)
    partial_df = map_texts(texts_df.drop("training"), sum_frequent_terms, schema)
    partial_df = store(partial_df.withColumn("row", F.monotonically_increasing_id()))
    rare_df = lookup_join(
        partial_df.select("row", F.explode("rest").alias("word")),
        terms_df,
        ["word"],
        "inner",
    )
    rare_sums_df = rare_df.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in _TERMS)).alias("more")
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more.{name}", F.lit(0.0)) for name in _TERMS
    }
    return partial_df.drop("rest").join(rare_sums_df, "row", "left").withColumns(totals)
