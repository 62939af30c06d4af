"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes its entire table.

``data_dir`` contains the ``documents``, ``benchmark`` and ``embeddings`` Parquet tables.
Vocabularies are read from the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.decontamination import flag_contaminated
from orderhouse.llm.embeddings import cluster_embeddings
from orderhouse.llm.language import fit_language_model, identify_languages
from orderhouse.llm.lines import remove_duplicate_lines
from orderhouse.llm.lm_scoring import score_documents
from orderhouse.llm.packing import tokenize_and_split, pack_pieces
from orderhouse.llm.sharding import assign_shards
from orderhouse.llm.simhash import cluster_by_simhash
from orderhouse.llm.substrings import remove_duplicate_passages, normalize_whitespace
from orderhouse.llm.token_counts import count_tokens
from orderhouse.llm.vocabularies import (
    read_piece_scores,
    read_word_pieces,
    get_tokenizer_path,
)

PACKING_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
SHARDS = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return remove_duplicate_lines(docs, count_as="n_removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return cluster_by_simhash(read_table(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    docs = read_table(spark, data_dir)
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), word_by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages and hash the remaining text."""
    deduplicated = remove_duplicate_passages(read_table(spark, data_dir))
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    return assign_shards(read_table(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.col("text_bytes") + 1).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and identify the item."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them from training."""
    piece_scores = read_piece_scores(get_tokenizer_path(SUBWORD_VOCABULARY))
    held_out = _is_held_out(folds=7)
    scores = score_documents(
        read_table(spark, data_dir), piece_scores, training=~held_out
    )
    return scores.select("doc_id", held_out, *scores.columns[1:])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy WordPiece tokenization."""
    vocabulary = read_word_pieces(get_tokenizer_path(SUBWORD_VOCABULARY))
    return count_tokens(read_table(spark, data_dir), vocabulary)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def _is_held_out(folds: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return fold.eqNullSafe(2).alias("held_out")


QUERIES = {
    query.__name__: query
    for query in (
        deduplicated_lines,
        document_languages,
        near_duplicate_documents,
        packed_pieces,
        deduplicated_passages,
        shard_manifest,
        benchmark_contamination,
        document_likelihoods,
        document_token_counts,
        near_duplicate_embeddings,
    )
}
