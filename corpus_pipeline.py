"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last preserves the input schema, including extra columns. Nulls in columns
other than ``text`` never cause a row to be dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.decontamination import drop_contaminated
from orderhouse.llm.language import fit_language_model, filter_by_language_score
from orderhouse.llm.lines import remove_duplicate_lines
from orderhouse.llm.packing import tokenize_and_split, pack_pieces
from orderhouse.llm.queries import PACKING_TOKENIZER, read_table
from orderhouse.llm.simhash import drop_near_duplicates
from orderhouse.llm.vocabularies import get_tokenizer_path
from orderhouse.scratch import materialize


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language well."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left empty, and update ``n_chars``."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return remove_duplicate_lines(docs, drop_emptied=True, length_in=length_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ids and its position in a packed training sequence."""
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), word_by_word=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), docs.count())


STAGES = [
    ("language_id", filter_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
