"""Helpers for reading document columns and applying updates to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.joins import split_by_bloom_filter


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def version() -> Column:
    """Return a text hash that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("version")


def apply_document_updates(
    docs: DataFrame, updates: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update or drop selected documents without shuffling the rest.

    ``updates`` is a materialized table with at most one row per ``doc_id`` and ``version``.
    ``transform`` receives those keys, the full document as ``row`` and its update as ``note``, which
    is null for the few unmatched rows that pass the Bloom filter. It returns the ``row`` values to keep.
    """
    split = split_by_bloom_filter(
        docs.select(doc_id(), version(), F.struct("*").alias("row")), updates, "doc_id"
    )
    update_structs = updates.select(F.struct("*").alias("note"))
    join_condition = F.expr("doc_id <=> note.doc_id AND version = note.version")
    updated = transform(split.hits.join(update_structs, join_condition, "left"))
    return split.misses.select("row.*").union(updated.select("row.*"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` and ``version`` are in the materialized ``exclusions``."""
    return apply_document_updates(
        docs, exclusions, lambda df: df.filter(F.col("note").isNull())
    )
