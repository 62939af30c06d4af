"""Exact substring deduplication (Lee et al., "Deduplicating training data", 2022)."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderhouse.llm import documents
from orderhouse.llm.batches import iter_chunks, map_texts
from orderhouse.llm.de_bruijn import repeated_paths
from orderhouse.llm.workspace import workspace
from orderhouse.operators.joins import lookup_join, split_by_bloom_filter
from orderhouse.scratch import Materializer, materialize

WINDOW_WORDS = 20
_SPANS_PER_ROW = 2**16
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start int, end int>>"
)


def remove_duplicate_passages(
    docs: DataFrame, *, window_words: int = WINDOW_WORDS, **partitioning: int
) -> DataFrame:
    """Return ``doc_id, text, n_words, n_removed, removed`` for each row.

    A word and its trailing whitespace are removed if the word is in a window of ``window_words``
    words that also starts earlier, either in the same document or in one with a smaller ID.
    ``removed`` lists the removed ranges as word offsets. Hash matches are only candidates; each is
    verified against the words at its source before removal.

    Null text is treated as empty. Rows with a null ID cannot be ordered, so they are left intact
    and never used as a source. Rows that share an ID count as one document and are not deduplicated
    against each other. ``partitioning`` is passed to ``repeated_paths``.
    """
    if window_words < 2:
        raise ValueError("A window has at least two words")
    texts = docs.select(documents.doc_id(), documents.text())
    with workspace(docs.sparkSession) as store:
        texts_with_id = texts.filter(F.col("doc_id").isNotNull())
        paths = store(
            repeated_paths(texts_with_id, window_words, store, **partitioning)
        )
        candidate = F.struct("start", "end", "digest")
        candidates = _with_source_digests(paths, texts_with_id, store).groupBy("doc_id")
        candidates = materialize(
            candidates.agg(F.collect_list(candidate).alias("claims"))
        )

    hits, misses = split_by_bloom_filter(texts, candidates, "doc_id")
    with_candidates = hits.join(candidates, "doc_id", "left").unionByName(
        misses, allowMissingColumns=True
    )
    return map_texts(with_candidates, _remove_verified_passages, _RESULT_SCHEMA)


def normalize_whitespace(text: str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def _with_source_digests(
    paths: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Add the ``digest`` of the words in each path's source span."""
    paths = paths.withColumn("words", F.col("end") - F.col("start"))
    span_keys = ["source_id", "source_start", "words"]
    row_number = F.row_number().over(
        Window.partitionBy("source_id").orderBy(*span_keys[1:])
    )
    source_spans = (
        paths.select(span_keys)
        .distinct()
        .withColumn("page", F.floor(row_number / _SPANS_PER_ROW))
    )
    pages = source_spans.groupBy(F.col("source_id").alias("doc_id"), "page")
    paged_spans = store(pages.agg(F.collect_list(F.struct(*span_keys)).alias("spans")))

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for text, spans in zip(
                batch["text"].cast(pa.large_binary()), batch["spans"]
            ):
                words = text.as_py().split()
                _, starts, lengths = (
                    field.to_pylist() for field in spans.values.flatten()
                )
                digests += [
                    _digest(words[start : start + n])
                    for start, n in zip(starts, lengths)
                ]
            spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
            yield spans.append_column("digest", pa.array(digests, pa.binary()))

    sources = split_by_bloom_filter(texts, paged_spans, "doc_id").hits.join(
        paged_spans, "doc_id"
    )
    schema = "source_id long, source_start int, words int, digest binary"
    digests = map_texts(sources.select("text", "spans"), hash_spans, schema).distinct()
    return lookup_join(paths.distinct(), digests, span_keys, "inner")


def _remove_verified_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        cleaned_texts, word_counts, removed_ranges = [], [], []
        for text, candidates in zip(
            chunk["text"].cast(pa.large_binary()), chunk["claims"]
        ):
            text = text.as_py()
            words = text.split()
            ranges = _merge_verified_ranges(words, candidates.as_py() or [])
            cleaned_texts.append(_remove_word_ranges(text, ranges) if ranges else text)
            word_counts.append(len(words))
            removed_ranges.append(ranges)
        n_removed = [
            sum(end - start for start, end in ranges) for ranges in removed_ranges
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(cleaned_texts, pa.string()),
                "n_words": pa.array(word_counts, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "removed": pa.array(removed_ranges, pa.list_(_SPAN)),
            }
        )


def _merge_verified_ranges(
    words: list[bytes], candidates: list[dict]
) -> list[tuple[int, int]]:
    """Return the union of the candidate ranges whose words match their source digest."""
    ranges = []
    for start, end, digest in sorted(
        tuple(candidate.values()) for candidate in candidates
    ):
        if end > len(words) or _digest(words[start:end]) != digest:
            continue
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(ranges[-1][1], end))
        else:
            ranges.append((start, end))
    return ranges


def _remove_word_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    words_with_whitespace = re.findall(rb"\S+\s*", text)
    for start, end in ranges:
        words_with_whitespace[start:end] = [b""] * (end - start)
    return text[: len(text) - len(text.lstrip())] + b"".join(words_with_whitespace)


def _digest(words: list[bytes]) -> bytes:
    return xxh3_128_digest(b" ".join(words))
