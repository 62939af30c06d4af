"""Detect documents that contain verbatim or edited benchmark test items.

Uses seed-and-extend sequence search: short exact seeds locate candidates and local alignment scores
them. Tokens are case-folded runs of letters and digits, or single Chinese and Japanese characters,
so matching is insensitive to case, punctuation and layout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderhouse.llm import documents
from orderhouse.llm.alignment import MATCH, align
from orderhouse.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    map_texts,
    find_run_offsets,
)
from orderhouse.llm.words import WordCache, Words
from orderhouse.llm.workspace import workspace
from orderhouse.operators.joins import FILTER_WORDS, lookup_join
from orderhouse.scratch import Materializer, materialize

# Longer items are split into parts. A passage extends well beyond a part on both sides of a seed.
PART_TOKENS = 64
_CONTEXT_TOKENS = 96
_PAIRS_PER_ALIGNMENT = 256
_TOKEN_PATTERN = (
    r"(?V1)[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+|[\p{L}\p{N}]"
)
_HASH_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for seed selection and match scoring.

    A seed is an n-gram of ``seed_tokens`` tokens whose probability, estimated from corpus token
    frequencies, is at most ``max_seed_chance``. The n-gram's own frequency is ignored, so widely
    leaked items are still detected. The rarest n-gram in every window of ``sure_tokens`` tokens is
    also a seed, so a verbatim span of that length is always a candidate.

    A matching token scores 2; a substitution, insertion or deletion costs 1. The required score is
    ``min_similarity`` times a perfect score, capped at the score of ``enough_tokens`` matches. It is
    at least the score of ``sure_tokens`` matches, or of the whole item if that is shorter.
    """

    seed_tokens: int = 3
    max_seed_chance: float = 1e-8
    sure_tokens: int = 8
    enough_tokens: int = 13
    min_similarity: float = 0.6

    def required_score(self, token_count: Column) -> Column:
        min_matches = F.greatest(
            token_count * self.min_similarity, F.lit(self.sure_tokens)
        )
        return MATCH * F.least(min_matches, token_count, F.lit(self.enough_tokens))


class _BloomFilter:
    """A broadcast Bloom filter over a hash column, using at most ``FILTER_WORDS`` 64-bit words."""

    _SHIFTS = (39, 45, 51, 57)

    def __init__(self, rows: DataFrame, column: str):
        words = np.zeros(
            min(2 ** (4 * rows.count()).bit_length(), FILTER_WORDS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int({column} >> {shift}))" for shift in self._SHIFTS
        )
        word_masks = rows.groupBy(F.col(column).bitwiseAND(len(words) - 1)).agg(
            F.bit_or(F.expr(mask_sql))
        )
        indices, values = (array.to_numpy() for array in word_masks.toArrow().columns)
        words[indices] = values
        self._words = rows.sparkSession.sparkContext.broadcast(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self._words.value[hashes & (len(self._words.value) - 1)]
        found = 1
        for shift in self._SHIFTS:
            found &= words >> (hashes >> shift & 63)
        return found.astype(bool)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, version, item_id, score, similarity, start, end`` for each leaked item.

    ``benchmark`` has ``item_id`` and ``text`` columns and can be any size. Each row describes a
    document's best alignment with the item (the earliest on a tie): its score, that score as a
    fraction of a perfect score, and its token range in the document.

    Null texts and texts shorter than a seed never match. Null and duplicate ids on either side are
    passed through unchanged, and duplicate rows are reported once.
    """
    texts = docs.select(documents.doc_id(), documents.version(), documents.text())
    with workspace(docs.sparkSession) as store:
        parts = store(_split_benchmark_items(benchmark, config.seed_tokens))
        distinct_parts = store(parts.drop("item_id").dropDuplicates(["part"]))
        seeds = store(_select_rare_seeds(distinct_parts, texts, config, store))
        passages = store(_extract_candidate_passages(texts, seeds, config.seed_tokens))

        hits = passages.select("passage", F.explode("seeds").alias("seed")).join(
            seeds, "seed"
        )
        pairs = (
            hits.select("passage", "part")
            .distinct()
            .join(passages.drop("seeds"), "passage")
        )
        items = distinct_parts.select("part", F.col("tokens").alias("item_tokens"))
        aligned = _align_pairs(lookup_join(pairs, items, ["part"], "inner"))
        part_matches = aligned.filter(
            F.col("score") >= config.required_score(F.col("length"))
        )

        similarity = (F.col("score") / (MATCH * F.col("length"))).alias("similarity")
        sort_key = F.struct(-F.col("score"), "start", "end", similarity, "score")
        item_matches = part_matches.join(
            parts.select("part", "item_id").distinct(), "part"
        )
        best = item_matches.groupBy("doc_id", "version", "item_id").agg(
            F.min(sort_key).alias("best")
        )
        alignment_columns = [
            f"best.{name}" for name in ("score", "similarity", "start", "end")
        ]
        return materialize(
            best.select("doc_id", "version", "item_id", *alignment_columns)
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, similarity`` for each row.

    ``item_id`` and ``similarity`` describe the best-scoring item, with ties broken by the largest
    id. They are null and 0 for uncontaminated rows.
    """
    matches = find_contamination(docs, benchmark, config)
    join_key = F.struct(documents.doc_id(), "version").alias("key")
    best = F.max(F.struct("score", "similarity", "item_id")).alias("best")
    summary = matches.groupBy(join_key).agg(F.count("*").alias("n_items"), best)
    doc_keys = docs.select(documents.doc_id(), documents.version()).select(join_key)
    return lookup_join(doc_keys, summary, ["key"]).select(
        "key.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches."""
    matches = find_contamination(docs, benchmark, config)
    return documents.exclude_documents(
        docs, materialize(matches.select("doc_id", "version").distinct())
    )


def _split_benchmark_items(benchmark: DataFrame, seed_tokens: int) -> DataFrame:
    """Return ``item_id, tokens, ngrams`` per item part. Identical parts share a ``part`` id."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, tokens, offsets in _tokenize_batches(batches):
            row_indices, parts = [], []
            for row, (start, end) in enumerate(pairwise(offsets)):
                if end - start >= seed_tokens:
                    # Parts overlap by half so matches that span a boundary are not missed.
                    last_start = max(end - PART_TOKENS, start)
                    part_starts = [
                        *range(start, last_start, PART_TOKENS // 2),
                        last_start,
                    ]
                    parts += [
                        tokens[offset : min(offset + PART_TOKENS, end)]
                        for offset in part_starts
                    ]
                    row_indices += [row] * len(part_starts)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(np.array(row_indices, int)),
                    "tokens": pa.array(parts, _HASH_LIST_TYPE),
                    "ngrams": pa.array(
                        [_hash_ngrams(part, seed_tokens) for part in parts],
                        _HASH_LIST_TYPE,
                    ),
                }
            )

    items = benchmark.select(F.col("item_id").cast("long"), documents.text())
    parts = map_texts(
        items, split_items, "item_id long, tokens array<long>, ngrams array<long>"
    )
    return parts.withColumn("part", F.xxhash64("tokens"))


def _select_rare_seeds(
    parts: DataFrame,
    texts: DataFrame,
    config: DecontaminationConfig,
    store: Materializer,
) -> DataFrame:
    """Return ``part, seed`` pairs, selected by the corpus frequency of the benchmark's tokens."""
    exploded = F.posexplode(F.arrays_zip("tokens", "ngrams")).alias("position", "run")
    ngrams = parts.select("part", exploded).select(
        "part",
        "position",
        F.col("run.tokens").alias("token"),
        F.col("run.ngrams").alias("seed"),
    )
    token_filter = _BloomFilter(ngrams, "token")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _tokenize_batches(batches):
            # Count all other tokens under one sentinel so they still contribute to the total.
            distinct, counts = np.unique_counts(
                np.where(token_filter.passes(tokens), tokens, -1)
            )
            yield pa.record_batch({"token": distinct, "n": counts})

    partial_counts = map_texts(texts.select("text"), count_tokens, "token long, n long")
    counts = store(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    (total,) = counts.agg(F.sum("n")).first()

    part_window = Window.partitionBy("part").orderBy("position")
    frequency = F.coalesce("n", F.lit(0)) / (total or 1)
    probability = F.product(frequency).over(
        part_window.rowsBetween(0, config.seed_tokens - 1)
    )
    scored = (
        lookup_join(ngrams, counts, ["token"])
        .withColumn("chance", probability)
        .dropna(subset="seed")
    )
    # An n-gram is the rarest in some window if it ties the largest minimum of its enclosing windows.
    frame_offset = max(config.sure_tokens - config.seed_tokens, 0)
    following = part_window.rowsBetween(0, frame_offset)
    preceding = part_window.rowsBetween(-frame_offset, 0)
    is_valid_window = (F.count("*").over(following) > frame_offset) | (
        F.col("position") == 0
    )
    scored = scored.withColumn(
        "least", F.when(is_valid_window, F.min("chance").over(following))
    )
    threshold = F.greatest(
        F.max("least").over(preceding), F.lit(config.max_seed_chance)
    )
    rare_seeds = scored.withColumn("rare", F.col("chance") <= threshold).filter("rare")
    return rare_seeds.select("part", "seed").distinct()


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, seed_tokens: int
) -> DataFrame:
    """Return each document block where a seed may start, with its context and candidate seeds."""
    seed_filter = _BloomFilter(seeds, "seed")

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, tokens, offsets in _tokenize_batches(batches):
            ngrams = _hash_ngrams(tokens, seed_tokens)
            hits = np.flatnonzero(seed_filter.passes(ngrams))
            rows = np.searchsorted(offsets, hits, "right") - 1
            within_doc = hits + seed_tokens <= offsets[rows + 1]
            hits, rows = hits[within_doc], rows[within_doc]
            block_starts = hits - (hits - offsets[rows]) % PART_TOKENS
            hit_offsets = find_run_offsets(block_starts)
            block_starts = block_starts[hit_offsets[:-1]]
            rows = rows[hit_offsets[:-1]]
            starts = np.maximum(block_starts - _CONTEXT_TOKENS, offsets[rows])
            ends = np.minimum(
                block_starts + PART_TOKENS + _CONTEXT_TOKENS, offsets[rows + 1]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "version": chunk["version"].take(rows),
                    "offset": starts - offsets[rows],
                    "tokens": pa.array(
                        [tokens[a:b] for a, b in zip(starts, ends)], _HASH_LIST_TYPE
                    ),
                    "seeds": pa.ListArray.from_arrays(hit_offsets, ngrams[hits]),
                }
            )

    schema = (
        "doc_id long, version long, offset long, tokens array<long>, seeds array<long>"
    )
    return map_texts(texts, extract_passages, schema).withColumn(
        "passage", F.monotonically_increasing_id()
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_ALIGNMENT):
                block = batch.slice(start, _PAIRS_PER_ALIGNMENT)
                best = align(block["tokens"], block["item_tokens"])
                offset = block["offset"].to_numpy()
                yield pa.record_batch(
                    {name: block[name] for name in ("doc_id", "version", "part")}
                    | {
                        "length": block["item_tokens"].value_lengths(),
                        "score": best.score,
                    }
                    | {"start": best.start + offset, "end": best.end + offset}
                )

    schema = "doc_id long, version long, part long, length int, score int, start long, end long"
    return pairs.mapInArrow(align_batches, schema)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk with its flattened 63-bit token hashes and the row offsets into them."""
    tokenize = regex.compile(_TOKEN_PATTERN).findall

    def hash_tokens(words: list[str]) -> pa.Array:
        tokens, counts = [], []
        for word in map(str.casefold, words):
            word_tokens = (
                (word,) if word.isascii() and word.isalnum() else tokenize(word)
            )
            tokens += word_tokens
            counts.append(len(word_tokens))
        hashes = np.fromiter(map(xxh3_64_intdigest, map(str.encode, tokens)), np.uint64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), (hashes >> 1).view(np.int64)
        )

    cache = WordCache(hash_tokens)
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        yield chunk, *words.expand(cache(words.distinct))


def _hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    hashes = np.zeros(max(len(tokens) - n + 1, 0), np.int64)
    for offset in range(n):
        hashes = (hashes + tokens[offset : offset + len(hashes)]) * 0x2545F4914F6CDD1D
    return hashes
