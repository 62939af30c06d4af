"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.scratch import Materializer

MAX_BROADCAST_BYTES = 32 * 2**20
# Bloom filter size in 64-bit words: enough for a low false positive rate at ten million keys.
FILTER_WORDS = 2**20
_MAX_PARTITIONS = 2**31 - 1


class BloomFilterSplit(NamedTuple):
    """Possible matches (including false positives) and definite non-matches."""

    hits: DataFrame
    misses: DataFrame


class AntiJoinResult(NamedTuple):
    """Anti join output, split into rows still in their input partitions and shuffled rows."""

    in_place: DataFrame
    moved: DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if the size allows it. Larger tables use a shuffle join."""
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without moving any rows.

    Spark splits a skewed join key only if it shuffles both sides for that join and no later step
    relies on the join's partitioning. Apply this around joins whose key may be skewed.
    """
    return df.coalesce(_MAX_PARTITIONS)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique keys.

    Spark broadcasts the table if it is under the size threshold, and splits skewed keys otherwise.
    """
    return clear_partitioning(
        df.join(clear_partitioning(lookup_df), list(key_cols), how)
    )


def hash_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` against a much smaller table without sorting ``df``.

    Each task holds only its partition of ``lookup_df`` in memory, however skewed ``df`` is.
    """
    return lookup_join(
        df,
        lookup_df if is_broadcastable(lookup_df) else lookup_df.hint("shuffle_hash"),
        key_cols,
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> BloomFilterSplit:
    """Split ``df``, without shuffling it, by whether each row's key may occur in ``keys_df``.

    Only the hits then need an exact join. The broadcast Bloom filter has at most ``FILTER_WORDS``
    rows regardless of the key count; too many keys only cause more false positives. Key types must
    match on both sides, and null is treated as a value.
    """
    key_hash = F.xxhash64(*key_cols)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftrightunsigned(key_hash, shift).cast("int")
        )
        for shift in (46, 52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_hit = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return BloomFilterSplit(
        df.join(bloom_df, is_hit, "left_semi"), df.join(bloom_df, is_hit, "left_anti")
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Left join to a materialized lookup table whose unique keys match few rows of ``df``.

    If the table is too large to broadcast, only the hits from ``split_by_bloom_filter`` are
    shuffled, at the cost of scanning ``df`` twice.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(key_cols), "left")
    hits_df, misses_df = split_by_bloom_filter(df, lookup_df, *key_cols)
    return union_all(
        [
            hits_df.join(clear_partitioning(lookup_df), list(key_cols), "left"),
            misses_df,
        ],
        pad=True,
    )


def sparse_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join to materialized keys that match few rows, shuffling almost no unmatched rows."""
    candidates_df = (
        df
        if is_broadcastable(keys_df)
        else split_by_bloom_filter(df, keys_df, *keys_df.columns).hits
    )
    return candidates_df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)


def anti_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Null keys never match.

    If the key may be skewed, use ``lookup_join`` with ``left_anti``.
    """
    return df.join(other_df.select(*key_cols), list(key_cols), "left_anti").select(
        df.columns
    )


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, store: Materializer
) -> AntiJoinResult:
    """Run ``anti_join`` on materialized tables, shuffling all keys but few full rows.

    Matches are found on the key columns alone. ``split_by_bloom_filter`` then filters on the
    matched or unmatched keys, whichever are fewer, and only its hits go through the exact join.
    """
    key_cols = keys_df.columns
    if is_broadcastable(keys_df):
        return AntiJoinResult(anti_join(df, keys_df, key_cols), df.limit(0))
    matched_df = store(df.select(key_cols).join(keys_df, key_cols, "left_semi"))
    if 2 * matched_df.count() <= df.count():
        hits_df, misses_df = split_by_bloom_filter(df, matched_df, *key_cols)
    else:
        unmatched_df = store(anti_join(df.select(key_cols), matched_df, key_cols))
        hits_df = split_by_bloom_filter(df, unmatched_df, *key_cols).hits
        misses_df = df.limit(0)
    return AntiJoinResult(misses_df, anti_join(hits_df, matched_df, key_cols))


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)
