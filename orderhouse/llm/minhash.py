"""Near-duplicate line detection with MinHash (Broder, 1997) using built-in Spark functions.

A shingle is a character n-gram, measured in UTF-16 code units. A line shorter than that is treated
as a single shingle. Shingles are exploded into rows because row expressions use code generation and
higher-order array functions do not. Each row holds several shingles to reduce aggregate updates.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.strays import build_comparison_groups, find_edges_in_groups
from orderhouse.operators.joins import lookup_join, split_by_bloom_filter
from orderhouse.operators.keys import find_duplicate_keys
from orderhouse.scratch import Materializer

_SHINGLES_PER_ROW = 8
# Tolerance so that floating-point error does not exclude pairs exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings.

    Lines are near duplicates if their shingle sets have a Jaccard index of at least ``threshold``.
    Each band has ``band_hashes`` MinHash values, and the band count is chosen so that a pair at the
    threshold shares a bucket with probability ``recall``. Each task compares two tiles of up to
    about ``tile_lines`` lines each.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    recall: float = 0.98
    band_hashes: int = 4
    tile_lines: int = 256

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("Threshold and recall lie between 0 and 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(self.threshold**self.band_hashes))
        )

    def slack(self, size: Column) -> Column:
        """Return the mismatch tolerance for a set of ``size`` shingles.

        Two sets are similar if their symmetric difference is no larger than their summed tolerances.
        """
        return size * ((1 - self.threshold) / (1 + self.threshold)) + _EPSILON


def compute_lsh_buckets(lines_df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``line_id, copies, bucket`` for each LSH band of each distinct line.

    ``bucket`` is a hash of the band's MinHash values, computed by one-permutation hashing (Li, Owen
    and Zhang, 2012). Bins are arranged in rows, and a band takes one bin from each row. Empty bins
    are densified with the next non-empty bin in the same row.
    """
    shingles_df, (hash_cols,) = _explode_shingles(
        lines_df, ["line_id"], ["line"], config, F.hash
    )
    n_bands = config.bands
    n_bins = config.bands * config.band_hashes
    bin_width = 2 ** (30 - (n_bins - 1).bit_length())
    scaled_hashes = {
        name: F.expr(f"int(({name} & {2**32 - 1}) * {n_bins * bin_width} >> 32)")
        for name in hash_cols
    }

    def get_bin_min(bin_index: int) -> Column:
        # After the XOR, only hashes in this bin are below bin_width, which helps branch prediction.
        offsets = ", ".join(f"{name} ^ {bin_index * bin_width}" for name in hash_cols)
        return F.expr(f"nullif(min(least({bin_width}, {offsets})), {bin_width})")

    def densify_bin(row_start: int) -> Column:
        band_offsets = ((F.col("band") + step) % n_bands for step in range(n_bands))
        return F.coalesce(
            *(F.get("minima", row_start + offset) for offset in band_offsets)
        )

    n_copies = F.count_if(F.col("start") == 1).alias("copies")
    signature = F.array(*map(get_bin_min, range(n_bins))).alias("minima")
    bucket = F.xxhash64("band", *map(densify_bin, range(0, n_bins, n_bands)))
    return (
        shingles_df.withColumns(scaled_hashes)
        .groupBy("line_id")
        .agg(n_copies, signature)
        .withColumn("band", F.explode(F.lit(list(range(n_bands)))))
        .select("line_id", "copies", bucket.alias("bucket"))
    )


def assign_centres(signatures_df: DataFrame, store: Materializer) -> DataFrame:
    """Return distinct ``line_id, centre`` pairs such that lines sharing a bucket share a centre.

    A line's centrality is the total size of its shared buckets. Each line votes for the most central
    line it shares a bucket with, and each bucket's centre is the mode of its lines' votes.
    """
    collisions_df = store(find_duplicate_keys(signatures_df, ["bucket"], "size"))
    members_df = lookup_join(
        split_by_bloom_filter(signatures_df, collisions_df, "bucket").hits,
        collisions_df,
        ["bucket"],
        "inner",
    )

    def select_centres(
        members_df: DataFrame, vote_agg: Column, centre_agg: Column
    ) -> DataFrame:
        buckets = F.collect_list("bucket").alias("buckets")
        lines_df = store(
            members_df.groupBy("line_id").agg(buckets, vote_agg.alias("vote"))
        )
        votes_df = lines_df.withColumn("bucket", F.explode("buckets"))
        centres_df = votes_df.groupBy("bucket").agg(
            centre_agg.alias("centre"), F.max("vote").alias("best")
        )
        return lookup_join(
            votes_df.select("line_id", "bucket"), centres_df, ["bucket"], "inner"
        )

    # Break ties by copy count, then line hash. A numeric score aggregates faster than a struct.
    centrality = F.sum("size") - 1 / (F.max("copies") + 1 + F.col("line_id") / 2.0**64)
    candidates_df = select_centres(members_df, centrality, F.max_by("line_id", "vote"))
    assigned_df = select_centres(
        candidates_df, F.max_by("centre", "best"), F.mode("vote", deterministic=True)
    )
    return assigned_df.select("line_id", "centre").distinct()


def find_verified_edges(
    members_df: DataFrame,
    texts_df: DataFrame,
    config: MinHashConfig,
    store: Materializer,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all near-duplicate lines sharing a centre.

    ``members_df`` comes from ``assign_centres``, and ``texts_df`` holds the members' ``line_id, line``.
    Each line is first compared with its centre, which connects a cluster of near duplicates in
    linear time. Only outliers, which do not match the centre, are then compared with other lines in
    their group.
    """
    diffs_df = store(
        _compute_shingle_differences(
            members_df.filter("line_id <> centre"), texts_df, config
        )
    )
    centre_edges_df = (
        diffs_df.filter("NOT is_stray").select("line_id", "centre").toDF("a", "b")
    )
    lines_df = diffs_df.withColumn("slack", config.slack(F.col("size"))).drop("size")
    groups = build_comparison_groups(
        lines_df, config.threshold, config.tile_lines, store
    )
    return centre_edges_df.union(find_edges_in_groups(groups, config.tile_lines, store))


def _compute_shingle_differences(
    pairs_df: DataFrame, texts_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare each line's shingle set with that of its centre.

    Adds the line's distinct shingle count (``size``), whether the pair is below the similarity
    threshold (``is_stray``), and the symmetric difference of the sets (``difference``).
    """
    pairs_df = lookup_join(
        pairs_df, texts_df.toDF("centre", "centre_line"), ["centre"], "inner"
    )
    # Repartition first to avoid shuffling the shingles, which are many times larger than the lines.
    pairs_df = pairs_df.repartition("line_id").join(texts_df, "line_id")
    key_cols = ["line_id", "centre"]
    shingles_df, hash_cols = _explode_shingles(
        pairs_df, key_cols, ["line", "centre_line"], config, F.xxhash64
    )
    line_shingles, centre_shingles = (
        F.flatten(F.collect_list(F.array(*names))) for names in hash_cols
    )
    # With a zero sentinel, one pass counts the line's shingles and finds those only in the centre.
    compared_df = shingles_df.groupBy(key_cols).agg(
        F.array_except(line_shingles, centre_shingles).alias("gained"),
        F.array_distinct(F.concat(line_shingles, F.lit([0]), centre_shingles)).alias(
            "all"
        ),
    )
    size = F.array_position("all", 0).cast("int") - 1
    union_size = F.size("all") - 1
    symmetric_diff = F.concat("gained", F.slice("all", size + 2, union_size))
    is_outlier = size - F.size("gained") < config.threshold * union_size - _EPSILON
    output_cols = {"size": size, "is_stray": is_outlier, "difference": symmetric_diff}
    return compared_df.withColumns(output_cols).select(*key_cols, *output_cols)


def _explode_shingles(
    df: DataFrame,
    key_cols: Sequence[str],
    text_cols: Sequence[str],
    config: MinHashConfig,
    hash_function: Callable[[Column], Column],
) -> tuple[DataFrame, list[list[str]]]:
    """Explode texts into rows holding the keys and ``_SHINGLES_PER_ROW`` shingle hashes per text.

    Returns the DataFrame and the hash column names for each text column. Shorter texts are padded
    by repeating their last shingle.
    """
    shingle_bytes = 2 * config.shingle_chars
    last_starts = {
        f"{col}_last": F.greatest(F.length(col) - shingle_bytes + 1, F.lit(1))
        for col in text_cols
    }
    utf16_cols = (
        F.coalesce(F.encode(col, "UTF-16LE"), F.lit(b"")).alias(col)
        for col in text_cols
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), *last_starts), F.lit(2 * _SHINGLES_PER_ROW)
    )
    exploded_df = (
        df.select(*key_cols, *utf16_cols)
        .withColumns(last_starts)
        .withColumn("start", F.explode(starts))
    )
    hash_cols = [[f"{col}_{i}" for i in range(_SHINGLES_PER_ROW)] for col in text_cols]
    hashes = (
        hash_function(
            F.substring(col, F.least(F.col("start") + 2 * i, last_start), shingle_bytes)
        ).alias(name)
        for col, last_start, names in zip(text_cols, last_starts, hash_cols)
        for i, name in enumerate(names)
    )
    return exploded_df.select(*key_cols, "start", *hashes), hash_cols
