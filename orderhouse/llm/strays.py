"""Exact similarity join for outliers (``is_stray``): lines not similar to their group's centre.

A line's ``difference`` is the symmetric difference between its shingles and those of its
``centre``. Two lines have the same symmetric difference as their ``difference`` sets, so these
small sets are compared instead of the full lines. Two lines are similar if the number of differing
shingles is at most the sum of their ``slack``.

Templated lines produce large groups of outliers with few similar pairs. A prefix filter (Xiao,
Wang, Lin and Yu, WWW 2008) prunes most of their comparisons with no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.joins import lookup_join, sparse_lookup_join
from orderhouse.operators.keys import find_duplicate_keys
from orderhouse.scratch import Materializer

_GROUP_KEY = ("centre", "subgroup")


def build_comparison_groups(
    lines: DataFrame, threshold: float, tile_size: int, store: Materializer
) -> DataFrame:
    """Add ``subgroup, asks, answers`` to ``line_id, centre, is_stray, difference, slack``.

    Each line similar to an outlier shares a subgroup with it in which the outlier is a query
    (``asks``) and the line is a candidate (``answers``). A centre's lines stay in one subgroup
    unless it has more than ``tile_size`` outliers.
    """
    # Cap the rarity threshold so a line enters no more subgroups than it otherwise would tiles.
    max_prefix_length = F.max("slack") * (1 + 1 / threshold) + 1
    rare_limit = (F.count("*") / tile_size / max_prefix_length).alias("rare_limit")
    group_stats = lines.groupBy("centre").agg(
        F.count_if("is_stray").alias("strays"), rare_limit
    )
    large_groups = store(group_stats.filter(F.col("strays") > tile_size).drop("strays"))

    ranked = store(
        _rank_shingles_by_rarity(lookup_join(lines, large_groups, ["centre"], "inner"))
    )
    default_columns = {
        "subgroup": F.lit(0),
        "asks": F.col("is_stray"),
        "answers": F.lit(True),
    }
    unsplit_lines = lookup_join(
        lines, large_groups, ["centre"], "left_anti"
    ).withColumns(default_columns)
    return unsplit_lines.unionByName(
        _assign_subgroups(ranked, threshold).select(unsplit_lines.columns)
    )


def find_edges_in_groups(
    groups: DataFrame, tile_size: int, store: Materializer
) -> DataFrame:
    """Return an edge from each query line to each similar candidate.

    Candidates that are not outliers are represented by their centre. Both sides of a large subgroup
    are split into blocks, and each pair of query and candidate blocks forms a tile.
    """
    block_counts = groups.groupBy(*_GROUP_KEY).agg(
        F.ceil(F.count_if("asks") / tile_size).alias("stray_blocks"),
        F.ceil(F.count_if("answers") / tile_size).alias("other_blocks"),
    )
    large_groups = store(block_counts.filter("stray_blocks > 1 OR other_blocks > 1"))
    members = sparse_lookup_join(groups, large_groups, *_GROUP_KEY).fillna(
        1, ["stray_blocks", "other_blocks"]
    )
    members = members.filter("stray_blocks > 0 AND other_blocks > 0")

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.withColumn(side, F.pmod("line_id", f"{side}_blocks"))
        df = df.withColumn(
            other_side,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        tiles = df.withColumn("tile", F.xxhash64("subgroup", "stray", "other")).drop(
            side, other_side
        )
        # Tiles are already small. Repartition explicitly so Spark doesn't split both sides again.
        return tiles.repartition("centre", "tile").alias(side)

    queries = replicate_to_tiles(members.filter("asks"), "stray", "other")
    candidates = replicate_to_tiles(members.filter("answers"), "other", "stray")
    left_diff = F.col("stray.difference")
    right_diff = F.col("other.difference")
    min_overlap = (
        F.size(left_diff)
        + F.size(right_diff)
        - F.col("stray.slack")
        - F.col("other.slack")
    ) / 2
    edges = queries.join(candidates, ["centre", "tile"]).filter(
        F.expr("NOT other.is_stray OR stray.line_id < other.line_id")
        & (F.least(F.size(left_diff), F.size(right_diff)) >= min_overlap)
        & (F.size(F.array_intersect(left_diff, right_diff)) >= min_overlap)
    )
    return edges.selectExpr(
        "stray.line_id AS a", "IF(other.is_stray, other.line_id, centre) AS b"
    )


def _rank_shingles_by_rarity(lines: DataFrame) -> DataFrame:
    """Replace ``difference`` with the shingles ``shared`` with other lines, sorted rarest first.

    ``rare`` counts the rare shared shingles, and ``own`` counts the shingles unique to the line.
    """
    join_keys = ["centre", "shingle"]
    shingles = lines.withColumn("shingle", F.explode("difference")).drop("difference")
    with_counts = lookup_join(
        shingles, find_duplicate_keys(shingles, join_keys, "holders"), join_keys
    )
    shared_shingle = F.when(
        F.col("holders").isNotNull(), F.struct("holders", "shingle")
    )
    return with_counts.groupBy("line_id", "centre", "is_stray", "slack").agg(
        F.sort_array(F.collect_list(shared_shingle))["shingle"].alias("shared"),
        F.count_if(F.col("holders") <= F.col("rare_limit")).cast("int").alias("rare"),
        F.count_if(F.col("holders").isNull()).alias("own"),
    )


def _assign_subgroups(ranked: DataFrame, threshold: float) -> DataFrame:
    """Group pairs by their rarest common shingle, or under a null key if that shingle is not rare.

    All rarer shingles in either line are known mismatches and are subtracted from its slack. Two
    lines with negative slack cannot be similar, so such lines only query candidates with
    non-negative slack.
    """
    df = ranked.withColumn("skipped", F.explode(F.sequence(F.lit(0), "rare")))
    remaining_slack = F.col("slack") - F.col("own") - F.col("skipped")
    # A similar line's size and slack are at most 1 / threshold times those of this line.
    df = df.filter(remaining_slack + F.col("slack") / threshold >= 0).withColumns(
        {
            "slack": remaining_slack,
            "rarest": F.when(
                F.col("skipped") < F.col("rare"), F.get("shared", "skipped")
            ),
            "difference": F.slice("shared", F.col("skipped") + 1, F.size("shared")),
        }
    )
    df = df.withColumn("for_overdrawn", F.explode(F.lit([False, True])))
    has_negative_slack = F.col("slack") < 0
    is_negative_slack_group = F.col("for_overdrawn")
    return df.withColumns(
        {
            "subgroup": F.xxhash64("for_overdrawn", "rarest"),
            "asks": F.col("is_stray") & (has_negative_slack == is_negative_slack_group),
            "answers": ~(has_negative_slack & is_negative_slack_group),
        }
    )
