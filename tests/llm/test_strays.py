"""Test similarity edges of cluster outliers against brute force, and bound the comparison count."""

from itertools import permutations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.minhash import MinHashConfig
from orderhouse.llm.strays import build_comparison_groups, find_edges_in_groups
from orderhouse.scratch import materialize
from tests.support import rows_of

CENTRE_ID, CENTRE = -1, frozenset(range(30))
THRESHOLD = MinHashConfig().threshold


def is_similar(a: frozenset, b: frozenset) -> bool:
    return 5 * len(a & b) >= 4 * len(a | b)


def make_cluster_df(spark, shingle_sets: list[frozenset]) -> DataFrame:
    columns = {
        "line_id": list(range(len(shingle_sets))),
        "centre": [CENTRE_ID] * len(shingle_sets),
        "is_stray": [not is_similar(shingles, CENTRE) for shingles in shingle_sets],
        "difference": [sorted(shingles ^ CENTRE) for shingles in shingle_sets],
        "size": list(map(len, shingle_sets)),
    }
    lines = spark.createDataFrame(pa.table(columns))
    return lines.withColumn("slack", MinHashConfig().slack(F.col("size"))).drop("size")


@pytest.mark.parametrize("tile_lines", [2, 64, 1_000])
def test_edges_match_brute_force_for_any_tile_size(spark, tile_lines):
    rng, sets = Random(1), [CENTRE]
    while len(sets) < 400:
        parent = rng.choice(sets[: rng.choice([1, 20, 400])])
        removed = rng.sample(sorted(parent), rng.randint(0, 3))
        added = rng.sample(range(100, 1_500), rng.randint(0, 6))
        sets.append(parent.difference(removed).union(added))
    outliers = {
        n for n, shingles in enumerate(sets) if not is_similar(shingles, CENTRE)
    }
    pairs = [
        (a, b)
        for a, b in permutations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]
    expected = {(a, b) for a, b in pairs if a < b and {a, b} <= outliers}
    expected |= {
        (a, CENTRE_ID) for a, b in pairs if a in outliers and b not in outliers
    }
    assert len(expected) > 200

    groups = build_comparison_groups(
        make_cluster_df(spark, sets), THRESHOLD, tile_lines, materialize
    )
    assert (
        set(rows_of(find_edges_in_groups(groups, tile_lines, materialize))) == expected
    )


def test_comparison_count_is_bounded_for_templated_lines(spark):
    # Each pair of lines shares eight filler shingles, so no shingle is unique to one line.
    fillers = [range(100 + 8 * (n // 2), 108 + 8 * (n // 2)) for n in range(6_000)]
    lines = make_cluster_df(
        spark, [frozenset([*range(22), *filler]) for filler in fillers]
    )
    groups = build_comparison_groups(lines, THRESHOLD, 256, materialize)

    comparisons = (F.count_if("asks") * F.count_if("answers")).alias("n")
    (total,) = (
        groups.groupBy("centre", "subgroup").agg(comparisons).agg(F.sum("n")).first()
    )
    assert total < 30 * len(fillers)
    edges = set(rows_of(find_edges_in_groups(groups, 256, materialize)))
    assert edges == {(n, n + 1) for n in range(0, len(fillers), 2)}
