"""Single-pass, sketch-based profiling for snapshots too large for exact aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.sketches import distinct_sketch, text_hash

FREQUENT_VALUE_THRESHOLD = 0.0015
# Tracking this many items bounds a sketch's count error at 0.022% of its input rows.
_MAX_ITEMS_TRACKED = 10_000
# Pre-merge partition sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled_rows"),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "approx_distinct"
            ),
        )
        for name in columns
    ]
    hashes = df.select(*(text_hash(F.col(name)).alias(name) for name in columns))
    return hashes.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def estimate_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate row counts for values that make up about 0.15% or more of a column."""
    max_items_tracked = F.lit(_MAX_ITEMS_TRACKED)
    k = F.lit(int(2 / FREQUENT_VALUE_THRESHOLD))
    partial_sketches = (
        df.select(
            *columns,
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group"),
        )
        .unpivot("group", list(columns), "column_name", "text")
        .groupBy("column_name", "group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("text"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        merged.select(
            "column_name", "rows", F.inline(top_k).alias("key_text", "approx_rows")
        )
        .filter(F.col("key_text").isNotNull())
        .filter(F.col("approx_rows") >= F.col("rows") * FREQUENT_VALUE_THRESHOLD)
        .drop("rows")
    )
