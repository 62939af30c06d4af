"""Key-based operators: deduplication, duplicate and change detection, and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.joins import anti_join


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top row for each key, ordered by ``order_cols`` descending with nulls last.

    Spark also applies the limit before the shuffle, so a skewed key shuffles one row per task.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    ranked_df = df.withColumn("_recency", F.row_number().over(window))
    return ranked_df.filter(F.col("_recency") == 1).drop("_recency")


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], count_col: str = "n"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts. Nulls form one group."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def find_changed_keys(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys of source rows that are new or differ from the target.

    Rows are compared by a 64-bit hash, so only keys and hashes are shuffled.
    """
    row_hash = F.xxhash64(*source_df.columns, *map(F.isnull, source_df.columns)).alias(
        "_digest"
    )
    old_df = target_df.select(*key_cols, row_hash)
    new_df = source_df.select(*key_cols, row_hash)
    return anti_join(new_df, old_df, new_df.columns).select(*key_cols)


def upsert(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with the source rows inserted or updated. No rows are deleted.

    Source nulls overwrite existing values. Columns missing from ``source_df`` keep their target
    values and are null for new keys. Keys must be unique on both sides.
    """
    if set(source_df.columns) == set(target_df.columns):
        return anti_join(target_df, source_df, key_cols).unionByName(source_df)

    update_cols = [name for name in source_df.columns if name not in key_cols]
    packed_df = source_df.select(*key_cols, F.struct(*update_cols).alias("_incoming"))
    incoming = F.col("_incoming")
    updates = {
        name: F.when(incoming.isNull(), F.col(name)).otherwise(incoming[name])
        for name in update_cols
    }
    return (
        target_df.join(packed_df, list(key_cols), "full")
        .withColumns(updates)
        .select(target_df.columns)
    )
