"""Running aggregates over window partitions that are too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.steps import lookup_step_value

Aggregate = Callable[[Column], Column]

_BLOCKS_PER_LOG_UNIT = 256


def with_preceding_aggregates(
    df: DataFrame,
    agg_specs: Mapping[str, tuple[Aggregate, Column]],
    *,
    order: Sequence[Column],
    blocks: Sequence[Column] = (),
    group: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over all preceding rows in each row's group. The first row gets null.

    ``agg_specs`` maps each new column to an aggregate function and its input. The function must be
    able to merge its own partial results, as ``sum`` and ``max`` can.

    Rows are ordered by ``blocks`` and then ``order``. The block expressions split a group into
    contiguous blocks, from coarse to fine, so a task sorts only one block. Block totals are
    accumulated recursively one level up, and each block receives the aggregate of the preceding
    blocks as an extra first row. With ``blocks``, ``df`` is scanned twice.
    """
    block_exprs = {f"_block_{depth}": block for depth, block in enumerate(blocks)}
    input_exprs = {name: value for name, (_, value) in agg_specs.items()}
    agg_exprs = {
        name: agg_func(F.col(name)) for name, (agg_func, _) in agg_specs.items()
    }

    def prefix_scan(
        level_df: DataFrame, block_cols: list[str], order_cols: Sequence[Column]
    ) -> DataFrame:
        level_df = level_df.withColumn("_own", F.lit(True))
        if block_cols:
            totals_df = level_df.groupBy(*group, *block_cols).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
            prefix_df = prefix_scan(totals_df, block_cols[:-1], [F.col(block_cols[-1])])
            level_df = level_df.unionByName(
                prefix_df.withColumn("_own", F.lit(False)), allowMissingColumns=True
            )
        window = (
            Window.partitionBy(*group, *block_cols)
            .orderBy("_own", *order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_exprs = {name: expr.over(window) for name, expr in agg_exprs.items()}
        return level_df.withColumns(running_exprs).filter("_own").drop("_own")

    return prefix_scan(
        df.withColumns(block_exprs | input_exprs), list(block_exprs), order
    ).drop(*block_exprs)


def with_rank(
    histogram_df: DataFrame,
    value: Column,
    weight: Column,
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the total weight of all smaller values to a table of distinct values, as ``output_col``.

    This gives exact ranks and quantiles without a global sort. Blocks are logarithmic and 0.4%
    wide, so they suit amounts of any magnitude. Ties add no cost because they already share a row.
    """
    block = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    ranked_df = with_preceding_aggregates(
        histogram_df,
        {output_col: (F.sum, weight)},
        group=group,
        blocks=[block],
        order=[value],
    )
    return ranked_df.fillna(0, output_col)


def assign_row_numbers(
    df: DataFrame, output_col: str, first: int
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``first`` and return them with the row count.

    ``df`` must be a scan of whole Parquet files. Each number is the row's index in its file plus
    the row count of the preceding files, so no rows are shuffled and task retries are deterministic.
    """
    file_hash = F.xxhash64("_metadata.file_path")
    row_counts = dict(
        sorted(df.select(file_hash.alias("file")).groupBy("file").count().collect())
    )
    file_offsets = list(zip(row_counts, accumulate(row_counts.values(), initial=first)))
    row_number = lookup_step_value(file_hash, file_offsets) + F.col(
        "_metadata.row_index"
    )
    return df.select(row_number.alias(output_col), *df.columns), sum(
        row_counts.values()
    )
