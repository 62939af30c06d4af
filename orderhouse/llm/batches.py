"""Utilities for splitting Arrow batches within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

CHUNK_BYTES = 4 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``CHUNK_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


def map_texts(
    texts: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` in small batches. Workers are reused, so each task frees unused memory."""

    def map_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    use_small_batches(texts.sparkSession)
    return texts.mapInArrow(map_partition, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. A chunk may exceed ``size`` bytes by less than one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, end in pairwise(
            find_run_offsets((np.cumsum(lengths) - lengths) // size)
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield ``(value, batches)`` per group. Rows must be sorted by the integer column ``key``."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch[key].to_numpy()))
    )
    return groupby(runs, lambda run: run[key][0].as_py())


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
