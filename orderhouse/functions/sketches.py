"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null bigints into a HyperLogLog sketch. For text, pass its ``text_hash``."""
    return F.hll_sketch_agg(value, _LOG_REGISTERS)


def text_hash(text: Column) -> Column:
    """Hash text to a bigint, preserving nulls. Sketching raw text would skip empty strings."""
    return F.when(text.isNotNull(), F.xxhash64(text))
