"""Step functions as column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_step_value(position: Column, steps: Sequence[tuple[int, int]]) -> Column:
    """Return the value of the last ``(start, value)`` step that starts at or before ``position``.

    Starts must be ascending. A per-row binary search avoids both a range join and a shuffle.
    The steps are embedded in the query plan, so the caller must limit their number.
    """
    starts = bigint_array([start for start, _ in steps])
    values = bigint_array([value for _, value in steps])
    strides = bigint_array(
        [2**power for power in reversed(range(len(steps).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = (index + stride).cast("int")
        return F.when(F.get(starts, next_index) <= position, next_index).otherwise(
            index
        )

    return F.get(values, F.aggregate(strides, F.lit(-1), advance))


def bigint_array(numbers: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")
