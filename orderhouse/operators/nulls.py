"""Null checks and filters."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with nulls in ``columns``, like ``dropna``, but evaluate costly columns only once.

    Predicate pushdown copies projected expressions into the filter. For parsed text, that prunes
    nothing at the scan and doubles the parsing cost. A generator that emits zero or one row has
    the same effect as the filter, and no predicate on its columns can be pushed past it.
    """
    generator = F.inline(F.when(all_not_null(columns), F.array(F.struct(*columns))))
    quoted_cols = [f"`{name}`" for name in df.columns]
    other_cols = [
        quoted for name, quoted in zip(df.columns, quoted_cols) if name not in columns
    ]
    return df.select(*other_cols, generator).select(quoted_cols)
