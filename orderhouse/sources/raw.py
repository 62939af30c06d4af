"""Conform snapshots from any source system to a common raw schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.schemas import Table

# Maps source-system column names to their canonical names.
COLUMN_ALIASES = {"date": "rate_date"}


class Sources(NamedTuple):
    """The three raw tables, in the order of ``schemas.SOURCE_TABLES``."""

    customers: DataFrame
    orders: DataFrame
    rates: DataFrame


def conform_to_raw_schema(df: DataFrame, table: Table) -> DataFrame:
    """Check for required columns, and cast to string those that the table declares as strings."""
    df = resolve_column_aliases(df, table)
    casts = {
        name: _cast_to_string(F.col(name), sql_type)
        for name, sql_type in table.require_columns(df).dtypes
        if sql_type != "string" and table.columns.get(name) == "string"
    }
    return df.withColumns(casts) if casts else df


def resolve_column_aliases(df: DataFrame, table: Table) -> DataFrame:
    """Rename aliases to their canonical names. If both columns exist, the alias fills in nulls."""
    for alias, name in find_column_aliases(df.columns, table).items():
        if name in df.columns:
            dtypes = dict(df.dtypes)
            coalesced = F.coalesce(
                *(_cast_to_string(F.col(c), dtypes[c]) for c in (name, alias))
            )
            df = df.withColumn(name, coalesced).drop(alias)
        else:
            df = df.withColumnRenamed(alias, name)
    return df


def find_column_aliases(names: list[str], table: Table) -> dict[str, str]:
    """Map each alias in ``names`` to its canonical column, if the table has that column."""
    aliases = COLUMN_ALIASES.items()
    return {
        alias: name
        for alias, name in aliases
        if alias in names and name in table.columns
    }


def _cast_to_string(column: Column, sql_type: str) -> Column:
    if sql_type == "timestamp":
        return F.convert_timezone(None, F.lit("UTC"), column).cast("string")
    if sql_type in ("float", "double"):
        return F.when(~F.isnan(column), column.cast("string"))
    return column.cast("string")
