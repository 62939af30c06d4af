"""Route rows to multiple output tables in a single pass over a DataFrame."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_COLUMN = "route"


class Route(NamedTuple):
    """A filter ``condition`` and the output columns for the rows that match it."""

    condition: Column
    values: Mapping[str, Column]


def route_rows(df: DataFrame, routes: Mapping[str, Route]) -> DataFrame:
    """Emit each row once per matching route, with the route name in the ``route`` column.

    The result has the columns of all routes. Columns outside a row's own route are null.
    """
    route_ids = F.array(
        *(F.when(route.condition, i) for i, route in enumerate(routes.values()))
    )
    exploded_df = df.withColumn("_route", F.explode(route_ids)).filter(
        F.col("_route").isNotNull()
    )
    exprs_by_column: dict[str, list[Column]] = {}
    for i, route in enumerate(routes.values()):
        matches_route = F.col("_route") == i
        for name, value in route.values.items():
            exprs_by_column.setdefault(name, []).append(F.when(matches_route, value))
    columns = (
        F.coalesce(*exprs).alias(name) for name, exprs in exprs_by_column.items()
    )
    return exploded_df.select(
        *columns, F.get(F.lit(list(routes)), F.col("_route")).alias(ROUTE_COLUMN)
    )


def write_routes(
    df: DataFrame, routes: Mapping[str, Route], path: str
) -> dict[str, DataFrame]:
    """Write all routes to ``path`` in one pass and read back one DataFrame per route.

    Routes share files because partitioning by route would make each task sort all of its rows.
    """
    routed_df = route_rows(df, routes)
    routed_df.write.parquet(path)
    stored_df = df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return {
        name: stored_df.filter(F.col(ROUTE_COLUMN) == name).select(*route.values)
        for name, route in routes.items()
    }
