"""Read database views over JDBC with parallel, range-partitioned queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderhouse.errors import MissingSplitColumnError
from orderhouse.schemas import ROW_NO

DEFAULT_CONNECTIONS = 8
_FETCH_SIZE = 10_000


def read_jdbc_view(
    spark: SparkSession, url: str, view: str, options: Mapping | None = None
) -> DataFrame:
    """Read a view over parallel connections, range-partitioned on one column.

    ``options`` are passed to Spark's JDBC source: credentials, ``numPartitions`` to limit server
    load, a ``partitionColumn`` other than ``row_no``, and its bounds if known. Options nested under
    a view's name apply only to that view. Raises if the view lacks the partition column, unless
    ``numPartitions`` is 1 and no column is specified. Column names are lowercased because case
    folding differs between databases.
    """
    overrides = {
        name: v for name, v in (options or {}).items() if not isinstance(v, Mapping)
    }
    overrides |= (options or {}).get(view, {})
    jdbc_options = {
        "url": url,
        "fetchsize": _FETCH_SIZE,
        "numpartitions": DEFAULT_CONNECTIONS,
    }
    jdbc_options |= {name.lower(): value for name, value in overrides.items()}
    partition_options = ("partitioncolumn", "lowerbound", "upperbound")
    configured_column, low, high = (
        jdbc_options.pop(name, None) for name in partition_options
    )

    def load(**query_options: object) -> DataFrame:
        df = spark.read.format("jdbc").options(**jdbc_options, **query_options).load()
        return df.toDF(*(name.lower() for name in df.columns))

    unpartitioned_df = load(dbtable=view)
    column = configured_column or ROW_NO
    if configured_column is None and int(jdbc_options["numpartitions"]) == 1:
        return unpartitioned_df
    if column.lower() not in unpartitioned_df.columns:
        raise MissingSplitColumnError(view, column)
    if low is None or high is None:
        bounds_query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {view}"
        bounds = load(query=bounds_query).first()
        low = bounds.low if low is None else low
        high = bounds.high if high is None else high
    if low is None or high is None:
        if unpartitioned_df.isEmpty():
            return unpartitioned_df
        raise MissingSplitColumnError(view, column)
    return load(dbtable=view, **dict(zip(partition_options, (column, low, high))))
