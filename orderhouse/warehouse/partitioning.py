"""Assign the rows of a keyed table to partitions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.functions.parsing import utc_day
from orderhouse.schemas import Table

_DAYS_PER_RANGE = 32


class Partitioning(NamedTuple):
    """Assigns ranges of a table's first key column round-robin to a fixed number of partitions.

    Ids and dates increase over time, so a batch of recent rows touches few partitions. Choose the
    partition count so that each holds about 1 GB of the fact table. A prime count avoids skew when
    ids are allocated in regular blocks.
    """

    partitions: int = 251
    ids_per_range: int = 2**20

    def of(self, table: Table) -> Column:
        key = table.key[0]
        range_exprs = {
            "bigint": F.expr(f"`{key}` DIV {self.ids_per_range}"),
            "date": F.floor(F.unix_date(key) / _DAYS_PER_RANGE),
            "timestamp": F.floor(F.unix_date(utc_day(F.col(key))) / _DAYS_PER_RANGE),
        }
        return F.pmod(
            range_exprs.get(table.columns[key], F.xxhash64(key)), F.lit(self.partitions)
        )
