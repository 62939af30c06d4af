"""Column expressions for calendar months."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(date, "month")


def month_label(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")
