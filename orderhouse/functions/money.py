"""Currency conversion and aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "USD"


def effective_rate(currency_code: Column, listed_rate: Column) -> Column:
    """Return the conversion rate, which is always 1.0 for USD regardless of the rate table."""
    return F.when(currency_code == BASE_CURRENCY, 1.0).otherwise(listed_rate)


def to_usd(amount: Column, rate: Column) -> Column:
    """Convert to USD and round half-even to the cent in binary floating point.

    ``round`` and ``bround`` use the decimal representation and can give different results.
    """
    return F.rint(amount * rate * 100) / 100


def cents(usd: Column) -> Column:
    """Convert dollars to cents for summation.

    Whole cents become integer-valued doubles, which sum exactly in any order up to 2^53, so totals
    do not depend on partitioning. Unlike decimals, they do not overflow on outlier amounts.
    """
    rounded_cents = F.rint(usd * 100)
    return F.when(rounded_cents / 100 == usd, rounded_cents).otherwise(usd * 100)


def cents_to_dollars(total_cents: Column) -> Column:
    """Convert a sum of ``cents`` to dollars, rounding half cents away from zero. Null becomes 0."""
    return F.round(F.coalesce(total_cents, F.lit(0.0))) / 100


def sum_usd(usd: Column) -> Column:
    """Sum a USD column, rounding the total to the cent."""
    return cents_to_dollars(F.sum(cents(usd)))
