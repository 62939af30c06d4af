"""Data quality metrics for a snapshot's orders: rejection reasons, rejection rates and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.cleaning.orders import (
    CUSTOMER_NOT_FOUND,
    REASON_COLUMN,
    ClassifiedOrders,
    get_rejection_rules,
)
from orderhouse.functions.parsing import instant_day
from orderhouse.functions.rules import all_matches
from orderhouse.functions.steps import lookup_step_value
from orderhouse.operators.nulls import drop_null_rows
from orderhouse.operators.running import with_preceding_aggregates
from orderhouse.schemas import ROW_NO
from orderhouse.scratch import materialize

MAX_REJECTION_RATE = 0.2
TRAILING_DAYS = 7
NO_VIOLATION = "none"
_DAYS_PER_BLOCK = 2_048


def count_violation_combinations(orders: ClassifiedOrders) -> DataFrame:
    """Count rows per combination of violated rules, using all violations rather than just the first."""
    violations = F.coalesce(all_matches(get_rejection_rules()), F.lit(NO_VIOLATION))
    return orders.rows.groupBy(violations.alias("faults")).agg(
        F.count("*").alias("order_rows"), F.min(ROW_NO).alias("first_row_no")
    )


def summarize_rejections(orders: ClassifiedOrders) -> DataFrame:
    """Count rejected rows per reason, with and without the customer existence check.

    Both scenarios are derived from the few violation combinations, so orders are classified only once.
    """
    combination_counts = orders.rows.groupBy(
        all_matches(get_rejection_rules()).alias("faults")
    ).count()
    violations = F.split("faults", ",")
    scenarios = F.create_map(
        F.lit(True),
        violations,
        F.lit(False),
        F.array_remove(violations, CUSTOMER_NOT_FOUND),
    )
    return (
        combination_counts.select(
            "count", F.explode(scenarios).alias("customer_check", "broken")
        )
        .withColumn(REASON_COLUMN, F.get("broken", 0))
        .filter(F.col(REASON_COLUMN).isNotNull())
        .groupBy("customer_check", REASON_COLUMN)
        .agg(F.sum("count").alias("rejected_rows"))
    )


def check_daily_rejection_rate(
    orders: ClassifiedOrders, max_rate: float = MAX_REJECTION_RATE
) -> DataFrame:
    """Compute daily and preceding-week rejection rates, and flag days above ``max_rate``.

    Rows without a parseable date are grouped under a null day. The window processes only one row
    per calendar day.
    """
    reason_counts = (
        orders.typed()
        .groupBy(F.col("order_date").alias("order_day"), REASON_COLUMN)
        .count()
    )
    is_rejected = F.col(REASON_COLUMN).isNotNull()
    daily_counts = reason_counts.groupBy("order_day").agg(
        F.sum("count").alias("order_rows"),
        F.sum(F.when(is_rejected, F.col("count")).otherwise(0)).alias("rejected_rows"),
        F.min(F.when(is_rejected, F.struct(-F.col("count"), REASON_COLUMN)))[
            REASON_COLUMN
        ].alias("top_reason"),
    )
    trailing_window = Window.orderBy("day_no").rangeBetween(-TRAILING_DAYS, -1)
    trailing_rate = F.sum("rejected_rows").over(trailing_window) / F.sum(
        "order_rows"
    ).over(trailing_window)
    rejection_rate = F.col("rejected_rows") / F.col("order_rows")
    return daily_counts.withColumn("day_no", F.unix_date("order_day")).select(
        "order_day",
        "order_rows",
        "rejected_rows",
        rejection_rate.alias("reject_share"),
        "top_reason",
        F.when(F.col("order_day").isNotNull(), trailing_rate).alias("trailing_share"),
        (rejection_rate > max_rate).alias("breached"),
    )


def compute_arrival_delays(
    raw_orders: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Compute the distribution of days by which rows lag the latest order date seen so far.

    This high-water mark advances only at a date's first row, and only if that row precedes all rows
    with later dates. Only those rows are collected, so delays are computed without a global sort.
    """
    day_no = F.unix_date(instant_day(F.col("order_date"), date_formats))
    dated_orders = drop_null_rows(
        raw_orders.select(ROW_NO, day_no.alias("day_no")), ["day_no"]
    )
    first_arrivals = with_preceding_aggregates(
        materialize(dated_orders.groupBy("day_no").agg(F.min(ROW_NO).alias(ROW_NO))),
        {"first_later_row": (F.min, F.col(ROW_NO))},
        blocks=[F.floor(-F.col("day_no") / _DAYS_PER_BLOCK)],
        order=[-F.col("day_no")],
    )
    high_water_marks = first_arrivals.filter(
        F.isnull("first_later_row") | (F.col(ROW_NO) < F.col("first_later_row"))
    )
    steps = sorted(high_water_marks.select(ROW_NO, "day_no").collect())

    days_late = (lookup_step_value(F.col(ROW_NO), steps) - F.col("day_no")).cast("int")
    delays = dated_orders.groupBy(days_late.alias("days_late")).agg(
        F.count("*").alias("order_rows")
    )
    cumulative_window = Window.orderBy("days_late")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("order_rows").over(cumulative_window) / F.sum(
        "order_rows"
    ).over(full_window)
    return delays.withColumn("covered_share", cumulative_share)
