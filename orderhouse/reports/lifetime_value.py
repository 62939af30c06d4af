"""Customer lifetime value (LTV): the report, the aggregates used to refresh it and running totals.

Orders are aggregated per customer before joining to the dimension, so a customer with most of the
orders contributes a single row and cannot skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.dates import month_label
from orderhouse.functions.money import cents, cents_to_dollars
from orderhouse.operators.joins import lookup_join, anti_join
from orderhouse.operators.running import with_preceding_aggregates
from orderhouse.schemas import Table

# The only status that counts toward LTV. It is matched exactly, since status is never normalized.
COMPLETED = "COMPLETED"
LTV_COLUMN = "historical_lifetime_value_usd"

LIFETIME_VALUE = Table(
    "customer_lifetime_value",
    {
        "customer_id": "bigint",
        "full_name": "string",
        "completed_orders": "bigint",
        LTV_COLUMN: "double",
        "customer_cohort": "string",
    },
    key=("customer_id",),
)

ORDERS_PER_TASK = 50_000
_MAX_SKEWED_CUSTOMERS = 10_000


def is_completed() -> Column:
    return F.col("status") == COMPLETED


def latest_order_date(fact: DataFrame) -> Column:
    """Return the reporting as-of date (the latest order date of any status) as a scalar subquery."""
    return fact.agg(F.max("order_date")).scalar()


def compute_buyer_totals(fact: DataFrame) -> DataFrame:
    """Aggregate completed orders per customer: count, unrounded value in cents and last order date."""
    return (
        fact.filter(is_completed())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("completed_orders"),
            F.sum(cents(F.col("usd_amount"))).alias("value_cents"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def compute_customer_totals(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Join all customers to ``compute_buyer_totals`` and add LTV in USD. Non-buyers get zero totals."""
    joined = dimension.join(compute_buyer_totals(fact), "customer_id", "left")
    totals = joined.fillna(0, ["completed_orders", "value_cents"])
    return totals.withColumn(LTV_COLUMN, cents_to_dollars(F.col("value_cents")))


def customer_values(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the unsorted rows of the lifetime value report."""
    totals = compute_customer_totals(dimension, fact)
    totals_with_cohort = totals.withColumn(
        "customer_cohort", month_label(F.col("signup_date"))
    )
    return totals_with_cohort.select(*LIFETIME_VALUE.columns)


def lifetime_value_report(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each customer's completed order count, LTV and signup month, sorted by descending LTV.

    LTV is historical, not predictive. Orders from unknown customers are excluded.
    """
    return customer_values(dimension, fact).orderBy(F.desc(LTV_COLUMN), "customer_id")


def join_customer_orders(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Join customers to their orders, keeping one null-padded row for each customer without orders.

    Spark cannot split a skewed key on the right side of a left join, but can on either side of an
    inner join. This therefore uses an inner join and adds customers without orders separately.
    """
    customers = dimension.select("customer_id", "full_name", "signup_date")
    orders = fact.select(
        "customer_id", "order_id", "order_date", "status", "usd_amount"
    )
    unmatched = anti_join(
        customers, fact.select("customer_id").distinct(), ["customer_id"]
    )
    matched = lookup_join(orders, customers, ["customer_id"], "inner")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def compute_running_ltv(
    fact: DataFrame, orders_per_task: int = ORDERS_PER_TASK
) -> DataFrame:
    """Compute each completed order's purchase number, running LTV and days since the previous one.

    Most customers fit in one window partition. Skewed customers, such as a walk-in account, are split
    by date and order ID range so that no single task sorts all their orders. A customer outside the
    top 10,000 holds less than 0.01% of the orders and needs no splitting.
    """
    orders = fact.filter(is_completed()).select(
        "order_id",
        "customer_id",
        "order_date",
        cents(F.col("usd_amount")).alias("cents"),
    )
    skewed_counts = (
        orders.groupBy("customer_id").count().filter(F.col("count") > orders_per_task)
    )
    skewed_ids = [
        row[0]
        for row in skewed_counts.orderBy(F.desc("count")).take(_MAX_SKEWED_CUSTOMERS)
    ]
    if skewed_ids:
        is_skewed = F.col("customer_id").isin(skewed_ids)
        block_keys = [
            F.col("order_date"),
            F.shiftright("order_id", 40),
            F.shiftright("order_id", 16),
        ]
        running_totals = _with_running_totals(
            orders.filter(~is_skewed), []
        ).unionByName(_with_running_totals(orders.filter(is_skewed), block_keys))
    else:
        running_totals = _with_running_totals(orders, [])
    return running_totals.select(
        "order_id",
        "customer_id",
        "order_date",
        (F.zeroifnull("orders_before") + 1).alias("purchase_no"),
        cents_to_dollars(F.zeroifnull("cents_before") + F.col("cents")).alias(
            "running_value_usd"
        ),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
    )


def _with_running_totals(orders: DataFrame, block_keys: list[Column]) -> DataFrame:
    aggregates = {
        "orders_before": (F.sum, F.lit(1).cast("bigint")),
        "cents_before": (F.sum, F.col("cents")),
        "previous_date": (F.max, F.col("order_date")),
    }
    sort_keys = [F.col("order_date"), F.col("order_id")]
    return with_preceding_aggregates(
        orders, aggregates, group=["customer_id"], blocks=block_keys, order=sort_keys
    )
