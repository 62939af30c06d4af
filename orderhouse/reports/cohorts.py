"""Customer cohort analysis by signup month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.dates import month_label, month_start
from orderhouse.functions.money import cents, cents_to_dollars
from orderhouse.operators.running import with_rank
from orderhouse.reports.lifetime_value import (
    LTV_COLUMN,
    customer_values,
    is_completed,
    latest_order_date,
)
from orderhouse.scratch import materialize

COHORT_COLUMN = "customer_cohort"


def summarize_cohorts(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute each cohort's size, buyer count and total, mean and median LTV, including non-buyers.

    The exact median is computed by ranking distinct values, because Spark's built-in median would
    aggregate an entire cohort in one task.
    """
    histogram = materialize(
        customer_values(dimension, fact)
        .groupBy(COHORT_COLUMN, F.col(LTV_COLUMN).alias("value"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("completed_orders") > 0).alias("buyers"),
            F.sum("completed_orders").alias("completed_orders"),
        )
    )
    value = F.col("value")
    customer_count = F.col("customers")
    start_rank = F.col("below")
    cohort_sizes = histogram.groupBy(F.col(COHORT_COLUMN).alias("_cohort")).agg(
        F.sum(customer_count).alias("size")
    )
    ranked = with_rank(histogram, value, customer_count, "below", [COHORT_COLUMN])

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(start_rank <= rank, value))

    total = cents_to_dollars(F.sum(cents(value) * customer_count))
    median = (
        get_value_at_rank(F.expr("(size - 1) div 2"))
        + get_value_at_rank(F.expr("size div 2"))
    ) / 2
    return (
        ranked.join(cohort_sizes, F.col(COHORT_COLUMN).eqNullSafe(F.col("_cohort")))
        .groupBy(COHORT_COLUMN)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("customers", "buyers", "completed_orders")
            ),
            total.alias("total_usd"),
            (total / F.sum(customer_count)).alias("mean_usd"),
            median.alias("median_usd"),
        )
    )


def compute_retention_curve(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute active customers and cumulative revenue per customer by cohort and month since signup."""
    customer_cohorts = dimension.select(
        "customer_id", month_start(F.col("signup_date")).alias("cohort")
    )
    monthly_activity = (
        fact.filter(is_completed())
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum(cents(F.col("usd_amount"))).alias("cents"))
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort", _months_since_signup(F.col("month")).alias("month_no"))
        .agg(
            F.count("*").alias("active"),
            cents_to_dollars(F.sum("cents")).alias("revenue_usd"),
        )
    )
    month_spine = (
        customer_cohorts.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("age", _months_since_signup(month_start(latest_order_date(fact))))
        .filter(F.col("age") >= 0)
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), "age")))
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month_no")
    cumulative_cents = F.sum(cents(F.col("revenue_usd"))).over(cumulative_window)
    return (
        month_spine.join(monthly_activity, ["cohort", "month_no"], "left")
        .fillna(0, ["active", "revenue_usd"])
        .select(
            month_label(F.col("cohort")).alias(COHORT_COLUMN),
            "month_no",
            "cohort_size",
            F.col("active").alias("active_customers"),
            "revenue_usd",
            (cumulative_cents / 100 / F.col("cohort_size")).alias(
                "cumulative_usd_per_customer"
            ),
        )
    )


def get_top_customers(
    dimension: DataFrame, fact: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N buyers by LTV in each cohort. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy(COHORT_COLUMN).orderBy(
        F.desc(LTV_COLUMN), "customer_id"
    )
    return (
        customer_values(dimension, fact)
        .filter(F.col("completed_orders") > 0)
        .withColumn("cohort_rank", F.row_number().over(rank_window))
        .filter(F.col("cohort_rank") <= top_n)
    )


def _months_since_signup(month: Column) -> Column:
    return F.months_between(month, "cohort").cast("int")
