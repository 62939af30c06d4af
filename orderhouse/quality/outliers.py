"""Per-currency outlier bounds for order amounts, using iterative sigma clipping on a log scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.joins import broadcast_if_small
from orderhouse.scratch import ScratchDir, materialize

DEFAULT_SIGMA_THRESHOLD = 3.0
# Retain values exactly on a bound, even if floating-point error puts them slightly outside it.
_TOLERANCE_FACTOR = 1 + 1e-12
_FIXED_ROW_BYTES = 128


def compute_outlier_bounds(
    fct_orders: DataFrame, sigma_threshold: float = DEFAULT_SIGMA_THRESHOLD
) -> DataFrame:
    """Sigma-clip each currency's log amounts until convergence and return the final bounds.

    The fact table is scanned once to count each distinct amount. The retained amounts always
    form an interval, so each pass needs only that interval and the previous pass's moments.
    """
    positive_orders = fct_orders.filter(F.col("total_amount") > 0)
    histogram = positive_orders.groupBy(
        "currency", F.col("total_amount").alias("amount")
    ).count()
    state_bytes = F.sum(F.octet_length("currency") + _FIXED_ROW_BYTES)

    with ScratchDir(fct_orders.sparkSession) as scratch:
        amounts = scratch.store(histogram.withColumn("log_amount", F.log("amount")))
        state = scratch.store(_init_clipping_state(amounts))
        while True:
            changed, size_bytes = state.agg(F.bool_or("changed"), state_bytes).first()
            if not changed:
                return materialize(_extract_bounds(state))
            state = scratch.store(
                _run_clipping_pass(
                    amounts, broadcast_if_small(state, size_bytes), sigma_threshold
                )
            )


def _init_clipping_state(amounts: DataFrame) -> DataFrame:
    """Build an unbounded initial state so the first pass computes the unclipped standard deviation."""
    return amounts.groupBy("currency").agg(
        F.sum("count").alias("orders"),
        F.lit(None).cast("bigint").alias("kept"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
        (F.sum(F.col("log_amount") * F.col("count")) / F.sum("count")).alias("mean"),
        F.lit(float("inf")).alias("reach"),
        F.lit(True).alias("changed"),
    )


def _run_clipping_pass(
    amounts: DataFrame, state: DataFrame, sigma_threshold: float
) -> DataFrame:
    """Run one clipping pass, centering the moments on the previous mean for numerical stability."""
    deviation = F.col("log_amount") - F.col("mean")
    weight = F.col("count")
    was_retained = F.col("amount").between(F.col("lowest"), F.col("highest"))
    is_inlier = (F.abs(deviation) <= F.col("reach") * _TOLERANCE_FACTOR) | (
        F.col("lowest") == F.col("highest")
    )
    inlier_count = F.sum(weight)
    mean_shift = F.sum(deviation * weight) / inlier_count
    variance = F.greatest(
        F.sum(deviation * deviation * weight) / inlier_count - mean_shift * mean_shift,
        F.lit(0.0),
    )
    return (
        amounts.join(state, "currency")
        .filter(was_retained & is_inlier)
        .groupBy("currency")
        .agg(
            F.max("orders").alias("orders"),
            inlier_count.alias("kept"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            (F.max("mean") + mean_shift).alias("mean"),
            (sigma_threshold * F.sqrt(variance)).alias("reach"),
            (~inlier_count.eqNullSafe(F.max("kept"))).alias("changed"),
        )
    )


def _extract_bounds(state: DataFrame) -> DataFrame:
    constant_amount = F.when(F.col("lowest") == F.col("highest"), F.col("lowest"))
    return state.select(
        "currency",
        F.col("kept").alias("kept_orders"),
        (F.col("orders") - F.col("kept")).alias("outlier_orders"),
        F.coalesce(constant_amount, F.exp(F.col("mean") - F.col("reach"))).alias(
            "lower_limit"
        ),
        F.coalesce(constant_amount, F.exp(F.col("mean") + F.col("reach"))).alias(
            "upper_limit"
        ),
    )
