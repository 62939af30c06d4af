"""Tests for model accuracy on holdout data, label leakage and very small inputs."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderhouse.errors import NotConvergedError
from orderhouse.models.buyers import (
    build_buyer_histories,
    buyer_outlook,
    repeat_probabilities,
    spending_forecasts,
)
from orderhouse.models.cancellation import cancellation_risks
from orderhouse.models.linear import fit_probability
from orderhouse.models.segments import RFM_COLUMNS, segment_buyers
from orderhouse.plans.inputs import Inputs
from orderhouse.schemas import FCT_ORDERS
from tests.builders import DAY, make_df, order
from tests.support import assert_matches_sql, rows_of

OUTCOMES_SQL = """
WITH orders AS (
    SELECT *, order_date > (SELECT max(order_date) - 180 FROM fct_orders) AS later
    FROM fct_orders WHERE status = 'COMPLETED')
SELECT customer_id, customer_id % 5 = 0 AS held_out, {outcome}
FROM orders GROUP BY customer_id HAVING NOT bool_and(later)
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return data_root / request.param


@pytest.fixture
def fact(spark, folder):
    return Inputs(spark, folder).read(FCT_ORDERS)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    mean_rank_excess = scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    return mean_rank_excess / (~is_positive).sum()


def test_repeat_purchase_model_meets_auc_threshold(fact, folder):
    result_df = repeat_probabilities(fact)
    expected_sql = OUTCOMES_SQL.format(outcome="bool_or(later) AS bought_again")
    assert_matches_sql(result_df.drop("repeat_probability"), expected_sql, folder)
    buyers = result_df.toPandas()
    holdout = buyers[buyers.held_out]
    assert buyers.repeat_probability.between(0, 1).all()
    assert area_under_curve(holdout.bought_again, holdout.repeat_probability) >= 0.75


def test_spending_forecast_beats_median_baseline(fact, folder):
    result_df = spending_forecasts(fact)
    expected_sql = OUTCOMES_SQL.format(
        outcome="round(sum(if(later, usd_amount, 0)), 2) AS actual_usd"
    )
    assert_matches_sql(result_df.drop("predicted_usd"), expected_sql, folder)
    buyers = result_df.toPandas()
    holdout = buyers[buyers.held_out]
    train_median = buyers[~buyers.held_out].actual_usd.median()
    assert np.isfinite(buyers.predicted_usd).all() and (buyers.predicted_usd >= 0).all()
    mae = (holdout.actual_usd - holdout.predicted_usd).abs().mean()
    assert mae < (holdout.actual_usd - train_median).abs().mean()


def test_buyer_outlook_passes_180_day_backtest(fact):
    cutoff = fact.agg(F.max("order_date")).first()[0] - timedelta(180)
    forecast_df = buyer_outlook(fact.where(F.col("order_date") <= cutoff))
    buyers = forecast_df.join(
        build_buyer_histories(fact), "customer_id", "full"
    ).toPandas()
    assert not buyers.isna().any(axis=None)
    assert area_under_curve(buyers.bought_again, buyers.repeat_probability) >= 0.75
    mae = (buyers.actual_usd - buyers.predicted_usd).abs().mean()
    assert mae < (buyers.actual_usd - buyers.actual_usd.median()).abs().mean()


def test_cancellation_model_meets_auc_threshold(fact, folder):
    result_df = cancellation_risks(fact)
    expected_sql = """
    SELECT order_id,
           if(status = 'PENDING', 'pending', if(order_id % 5 = 0, 'test', 'train')) AS subset,
           nullif(status, 'PENDING') = 'CANCELLED' AS cancelled
    FROM fct_orders WHERE status IN ('COMPLETED', 'CANCELLED', 'PENDING')
    """
    assert_matches_sql(result_df.drop("cancel_probability"), expected_sql, folder)
    orders = result_df.toPandas()
    holdout = orders[orders.subset == "test"]
    assert orders.cancel_probability.between(0, 1).all()
    assert area_under_curve(holdout.cancelled, holdout.cancel_probability) >= 0.63


def test_segments_are_compact_and_converged(fact, folder):
    result_df = segment_buyers(fact)
    expected_sql = """
    SELECT customer_id,
           CAST((SELECT max(order_date) FROM fct_orders) - max(order_date) AS INT) AS recency_days,
           count(*) AS completed_orders, round(sum(usd_amount), 2) AS value_usd
    FROM fct_orders WHERE status = 'COMPLETED' AND usd_amount > 0 GROUP BY customer_id
    """
    assert_matches_sql(result_df.drop("segment"), expected_sql, folder)
    buyers = result_df.toPandas()
    log_features = np.log1p(buyers[list(RFM_COLUMNS)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    squared_dists = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_dists[buyers.index, buyers.segment].sum() <= 0.35 * scaled_features.size
    )
    assert (squared_dists.argmin(axis=1) == buyers.segment).mean() >= 0.95


def test_holdout_labels_do_not_leak_into_predictions(spark, data_root):
    df = Inputs(spark, data_root / "sf0.01").read(FCT_ORDERS)
    cutoff = df.agg(F.max("order_date")).first()[0] - timedelta(180)
    is_holdout_after_cutoff = (F.col("customer_id") % 5 == 0) & (
        F.col("order_date") > cutoff
    )
    for model, mask in (
        (spending_forecasts, is_holdout_after_cutoff),
        (repeat_probabilities, is_holdout_after_cutoff),
        (
            cancellation_risks,
            (F.col("order_id") % 5 == 0) & (F.col("status") == "COMPLETED"),
        ),
    ):
        altered_df = df.withColumn(
            "status", F.when(mask, "CANCELLED").otherwise(F.col("status"))
        )
        before, after = rows_of(model(df)), rows_of(model(altered_df))
        assert [row[-2] for row in before] != [row[-2] for row in after]
        assert [row[-1] for row in before] == pytest.approx([row[-1] for row in after])


def test_models_score_tiny_and_single_class_datasets(spark):
    orders = [
        order(1, usd=-2.0),
        order(2, 2),
        order(3, 2, order_date=DAY + timedelta(200)),
    ]
    orders += [
        order(4, 5),
        order(6, 6),
        order(7, usd=0.0, currency="XTS", status="PENDING"),
    ]
    fact_df = make_df(spark, FCT_ORDERS, orders)
    assert all(0 <= row[-1] <= 1 for row in rows_of(repeat_probabilities(fact_df)))
    assert all(0 <= row[-1] < 1e6 for row in rows_of(spending_forecasts(fact_df)))
    assert all(0 <= row[-1] <= 1 for row in rows_of(cancellation_risks(fact_df)))
    segments = dict(rows_of(segment_buyers(fact_df), "customer_id", "segment"))
    assert segments[5] == segments[6] != segments[2]


def test_fit_probability_handles_small_magnitude_features(spark):
    df = spark.range(200).select(
        (F.col("id") / 10_000).alias("x"), (F.col("id") > 99).alias("y")
    )
    probability = fit_probability(df, [F.col("x")], F.col("y"))
    assert df.where((probability > 0.5) != F.col("y")).isEmpty()


def test_fit_raises_when_not_converged(spark, data_root):
    fact_df = Inputs(spark, data_root / "sf0.01").read(FCT_ORDERS)
    with pytest.raises(NotConvergedError):
        segment_buyers(fact_df, max_iterations=1)
    with pytest.raises(NotConvergedError):
        fit_probability(
            fact_df, [F.col("usd_amount")], F.col("usd_amount") > 50, max_iterations=1
        )
