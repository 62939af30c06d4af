"""K-means segmentation of buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.errors import NotConvergedError
from orderhouse.reports.lifetime_value import latest_order_date
from orderhouse.reports.rankings import compute_rfm_metrics
from orderhouse.scratch import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "completed_orders", "value_usd")


def segment_buyers(
    fact: DataFrame, num_segments: int = NUM_SEGMENTS, max_iterations: int = 300
) -> DataFrame:
    """Return each paying buyer's RFM metrics and segment.

    The metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    Raises ``NotConvergedError`` if the fit reaches ``max_iterations``.
    """
    paid_df = fact.filter(F.col("usd_amount") > 0)
    buyers_df = materialize(compute_rfm_metrics(paid_df, latest_order_date(fact)))
    log_metrics = [F.log1p(name) for name in RFM_COLUMNS]
    stat_exprs = [
        F.struct(F.avg(metric), F.stddev_pop(metric)) for metric in log_metrics
    ]
    stats = buyers_df.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return buyers_df.withColumn("segment", F.lit(0))

    scaled_features = [
        (metric - mean) / stddev if stddev else F.lit(0.0)
        for metric, (mean, stddev) in zip(log_metrics, stats)
    ]
    features_df = buyers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The default block solver fails when there are fewer distinct points than segments.
    estimator = KMeans(
        k=num_segments,
        seed=0,
        maxIter=max_iterations,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    model = estimator.fit(features_df)
    if model.summary.numIter >= max_iterations:
        raise NotConvergedError("K-means", max_iterations)
    return model.transform(features_df).drop("features")
