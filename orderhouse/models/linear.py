"""Linear models fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.errors import NotConvergedError
from orderhouse.scratch import ScratchDir

# Hold out every fifth id from training to evaluate models on unseen rows.
HOLD_OUT_EVERY = 5
# L2 penalty that barely affects the fit but keeps tiny or collinear samples solvable.
_RIDGE = 1e-4


def is_held_out(id_col: Column) -> Column:
    return id_col % HOLD_OUT_EVERY == 0


def fit_probability(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    max_iterations: int = 200,
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    Trains on the exact features of all rows. Falls back to a smoothed base rate if there are fewer
    than two classes. Raises ``NotConvergedError`` if the fit reaches ``max_iterations``.
    """
    with ScratchDir(train_df.sparkSession) as scratch:
        examples_df = scratch.store(_build_examples(train_df, features, label))
        label_counts = dict(examples_df.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return F.lit(
                (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
            )
        estimator = LogisticRegression(
            regParam=_RIDGE, maxIter=max_iterations, tol=1e-4
        )
        model = estimator.fit(_with_feature_vector(examples_df))
    if model.summary.totalIterations >= max_iterations:
        raise NotConvergedError("Logistic regression", max_iterations)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_mean(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> tuple[Column, float]:
    """Fit a linear regression and return the prediction of ``label`` and the training RMSE."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0), 0.0
    estimator = LinearRegression(regParam=_RIDGE, solver="normal")
    model = estimator.fit(
        _with_feature_vector(_build_examples(train_df, features, label))
    )
    return _linear_predictor(model, features), model.summary.rootMeanSquaredError


def _build_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    feature_cols = (feature.alias(f"x{n}") for n, feature in enumerate(features))
    return df.select(*feature_cols, label.cast("double").alias("label"))


def _with_feature_vector(examples_df: DataFrame) -> DataFrame:
    feature_cols = [name for name in examples_df.columns if name.startswith("x")]
    return examples_df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def _linear_predictor(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    return sum(
        (x * weight for x, weight in zip(features, weights)), F.lit(model.intercept)
    )
