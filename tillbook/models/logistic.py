"""Logistic regression with a Gaussian prior (L2 penalty), shared by the predictive models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round fitted parameters so that results do not depend on floating-point summation order.
DECIMAL_PLACES = 6


def fit_logistic(
    training_data: DataFrame, total_weight: float, mean_label: float, prior_std: float
) -> tuple[float, list[float]]:
    """Regress ``label`` (from 0 to 1) on ``features`` and return the intercept and coefficients.

    Rows are weighted by ``weight``. ``total_weight`` is the sum of the weights, and ``mean_label``
    is the weighted mean label, which must be strictly between 0 and 1.

    ``prior_std`` is the standard deviation of a zero-mean prior on the coefficients. It shrinks
    those supported by few rows, and its effect fades as the data grows. Fitting takes a few passes.
    """
    fisher_information = total_weight * mean_label * (1 - mean_label)
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / (fisher_information * prior_std**2),
    )
    cached = training_data.select("features", "label", "weight").persist()
    try:
        model = estimator.fit(cached)
    finally:
        cached.unpersist()
    return (
        round(model.intercept, DECIMAL_PLACES),
        model.coefficients.toArray().round(DECIMAL_PLACES).tolist(),
    )


def fit_sparse_logistic(
    training_data: DataFrame, total_weight: float, prior_std: float
) -> tuple[float, list[float]]:
    """Like ``fit_logistic``, but handles any number of sparse features in more passes (L-BFGS)."""
    binary_labels_expr = (
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (total_weight * prior_std**2),
        standardization=False,
        tol=1e-7,
    )
    model = estimator.fit(
        training_data.selectExpr("features", binary_labels_expr).filter("weight > 0")
    )
    return (
        round(model.intercept, DECIMAL_PLACES),
        model.coefficients.toArray().round(DECIMAL_PLACES).tolist(),
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
