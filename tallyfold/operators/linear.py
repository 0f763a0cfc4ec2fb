"""Linear models fitted with Spark ML and stored as small weights tables.

A weights table is human-readable, can be published like any other table, and allows scoring with
a plain column expression.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tallyfold.runtime.literals import create_literal_df
from tallyfold.runtime.scratch import Interim

WEIGHTS_SCHEMA = "feature STRING, weight DOUBLE"
INTERCEPT = "intercept"

# Floating-point sums vary with task completion order. Rounding keeps the weights reproducible.
_DECIMALS = 6


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> DataFrame:
    """Fit a ridge regression on a numeric `label` in a single pass over the training data."""
    estimator = LinearRegression(labelCol=label, regParam=penalty, solver="normal")
    return _fit(estimator, train_df.select(*features, label), features)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> DataFrame:
    """Fit a logistic regression on a boolean `label`, collapsing duplicates into weighted rows."""
    weighted_df = train_df.groupBy(
        *features, col(label).cast("double").alias(label)
    ).count()
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=penalty, family="binomial", tol=1e-4
    )
    return _fit(estimator, weighted_df, features)


def linear_score(weights: DataFrame) -> Column:
    """Return the model's intercept plus the weighted sum of a row's feature columns."""
    terms = sorted(weights.collect())
    return sum(w * (lit(1.0) if name == INTERCEPT else col(name)) for name, w in terms)


def logistic_score(weights: DataFrame) -> Column:
    """Return the positive-class probability, given weights from `fit_logistic`."""
    return 1 / (1 + exp(-linear_score(weights)))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Fit `estimator` and return its weights table. All weights are 0 if `train_df` is empty."""
    names = [INTERCEPT, *features]
    coeffs = [0.0] * len(names)
    with Interim(train_df.sparkSession) as interim:
        materialized_df = interim.hold(train_df)
        if not materialized_df.isEmpty():
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            model = estimator.fit(assembler.transform(materialized_df))
            coeffs = [model.intercept, *model.coefficients.toArray().tolist()]
    weights = [
        (name, round(weight, _DECIMALS))
        for name, weight in zip(names, coeffs, strict=True)
    ]
    return create_literal_df(train_df.sparkSession, weights, WEIGHTS_SCHEMA)
