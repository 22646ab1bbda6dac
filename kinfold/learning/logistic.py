"""Logistic regression with the model held in a small DataFrame, so it can be stored like any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.session import create_small_dataframe


def fit_logistic(
    training_df: DataFrame, features: Sequence[str], **options: object
) -> DataFrame:
    """Fit `label` on `features`. Returns (`feature`, `weight`) rows; a null `feature` is the intercept."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(**options).fit(assembler.transform(training_df))
    weights = [(None, model.intercept), *zip(features, map(float, model.coefficients))]
    return create_small_dataframe(
        training_df.sparkSession, weights, "feature string, weight double"
    )


def predict_probability(model: DataFrame) -> Column:
    """Return the predicted probability as an expression over the feature columns."""
    weights = dict(model.collect())
    intercept = F.lit(weights.pop(None))
    return 1 / (
        1
        + F.exp(
            -sum((weights[name] * F.col(name) for name in sorted(weights)), intercept)
        )
    )
