"""Shared helpers for supervised models: the train/test split and generalised linear model fitting."""

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import cached

# Ids divisible by this number form the test set. These rows are scored but never used for training.
HOLD_OUT_EVERY = 5

_RIDGE_PENALTY = 1e-3
_PROBABILITY_EPSILON = 1e-6


def role(id_col: str) -> Column:
    """Assign each row to train or test by its id, so that the split is deterministic."""
    return F.when(F.col(id_col) % HOLD_OUT_EVERY == 0, "test").otherwise("train")


def clip_probability(prediction_col: str) -> Column:
    """Clip a predicted probability to lie strictly between 0 and 1."""
    return F.least(
        F.greatest(prediction_col, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )


def fit_linear_model(examples: DataFrame, label_col: str, family: str) -> Transformer:
    """Fit a GLM of `label_col` on `features`. The returned transformer adds the expected label as `prediction`.

    Iteratively reweighted least squares needs about ten passes over the data, versus a hundred for gradient methods.
    Returns a constant predictor if the labels do not vary.
    """
    with cached(
        examples.select("features", F.col(label_col).cast("double").alias("label"))
    ) as train_df:
        min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
        if min_label == max_label:
            return SQLTransformer(
                statement=f"SELECT *, {min_label or 0.0}D AS prediction FROM __THIS__"
            )
        return GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(train_df)
