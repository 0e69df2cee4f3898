"""Binary classification with logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key_col: str) -> Column:
    """Return whether a row belongs to the 20% holdout set, based on its key."""
    return F.pmod(key_col, F.lit(5)) == 0


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    Features must be numeric and non-null. The result is a constant 0.5 unless the training data
    contains both classes.
    """
    if (
        train_df.agg(F.bool_or(label_col) & ~F.bool_and(label_col)).collect()[0][0]
        is not True
    ):
        return F.lit(0.5)
    examples = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    # Round because the last digits of the coefficients depend on task completion order.
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 6)
