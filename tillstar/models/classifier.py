"""Logistic regression and evaluation metrics shared by the binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Just enough to keep coefficients finite when a feature is constant or separates the classes.
L2_PENALTY = 1e-4

# Probabilities are rounded to this many decimals to bound the number of points on the ROC curve.
CURVE_DECIMALS = 4


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], outcome: str
) -> Column:
    """Fit the probability of the boolean `outcome` and return it as an expression of `features`.

    Uses iteratively reweighted least squares (IRLS), which needs only a few passes over the data.
    If either class is missing from the training data, returns the Laplace-smoothed positive rate.
    """
    n_rows, n_positives = train_df.agg(F.count("*"), F.count_if(outcome)).first()
    if n_positives in (0, n_rows):
        return F.lit((n_positives + 1) / (n_rows + 2))
    examples = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(outcome).cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=L2_PENALTY, tol=1e-3
    ).fit(examples)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def classifier_quality(predictions: DataFrame, outcome: str) -> DataFrame:
    """Return one row with the row count, ROC AUC, mean `probability` and actual positive rate."""
    score_bins = predictions.groupBy(
        F.round("probability", CURVE_DECIMALS).alias("level")
    ).agg(
        F.count_if(F.col(outcome)).alias("yes"),
        F.count_if(~F.col(outcome)).alias("no"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("level")) - F.col("no") / 2
    n_rows = F.sum("yes") + F.sum("no")
    n_pairs = F.sum("yes").cast("double") * F.sum("no")
    return score_bins.withColumn("wins", F.col("yes") * negatives_below).agg(
        F.zeroifnull(n_rows).alias("n_rows"),
        F.try_divide(F.sum("wins"), n_pairs).alias("auc"),
        F.try_divide(F.sum("expected"), n_rows).alias("mean_probability"),
        F.try_divide(F.sum("yes"), n_rows).alias("actual_share"),
    )
