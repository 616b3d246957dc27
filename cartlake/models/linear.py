"""Helpers for fitting MLlib linear models and applying them as column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.workspace import materialize, release


def fit_linear_predictor(
    estimator: Estimator,
    examples: DataFrame,
    label_col: str,
    features: Sequence[Column],
) -> Column | None:
    """Fit a linear predictor. Return None if `examples` is empty, or the label or all features are constant.

    The ridge penalty has the weight of one example, so it stabilizes small samples and fades on large ones.
    """
    feature_exprs = {
        f"x{index}": feature.cast("double") for index, feature in enumerate(features)
    }
    training_data = materialize(
        examples.select(F.col(label_col).cast("double"), *feature_exprs.values()).toDF(
            "label", *feature_exprs
        )
    )
    variation_checks = (
        f"min({name}) < max({name}) AS {name}" for name in training_data.columns
    )
    stats = training_data.selectExpr("count(*) AS examples", *variation_checks).first()
    # Drop constant features: the solver would give them arbitrary weights due to rounding error.
    varying_features = [name for name in feature_exprs if stats[name]]
    predictor = None
    if varying_features and stats.label:
        vectors = training_data.withColumn(
            "features", array_to_vector(F.array(varying_features))
        )
        model = estimator.setRegParam(1 / stats.examples).fit(vectors)
        terms = (
            feature_exprs[name] * float(weight)
            for name, weight in zip(varying_features, model.coefficients.toArray())
        )
        predictor = sum(terms, F.lit(model.intercept))
    release(training_data)
    return predictor


def fit_logistic_probability(
    examples: DataFrame,
    label_col: str,
    features: Sequence[Column],
    fallback_log_odds: Column,
) -> Column:
    """Fit a logistic regression and return its probability column, using `fallback_log_odds` if no fit is possible."""
    log_odds = fit_linear_predictor(
        GeneralizedLinearRegression(family="binomial", tol=1e-4),
        examples,
        label_col,
        features,
    )
    return 1 / (1 + F.exp(-(fallback_log_odds if log_odds is None else log_odds)))
