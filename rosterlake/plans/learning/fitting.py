"""Linear models fitted with MLlib and applied as plain column expressions.

A model is fitted on any non-empty training set. The L2 penalty corresponds to a fixed prior, so
regularisation is strong for small training sets and weakens as they grow.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit, percentile_approx

_RIDGE = 0.001
_REWEIGHT_ITERATIONS = 3

# Cauchy loss scale: an example has half weight at this multiple of the median absolute error.
_CAUCHY_SCALE = 3.5


def fit_linear(
    examples: DataFrame, features: Mapping[str, str], label: str, fallback: Column
) -> Column:
    """Fit a least-squares model on named SQL features and return its prediction of ``label``.

    Returns ``fallback`` only if ``examples`` is empty. Examples may include a ``weight`` column.
    """
    if not (num_examples := examples.count()):
        return fallback
    regression = LinearRegression(
        regParam=_compute_reg_param(num_examples), solver="normal", weightCol="weight"
    )
    return _build_linear_predictor(
        regression.fit(_build_training_data(examples, features, label)), features
    )


def fit_robust_linear(
    examples: DataFrame,
    features: Mapping[str, str],
    label: str,
    initial_prediction: Column,
) -> Column:
    """Fit like ``fit_linear``, using the Cauchy loss to downweight outliers.

    Uses iteratively reweighted least squares: each example is weighted by its residual from the
    previous iteration, starting from ``initial_prediction``.
    """
    prediction = initial_prediction
    for _ in range(_REWEIGHT_ITERATIONS):
        error = F.abs(expr(label) - prediction)
        median_error = examples.agg(percentile_approx(error, 0.5)).first()[0] or 1e-6
        weight = 1 / (1 + (error / (_CAUCHY_SCALE * median_error)) ** 2)
        prediction = fit_linear(
            examples.withColumn("weight", weight), features, label, prediction
        )
    return prediction


def fit_logistic(
    examples: DataFrame, features: Mapping[str, str], label: str, fallback: Column
) -> Column:
    """Fit a logistic model on named SQL features and return the probability that ``label`` is true.

    Returns the observed rate if only one class is present, or ``fallback`` if there are no examples.
    """
    training_data = _build_training_data(examples, features, label)
    num_examples, positive_rate = training_data.selectExpr(
        "count(*)", "avg(label)"
    ).first()
    if not num_examples:
        return fallback
    if positive_rate in (0, 1):
        return lit(positive_rate)
    model = LogisticRegression(regParam=_compute_reg_param(num_examples), tol=1e-5).fit(
        training_data
    )
    return 1 / (1 + exp(-_build_linear_predictor(model, features)))


def _compute_reg_param(examples: int) -> float:
    return _RIDGE + 1 / examples


def _build_training_data(
    examples: DataFrame, features: Mapping[str, str], label: str
) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in features.values())
    vector = array_to_vector(expr(f"array({features_sql})"))
    weight = "weight" if "weight" in examples.columns else lit(1.0).alias("weight")
    return examples.select(
        vector.alias("features"), expr(f"double({label}) AS label"), weight
    )


def _build_linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Mapping[str, str]
) -> Column:
    terms = zip([model.intercept, *model.coefficients], ["1", *features.values()])
    return expr(" + ".join(f"{coef:.17e} * ({feature})" for coef, feature in terms))
