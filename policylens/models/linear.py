"""Linear and logistic models: fitted by Spark ML, saved as weights, scored as column expressions."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    trim,
    upper,
    when,
)

from policylens.runtime import cached
from policylens.sources.store import Store

Features = Mapping[str, Column]

LABEL = "label"
SCORES = "scores"

# L2 regularization strength as an equivalent number of rows, so it only affects small samples.
_REGULARIZATION_ROWS = 2.0
# Round the weights so that scores don't depend on floating-point summation order.
_WEIGHT_DECIMALS = 6


def scale_feature(
    value: Column | str, center: float, scale: float, limit: float = 4.0
) -> Column:
    """Center and scale a value, clipping to +/-`limit` to guard against bad data. Null becomes 0."""
    numeric = (col(value) if isinstance(value, str) else value).cast("double")
    scaled = coalesce((numeric - center) / scale, lit(0.0))
    return greatest(lit(-limit), least(lit(limit), scaled))


def indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def one_hot(column: str, categories: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a column after trimming and uppercasing. Unknown values become all zeros."""
    normalized = upper(trim(column))
    return {
        f"{column}={category}": indicator(normalized == category)
        for category in categories
    }


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]
    training_rows: int

    def score(self, features: Features) -> Column:
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self, features: Features) -> Column:
        return 1 / (1 + exp(-self.score(features)))


def fit_logistic(df: DataFrame, label: Column, features: Features) -> LinearModel:
    """Fit a logistic regression on a 0/1 label, or only a smoothed intercept if a class is missing.

    With few features, IRLS converges in about five passes, compared with fifty for L-BFGS.
    """
    with cached(_build_training_data(df, label, features)) as train_df:
        count, positives = train_df.agg(F.count("*"), count_if(col(LABEL) == 1)).first()
        if positives in (0, count):
            return LinearModel(
                math.log((positives + 1) / (count - positives + 1)), {}, count
            )
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=_REGULARIZATION_ROWS / min(positives, count - positives),
            tol=1e-4,
        )
        return _to_linear_model(estimator.fit(train_df), features, count)


def fit_linear(
    df: DataFrame, label: Column, features: Features, fallback: float
) -> LinearModel:
    """Fit a least squares regression. With empty input, the model always predicts `fallback`."""
    with cached(_build_training_data(df, label, features)) as train_df:
        count, min_label, max_label = train_df.agg(
            F.count("*"), F.min(LABEL), F.max(LABEL)
        ).first()
        if min_label == max_label:
            return LinearModel(min_label if count else fallback, {}, count)
        estimator = LinearRegression(
            regParam=_REGULARIZATION_ROWS / count, solver="normal"
        )
        return _to_linear_model(estimator.fit(train_df), features, count)


def _build_training_data(df: DataFrame, label: Column, features: Features) -> DataFrame:
    vector = array_to_vector(array(*features.values()))
    return df.select(label.cast("double").alias(LABEL), vector.alias("features"))


def _to_linear_model(spark_model, features: Features, count: int) -> LinearModel:
    weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in spark_model.coefficients.toArray()
    )
    intercept = round(spark_model.intercept, _WEIGHT_DECIMALS)
    return LinearModel(intercept, dict(zip(features, weights, strict=True)), count)


def save_run(
    store: Store,
    model: LinearModel,
    scores: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Save a model, its scores and the metrics from `evaluate(scores)`, and return the scores."""
    staged = store.stage(SCORES, scores)
    metrics = evaluate(store.read(staged)).first().asDict()
    store.commit({SCORES: staged}, model=asdict(model), quality=metrics)
    return store[SCORES]


def load_model(store: Store) -> LinearModel:
    if "model" not in store.state:
        raise FileNotFoundError(f"{store.folder.uri} holds no trained model")
    return LinearModel(**store.state["model"])


def load_metrics(store: Store) -> dict[str, float | None]:
    return store.state["quality"]
