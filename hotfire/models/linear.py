"""Ridge and least-squares regression, solved in closed form from the moments of the training data."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from hotfire.functions.values import double_literal
from hotfire.models.features import TARGET
from hotfire.operators.frames import collect_at_most, with_columns, create_local_df
from hotfire.operators.moments import Moments
from hotfire.session import max_model_terms

INTERCEPT = "intercept"
TERMS_SCHEMA = (
    "feature string, feature_mean double, feature_std double, coefficient double"
)
DEFAULT_ALPHA = 1.0

# Directions whose eigenvalue is below this fraction of the largest are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts ``intercept + sum(coefficient * (feature - mean) / scale)``."""

    features: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def from_terms(cls, terms: Sequence[Row]) -> "LinearModel":
        """Build a model from ``TERMS_SCHEMA`` rows. A standard deviation of 0 is treated as 1."""
        feature_terms = [term for term in terms if term.feature != INTERCEPT]
        return cls(
            tuple(term.feature for term in feature_terms),
            np.array([term.feature_mean for term in feature_terms]),
            np.array([term.feature_std or 1.0 for term in feature_terms]),
            np.array([term.coefficient for term in feature_terms]),
            next(
                (term.coefficient for term in terms if term.feature == INTERCEPT), 0.0
            ),
        )

    @classmethod
    def from_frame(cls, terms_df: DataFrame, features: Sequence[str]) -> "LinearModel":
        """Load a model from a DataFrame produced by ``to_frame``."""
        return cls.from_terms(_sort_terms_by_feature(terms_df.collect(), features))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling statistics and coefficients, with one row per feature and one for the intercept."""
        feature_terms = zip(
            self.features, self.means, self.scales, self.coefficients, strict=True
        )
        return create_local_df(
            spark, [*feature_terms, (INTERCEPT, 0.0, 1.0, self.intercept)], TERMS_SCHEMA
        )

    def parameters(self, features: Sequence[str]) -> dict[str, float]:
        """Return the parameters for ``linear_prediction_expr(features)``. Features not in the model get weight 0."""
        slopes = dict(zip(self.features, self.coefficients / self.scales, strict=True))
        means = dict(zip(self.features, self.means, strict=True))
        return {
            "_intercept": self.intercept,
            **{f"_slope_{name}": slopes.get(name, 0.0) for name in features},
            **{f"_mean_{name}": means.get(name, 0.0) for name in features},
        }

    def importance(self) -> np.ndarray:
        """Return the absolute coefficients, which are comparable because the features are scaled."""
        return np.abs(self.coefficients)

    def squared_error(self, eval_moments: Moments, target: str = TARGET) -> float:
        """Compute the sum of squared errors on the data summarised by ``eval_moments``."""
        moments = eval_moments.select([*self.features, target])
        weights = np.append(-self.coefficients / self.scales, 1.0)
        bias = weights @ (moments.mean - np.append(self.means, self.intercept))
        return (
            max(0.0, float(weights @ moments.comoment @ weights))
            + moments.n * float(bias) ** 2
        )

    def rmse(self, eval_moments: Moments) -> float:
        """Compute the root mean squared error on the data summarised by ``eval_moments``."""
        return (self.squared_error(eval_moments) / eval_moments.n) ** 0.5


EMPTY_MODEL = LinearModel.from_terms([])


def linear_prediction_expr(features: Sequence[str]) -> str:
    """Build a SQL prediction expression over the feature columns and the ``LinearModel.parameters`` columns.

    Passing the parameters as columns keeps the generated code small regardless of how many models are scored.
    """
    return " + ".join(
        [
            "_intercept",
            *(f"_slope_{name} * ({name} - _mean_{name})" for name in features),
        ]
    )


def fit_linear(
    train_moments: Moments,
    features: Sequence[str],
    alpha: float = DEFAULT_ALPHA,
    *,
    target: str = TARGET,
    scales: np.ndarray | None = None,
    directions: np.ndarray | None = None,
) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared coefficients.

    The intercept is not penalised. If ``alpha`` is 0 and features are collinear, the minimum-norm solution is used.
    Features are scaled by their standard deviation in ``train_moments`` unless ``scales`` is given. ``directions``
    restricts the model to the span of its orthonormal columns, such as principal components.
    """
    if alpha < 0:
        raise ValueError(f"The penalty must not be negative, but is {alpha}.")
    moments = train_moments.select([*features, target])
    scales = moments.scale[:-1] if scales is None else scales
    if directions is None:
        directions = np.eye(len(features))[:, moments.low[:-1] < moments.high[:-1]]
    projection = directions / scales[:, None]
    gram = projection.T @ moments.comoment[:-1, :-1] @ projection
    xty = projection.T @ moments.comoment[:-1, -1]

    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = (
        eigvals > COLLINEARITY_TOLERANCE * eigvals.max(initial=0)
        if alpha == 0
        else eigvals > 0
    )
    weights = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ xty / (eigvals[nonzero] + alpha)
    )
    return LinearModel(
        tuple(features),
        moments.mean[:-1],
        scales,
        directions @ weights,
        float(moments.mean[-1]),
    )


def standardize(df: DataFrame, scaler: Moments) -> DataFrame:
    """Replace each of the scaler's columns with its z-score."""
    stats = zip(scaler.columns, scaler.mean, scaler.scale, strict=True)
    return with_columns(
        df,
        {
            name: f"({name} - {double_literal(mean)}) / {double_literal(scale)}"
            for name, mean, scale in stats
        },
    )


def build_scaler_table(spark: SparkSession, scaler: Moments) -> DataFrame:
    """Build a table of the means and standard deviations used by ``standardize``."""
    rows = zip(scaler.columns, scaler.mean, scaler.scale, strict=True)
    return create_local_df(
        spark, rows, "feature string, feature_mean double, feature_std double"
    )


def models_from_terms(
    terms_df: DataFrame, features: Sequence[str]
) -> dict[str, LinearModel]:
    """Load one model per ``model_name`` from a table of terms. Terms for unknown features are ignored."""
    by_model = defaultdict(list)
    for term in collect_at_most(
        terms_df, max_model_terms(terms_df.sparkSession), "saved model terms"
    ):
        by_model[term.model_name].append(term)
    return {
        name: LinearModel.from_terms(_sort_terms_by_feature(by_model[name], features))
        for name in sorted(by_model)
    }


def _sort_terms_by_feature(terms: Sequence[Row], features: Sequence[str]) -> list[Row]:
    by_feature = {term.feature: term for term in terms}
    return [by_feature[name] for name in (*features, INTERCEPT) if name in by_feature]
