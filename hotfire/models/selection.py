"""Feature selection and dimensionality reduction, computed from moments already aggregated by Spark."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hotfire.models.evaluation import rank_descending
from hotfire.models.features import TARGET
from hotfire.models.linear import fit_linear
from hotfire.operators.frames import create_local_df
from hotfire.operators.moments import Moments, pool_moments_excluding

MIN_FEATURES = 3

# Values within this tolerance are treated as equal, to allow for floating-point rounding.
TIE_TOLERANCE = 1e-12


def build_correlation_table(
    spark: SparkSession, train_moments: Moments | None, variables: Sequence[str]
) -> DataFrame:
    """Build a table of correlations for every ordered pair of ``variables``, to identify redundant ones."""
    rows = [
        (
            (a, b, train_moments.n, train_moments.correlation(a, b))
            if train_moments
            else (a, b, 0, None)
        )
        for a, b in product(variables, repeat=2)
    ]
    return create_local_df(
        spark, rows, "variable_a string, variable_b string, n bigint, r double"
    )


def compute_f_scores(train_moments: Moments, features: Sequence[str]) -> list[float]:
    """Compute each feature's univariate regression F statistic: 0 if constant, infinite for a perfect fit."""
    r2_scores = [
        (train_moments.correlation(feature, TARGET) or 0.0) ** 2 for feature in features
    ]
    return [
        r2 / (1 - r2) * (train_moments.n - 2) if 1 - r2 > TIE_TOLERANCE else math.inf
        for r2 in r2_scores
    ]


def build_f_score_table(
    spark: SparkSession, train_moments: Moments | None, features: Sequence[str]
) -> DataFrame:
    """Rank features by F score. Infinite scores become null; fewer than three training rows give an empty table."""
    rows = []
    if train_moments and train_moments.n >= 3:
        scores = compute_f_scores(train_moments, features)
        for name, f_score, rank in zip(
            features, scores, rank_descending(scores), strict=True
        ):
            rows.append(
                (
                    name,
                    train_moments.correlation(name, TARGET),
                    f_score if f_score < math.inf else None,
                    rank,
                )
            )
    return create_local_df(
        spark, rows, "feature string, r double, f_score double, rank_no int"
    )


def select_top_features(
    features: Sequence[str], scores: Sequence[float], k: int
) -> tuple[str, ...]:
    """Return the ``k`` highest-scoring features in their original order."""
    return tuple(
        feature
        for feature, rank in zip(features, rank_descending(scores), strict=True)
        if rank <= k
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal axes of the scaled features, as columns, and their explained variance ratios, in descending order."""

    axes: np.ndarray
    ratios: np.ndarray

    @classmethod
    def of(
        cls, train_moments: Moments, features: Sequence[str]
    ) -> "PrincipalComponents":
        """Run PCA on ``features``. The result has no components if all features are constant."""
        moments = train_moments.select(features)
        eigvals, eigvecs = np.linalg.eigh(
            moments.comoment / np.outer(moments.scale, moments.scale)
        )
        eigvals = eigvals[::-1].clip(min=0)
        eigvecs = eigvecs[:, ::-1]
        if not eigvals.any():
            return cls(eigvecs[:, :0], eigvals[:0])
        return cls(eigvecs, eigvals / eigvals.sum())

    @property
    def cumulative(self) -> np.ndarray:
        """The cumulative explained variance ratios."""
        return self.ratios.cumsum().clip(max=1)

    def count_exceeding(self, threshold: float) -> int:
        """Return the number of components needed for the cumulative variance ratio to strictly exceed ``threshold``."""
        return min(
            len(self.ratios),
            int(np.searchsorted(self.cumulative, threshold, side="right")) + 1,
        )


def build_explained_variance_table(
    spark: SparkSession, moments: Moments | None, features: Sequence[str]
) -> DataFrame:
    """Build the explained variance table, flagging the first components to reach a cumulative 95% and 99%."""
    rows = []
    if moments:
        components = PrincipalComponents.of(moments, features)
        first_95, first_99 = np.searchsorted(components.cumulative, [0.95, 0.99])
        for i, ratios in enumerate(
            zip(components.ratios, components.cumulative, strict=True)
        ):
            rows.append((i + 1, *ratios, i == first_95, i == first_99))
    return create_local_df(
        spark,
        rows,
        "component int, variance_ratio double, cumulative_ratio double, first_95 boolean, first_99 boolean",
    )


def compute_information_criteria(
    n: int, squared_error: float, n_features: int
) -> tuple[float | None, float | None]:
    """Compute the AIC and BIC of a linear model with an intercept. Both are ``None`` for a perfect fit."""
    if squared_error == 0:
        return None, None
    likelihood_term = n * math.log(squared_error / n)
    n_params = n_features + 1
    return likelihood_term + 2 * n_params, likelihood_term + n_params * math.log(n)


class EliminationStep(NamedTuple):
    """A backward elimination step: the removed feature, the remaining features and their loss."""

    removed: str | None
    features: tuple[str, ...]
    loss: float


def select_lowest_loss(steps: Sequence[EliminationStep]) -> EliminationStep:
    """Return the first step whose loss is within ``TIE_TOLERANCE`` of the minimum."""
    min_loss = min(step.loss for step in steps)
    return next(
        step
        for step in steps
        if math.isclose(step.loss, min_loss, rel_tol=TIE_TOLERANCE)
    )


def eliminate_features(
    features: Sequence[str], loss: Callable[[tuple[str, ...]], float]
) -> Iterator[EliminationStep]:
    """Yield backward elimination steps from all features down to ``MIN_FEATURES``, minimising ``loss`` at each."""
    step = EliminationStep(None, tuple(features), loss(tuple(features)))
    yield step
    while len(step.features) > MIN_FEATURES:
        subsets = {
            removed: tuple(name for name in step.features if name != removed)
            for removed in step.features
        }
        step = select_lowest_loss(
            [
                EliminationStep(name, subset, loss(subset))
                for name, subset in subsets.items()
            ]
        )
        yield step


def eliminate_by_holdout_rmse(
    train: Moments, holdout: Moments, features: Sequence[str]
) -> list[EliminationStep]:
    """Return the full backward elimination path, scored by ridge RMSE on the holdout set."""
    return list(
        eliminate_features(
            features, lambda subset: fit_linear(train, subset).rmse(holdout)
        )
    )


def eliminate_by_cv_rmse(
    folds: Mapping[int, Moments], features: Sequence[str]
) -> list[EliminationStep]:
    """Return the full backward elimination path, scored by mean cross-validated ridge RMSE."""
    cv_splits = [
        (pool_moments_excluding(folds, fold), holdout)
        for fold, holdout in folds.items()
    ]

    def cv_rmse(subset: tuple[str, ...]) -> float:
        return fmean(
            fit_linear(train, subset).rmse(holdout) for train, holdout in cv_splits
        )

    return list(eliminate_features(features, cv_rmse))


def select_best_step(path: Sequence[EliminationStep]) -> EliminationStep:
    """Return the step with the lowest loss, breaking ties in favour of fewer features."""
    return select_lowest_loss(path[::-1])


def eliminate_by_bic(train: Moments, features: Sequence[str]) -> list[EliminationStep]:
    """Return the backward elimination path, stopping when BIC on the training data no longer decreases."""

    def bic(subset: tuple[str, ...]) -> float | None:
        return compute_information_criteria(
            train.n, fit_linear(train, subset).squared_error(train), len(subset)
        )[1]

    path = []
    for step in eliminate_features(features, bic):
        if step.loss is None or (path and step.loss >= path[-1].loss):
            break
        path.append(step)
    return path


def build_elimination_table(
    spark: SparkSession, path: Sequence[EliminationStep], loss_col: str
) -> DataFrame:
    """Build a table with one row per elimination step, flagging the ``best`` step."""
    rows = [
        (i, len(step.features), *step, step is select_best_step(path))
        for i, step in enumerate(path)
    ]
    schema = f"step int, n_features int, removed string, features array<string>, {loss_col} double, best boolean"
    return create_local_df(spark, rows, schema)
