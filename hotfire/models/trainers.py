"""Trainers for the four model types. Each holds its hyperparameters and provides a ``fit`` method."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from hotfire.errors import EmptySplitError
from hotfire.models.features import ROW_KEY, STANDARD_SPEC, TARGET, FeatureSpec
from hotfire.models.linear import DEFAULT_ALPHA, LinearModel, fit_linear
from hotfire.models.trees.binned import DEFAULT_BINS, BinnedRows
from hotfire.models.trees.boosting import Learner, TreeSettings, boost
from hotfire.models.trees.ensemble import TreeEnsemble
from hotfire.models.trees.forest import grow_forest
from hotfire.operators.moments import Moments, compute_moments
from hotfire.operators.sampling import sample_rows, sample_share
from hotfire.operators.staging import stage_table
from hotfire.schema import SEED

# Early stopping holds out one row in ten and stops after ten trees without improvement.
HOLD_OUT_ONE_IN, PATIENCE = 10, 10

Model = LinearModel | TreeEnsemble


@dataclass(frozen=True)
class FeatureSet:
    """The feature rows of one dataset split."""

    rows: DataFrame
    spec: FeatureSpec = STANDARD_SPEC

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in order."""
        return self.spec.names

    @cached_property
    def moments(self) -> Moments | None:
        """The lazily computed moments of the features and target, or ``None`` if there are no rows."""
        return compute_moments(self.rows, [*self.features, TARGET])

    @cached_property
    def n(self) -> int:
        """The lazily computed row count."""
        return self.rows.count()

    @cached_property
    def _edges(self) -> dict[int, np.ndarray]:
        return {}

    def binned(self, n_bins: int, fold_expr: str) -> BinnedRows:
        """Bin the staged rows and assign folds with the SQL ``fold_expr``. Bin edges are cached per ``n_bins``."""
        binned = BinnedRows.of(
            self.rows, self.features, n_bins, fold_expr, self._edges.get(n_bins)
        )
        self._edges[n_bins] = binned.edges
        return binned

    def staged(self) -> "FeatureSet":
        """Materialise the rows for multi-pass algorithms such as the tree learners.

        Features are several times larger than the source readings, so recomputing is cheaper for just two passes.
        """
        return FeatureSet(stage_table(self.rows), self.spec)

    def sample(self, size: int | None) -> "FeatureSet":
        """Return a deterministic sample of ``size`` rows, or all rows if ``size`` is ``None``."""
        return (
            self
            if size is None
            else FeatureSet(sample_rows(self.rows, ROW_KEY, size), self.spec).staged()
        )


@dataclass(frozen=True)
class RidgeTrainer:
    """Linear regression on scaled features with L2 regularisation."""

    kind: ClassVar[str] = "ridge"
    iterative: ClassVar[bool] = False
    alpha: float = DEFAULT_ALPHA

    def fit(self, data: FeatureSet) -> LinearModel:
        if data.moments is None:
            raise EmptySplitError("There are no rows to learn from.")
        return fit_linear(data.moments, data.features, self.alpha)


@dataclass(frozen=True)
class LeastSquaresTrainer:
    """Ordinary least-squares regression, without regularisation."""

    kind: ClassVar[str] = "linear"
    iterative: ClassVar[bool] = False

    def fit(self, data: FeatureSet) -> LinearModel:
        return RidgeTrainer(alpha=0).fit(data)


@dataclass(frozen=True)
class RandomForestTrainer:
    """A random forest that averages trees trained on bootstrap samples, considering all features at every split.

    If ``sample_share`` is below 1, the forest is trained on only that fraction of the rows.
    """

    kind: ClassVar[str] = "forest"
    iterative: ClassVar[bool] = True
    trees: int = 100
    max_depth: int = 20
    bins: int = DEFAULT_BINS
    sample_share: float = 1.0
    seed: int = SEED

    def __post_init__(self):
        if min(self.trees, self.max_depth) < 1:
            raise ValueError(f"These settings leave no room for a tree: {self}")

    def fit(self, data: FeatureSet) -> TreeEnsemble:
        fraction = self.sample_share
        train_df = (
            data.rows
            if fraction == 1
            else stage_table(sample_share(data.rows, ROW_KEY, fraction, self.seed))
        )
        return grow_forest(
            BinnedRows.of(train_df, data.features, self.bins),
            self.trees,
            self.max_depth,
            self.seed,
        )


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Gradient-boosted trees with squared error loss and optional early stopping on held-out training rows."""

    kind: ClassVar[str] = "boosting"
    iterative: ClassVar[bool] = True
    settings: TreeSettings = TreeSettings()
    early_stopping: bool = True
    bins: int = DEFAULT_BINS

    def fit(self, data: FeatureSet) -> TreeEnsemble:
        fold_expr = (
            f"int(pmod(xxhash64({', '.join(ROW_KEY)}, {SEED}), {HOLD_OUT_ONE_IN}))"
        )
        binned = data.binned(self.bins, fold_expr)
        # Skip early stopping if the holdout fold would leave no training rows.
        use_holdout = (
            self.early_stopping and not data.rows.filter(f"{fold_expr} != 0").isEmpty()
        )
        [fitted] = boost(
            binned,
            [
                (
                    Learner(self.settings, 0, PATIENCE)
                    if use_holdout
                    else Learner(self.settings)
                )
            ],
        )
        return fitted.ensemble(binned)


Trainer = (
    RidgeTrainer | LeastSquaresTrainer | RandomForestTrainer | GradientBoostingTrainer
)
