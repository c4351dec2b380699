"""Single-machine reference implementations of the models, fitted directly on rows rather than on moments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from hotfire.models.features import STANDARD_SPEC

FEATURES = list(STANDARD_SPEC.names)


def fit_scaler(df: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    """Return column means and population standard deviations, using a scale of 1 for constant columns."""
    return df.mean(), df.std(ddof=0).where(df.nunique() > 1, 1.0)


@dataclass
class LinearFit:
    """A linear model fitted on standardised features."""

    mean: pd.Series
    scale: pd.Series
    coefficients: np.ndarray
    intercept: float

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return (
            self.intercept
            + ((df[self.mean.index] - self.mean) / self.scale).to_numpy()
            @ self.coefficients
        )

    def errors(self, df: pd.DataFrame) -> list[float]:
        return compute_error_metrics(df.thrust.to_numpy(), self.predict(df))

    def terms(self) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "feature": [*self.mean.index, "intercept"],
                "feature_mean": [*self.mean, 0],
                "feature_std": [*self.scale, 1],
                "coefficient": [*self.coefficients, self.intercept],
            }
        )


def fit_ridge(
    df: pd.DataFrame,
    features: Sequence[str] = STANDARD_SPEC.names,
    alpha: float = 1,
    scale=None,
    target="thrust",
) -> LinearFit:
    """Fit ridge regression by least squares, augmenting the design matrix with one penalty row per feature."""
    x, y = df[list(features)], df[target]
    mean, fitted_scale = fit_scaler(x)
    scale = fitted_scale if scale is None else scale
    x_augmented = np.vstack(
        [(x - mean) / scale, np.sqrt(alpha) * np.eye(len(features))]
    )
    y_augmented = np.concatenate([y - y.mean(), np.zeros(len(features))])
    return LinearFit(
        mean, scale, np.linalg.lstsq(x_augmented, y_augmented, rcond=1e-9)[0], y.mean()
    )


def compute_error_metrics(y_true: np.ndarray, y_pred: np.ndarray) -> list[float]:
    """Return RMSE, MAE and R squared."""
    residual = y_true - y_pred
    mse = np.mean(residual**2)
    return [
        np.sqrt(mse),
        np.abs(residual).mean(),
        1 - mse / y_true.var() if np.ptp(y_true) else 0.0,
    ]
