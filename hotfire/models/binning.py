"""Equal-frequency binning, shared by the tree learners and the mutual information ranking."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from hotfire.operators.quantiles import compute_equal_frequency_edges


def bin_edges(df: DataFrame, columns: Sequence[str], n_bins: int) -> np.ndarray:
    """Compute the exact ``n_bins - 1`` edges per column of the staged ``df``. Empty input returns an empty array."""
    values = df.selectExpr(f"posexplode(array({', '.join(columns)})) AS (place, value)")
    return np.array(
        [
            edges
            for _, edges in sorted(
                compute_equal_frequency_edges(values, ["place"], n_bins).collect()
            )
        ]
    )


def to_bins(matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of edges strictly below it. ``matrix`` has one row per column."""
    return np.stack(
        [
            np.searchsorted(column_edges, values)
            for column_edges, values in zip(edges, matrix, strict=True)
        ]
    )
