"""Single-pass means and co-moments of many columns.

These are the sufficient statistics for a linear model. Any ridge penalty, feature subset, fold or
principal component can be fitted and evaluated from them without rescanning the data.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hotfire.operators.frames import (
    aggregate,
    collect_at_most,
    with_columns,
    create_local_df,
)
from hotfire.session import max_moment_groups

# One row per pair of columns i <= j; low and high are the minimum and maximum of column i.
MOMENT_CELLS_SCHEMA = "i bigint, j bigint, n bigint, mean_i double, mean_j double, comoment double, low double, high double"


def batch_to_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the non-null double ``columns`` of an Arrow batch to a matrix with one row per column."""
    return np.stack(
        [batch.column(name).to_numpy(zero_copy_only=False) for name in columns]
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means, minima, maxima and co-moments (sums of products of deviations) of a set of columns."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    comoment: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_matrix(cls, columns: Sequence[str], matrix: np.ndarray) -> "Moments":
        """Compute moments from a matrix with one row per column."""
        low, high = matrix.min(axis=1), matrix.max(axis=1)
        mean = np.where(low < high, matrix.mean(axis=1), low)
        deviations = matrix - mean[:, None]
        return cls(
            tuple(columns), matrix.shape[1], mean, deviations @ deviations.T, low, high
        )

    @classmethod
    def of_cells(cls, columns: Sequence[str], cells: Sequence[Sequence]) -> "Moments":
        """Rebuild moments from ``MOMENT_CELLS_SCHEMA`` rows. Constant columns get an exact mean and zero co-moments."""
        mean, low, high = np.zeros((3, len(columns)))
        comoment = np.zeros((len(columns), len(columns)))
        for i, j, _, mean_i, _, value, low_i, high_i in cells:
            mean[i], low[i], high[i] = mean_i, low_i, high_i
            comoment[i, j] = comoment[j, i] = value
        has_variance = low < high
        mean = np.where(has_variance, mean, low)
        comoment = comoment * np.outer(has_variance, has_variance)
        return cls(tuple(columns), cells[0][2], mean, comoment, low, high)

    def cells(self) -> dict[str, np.ndarray]:
        """Return the moments as one array per ``MOMENT_CELLS_SCHEMA`` column."""
        i, j = np.triu_indices(len(self.columns))
        return {
            "i": i,
            "j": j,
            "n": np.full(len(i), self.n),
            "mean_i": self.mean[i],
            "mean_j": self.mean[j],
            "comoment": self.comoment[i, j],
            "low": self.low[i],
            "high": self.high[i],
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the moments to a DataFrame with ``MOMENT_CELLS_SCHEMA``, for saving."""
        return create_local_df(spark, zip(*self.cells().values()), MOMENT_CELLS_SCHEMA)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            n,
            self.mean + delta * (other.n / n),
            self.comoment
            + other.comoment
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of a subset of the columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        comoment = self.comoment[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            comoment,
            self.low[indices],
            self.high[indices],
        )

    @property
    def scale(self) -> np.ndarray:
        """Each column's population standard deviation, or 1 if the column is constant."""
        stddev = np.sqrt(self.comoment.diagonal() / self.n)
        return np.where(stddev > 0, stddev, 1.0)

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation of two columns, or ``None`` if either is constant."""
        i = self.columns.index(col1)
        j = self.columns.index(col2)
        denominator = np.sqrt(self.comoment[i, i]) * np.sqrt(self.comoment[j, j])
        return (
            float(np.clip(self.comoment[i, j] / denominator, -1, 1))
            if denominator > 0
            else None
        )


def compute_grouped_moments(
    df: DataFrame, group_expr: str, columns: Sequence[str]
) -> dict[Any, Moments]:
    """Compute the moments of ``columns``, grouped by the low-cardinality SQL expression ``group_expr``.

    Each task reduces its partition to one set of moments per group; Spark then merges those cell by cell.
    """
    columns = tuple(columns)
    input_df = df.selectExpr(
        f"{group_expr} AS label", *(f"double({name}) AS {name}" for name in columns)
    )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[pa.Scalar, Moments] = {}
        for batch in batches:
            matrix = batch_to_matrix(batch, columns)
            labels = batch.column("label").dictionary_encode()
            codes = labels.indices.to_numpy()
            for code, label in enumerate(labels.dictionary):
                batch_moments = Moments.of_matrix(
                    columns, matrix.compress(codes == code, axis=1)
                )
                totals[label] = (
                    totals[label] + batch_moments if label in totals else batch_moments
                )
        for label, total in totals.items():
            cells = total.cells()
            yield pa.record_batch({"label": pa.repeat(label, len(cells["i"])), **cells})

    partials_df = input_df.mapInArrow(
        reduce_partition, f"label {input_df.dtypes[0][1]}, {MOMENT_CELLS_SCHEMA}"
    )
    window = "OVER (PARTITION BY label, i, j)"
    pooled_df = with_columns(
        partials_df,
        {f"all_{c}": f"sum(n * mean_{c}) {window} / sum(n) {window}" for c in "ij"},
    )
    merged_df = aggregate(
        pooled_df,
        ["label", "i", "j"],
        {
            "n": "sum(n)",
            "mean_i": "min(all_i)",
            "mean_j": "min(all_j)",
            "comoment": "sum(comoment + n * (mean_i - all_i) * (mean_j - all_j))",
            "low": "min(low)",
            "high": "max(high)",
        },
    )
    max_cells = (
        max_moment_groups(df.sparkSession) * len(columns) * (len(columns) + 1) // 2
    )
    cells_by_label = defaultdict(list)
    for label, *values in collect_at_most(
        merged_df, max_cells, f"moments by {group_expr}"
    ):
        cells_by_label[label].append(values)
    return {
        label: Moments.of_cells(columns, cells)
        for label, cells in sorted(cells_by_label.items())
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of ``columns`` over all rows, or ``None`` if ``df`` is empty."""
    return compute_grouped_moments(df, "0", columns).get(0)


def pool_moments_excluding(
    moments_by_label: Mapping[Any, Moments], held_out_label: Any
) -> Moments:
    """Pool the moments of every group except ``held_out_label``."""
    first, *rest = (
        moments
        for label, moments in moments_by_label.items()
        if label != held_out_label
    )
    return sum(rest, first)
