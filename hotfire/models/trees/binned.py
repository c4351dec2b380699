"""Training data binned to one byte per feature, and histogram-based split finding."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hotfire.errors import EmptySplitError
from hotfire.models.binning import bin_edges, to_bins
from hotfire.models.features import ROW_KEY, TARGET
from hotfire.operators.moments import batch_to_matrix
from hotfire.operators.staging import stage
from hotfire.schema import SEED
from hotfire.session import max_group_rows

DEFAULT_BINS = 255
MAX_BINS = 256
# Binned rows are compact, so a task can hold several times the usual row limit.
_ROWS_PER_GROUP_ROW = 8
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BinnedRows:
    """A staged copy of the binned rows. The ``records`` column holds serialised arrays of dtype ``layout``."""

    blocks: DataFrame
    layout: np.dtype
    features: tuple[str, ...]
    edges: np.ndarray
    n: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        n_bins: int = DEFAULT_BINS,
        fold_expr: str = "0",
        edges: np.ndarray | None = None,
    ) -> "BinnedRows":
        """Bucket each feature of the staged ``df`` into ``n_bins`` quantile bins; the SQL ``fold_expr`` assigns folds.

        The bin ``edges`` are computed from the data unless provided.
        """
        if not 2 <= n_bins <= MAX_BINS:
            raise ValueError(f"A feature needs 2 to {MAX_BINS} bins, not {n_bins}.")
        if not (n_rows := df.count()):
            raise EmptySplitError("There are no rows to learn from.")
        if edges is None:
            edges = bin_edges(df, features, n_bins)
        dtype = np.dtype(
            [
                ("bins", "u1", (len(features),)),
                (TARGET, "f8"),
                ("fold", "i2"),
                ("draw", "i8"),
            ]
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = np.empty(len(batch), dtype)
                records["bins"] = to_bins(batch_to_matrix(batch, features), edges).T
                for name in dtype.names[1:]:
                    records[name] = batch.column(name).to_numpy()
                yield pa.record_batch({"records": [records.tobytes()]})

        hash_expr = f"xxhash64({', '.join(ROW_KEY)}, {SEED}L)"
        input_df = df.selectExpr(
            *features, TARGET, f"{fold_expr} AS fold", f"{hash_expr} AS draw"
        )
        return cls(
            stage(input_df.mapInArrow(pack_batches, "records binary")),
            dtype,
            tuple(features),
            edges,
            n_rows,
        )

    @property
    def task_rows(self) -> int:
        """The maximum number of rows per task."""
        return _ROWS_PER_GROUP_ROW * max_group_rows(self.blocks.sparkSession)


def unpack_blocks(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialise blocks into records, sorted by row hash so that the result is independent of arrival order."""
    records = np.frombuffer(b"".join(blocks), dtype)
    return records.take(np.argsort(records["draw"]))


def build_histogram(
    bins: np.ndarray, row_stats: np.ndarray, accumulator: np.ndarray | None = None
) -> np.ndarray:
    """Sum ``row_stats`` by feature and bin, in place in ``accumulator`` if given. ``bins`` has one row per feature.

    Each value packs a row's weighted target (real part) and its weight (imaginary part), so that a single scatter-add
    sums both. Counts are exact up to 2**53.
    """
    hist = (
        np.zeros((len(bins), MAX_BINS), complex) if accumulator is None else accumulator
    )
    for feature_hist, feature_bins in zip(hist, bins, strict=True):
        np.add.at(feature_hist, feature_bins, row_stats)
    return hist


@dataclass(frozen=True)
class Split:
    """A split that sends rows with bin <= ``last_bin`` left. ``left`` and ``right`` are each side's histogram sums."""

    gain: float
    feature: int
    last_bin: int
    left: complex
    right: complex


def find_best_split(
    hist: np.ndarray, min_leaf_rows: int = 1, l2_penalty: float = 0.0
) -> Split | None:
    """Return the histogram split that most reduces squared error, or ``None`` if no valid split reduces it."""
    cumulative = hist.cumsum(axis=1)
    cum_sum = cumulative.real.copy()
    cum_rows = cumulative.imag.copy()
    total_sum = cum_sum[0, -1]
    n_total = cum_rows[0, -1]
    candidates = np.flatnonzero(
        (hist.imag > 0)
        & (cum_rows >= min_leaf_rows)
        & (cum_rows <= n_total - min_leaf_rows)
    )
    if not len(candidates):
        return None
    left_sum = cum_sum.take(candidates)
    n_left = cum_rows.take(candidates)
    scores = left_sum**2 / (n_left + l2_penalty) + (total_sum - left_sum) ** 2 / (
        n_total - n_left + l2_penalty
    )
    # Take the first of the splits tied within rounding error, so the choice is independent of summation order.
    best = np.argmax(scores >= scores.max() * (1 - _ROUNDING_TOLERANCE))
    gain = scores[best] - total_sum**2 / (n_total + l2_penalty)
    if gain <= _ROUNDING_TOLERANCE * scores[best]:
        return None
    left = complex(left_sum[best], n_left[best])
    return Split(
        float(gain),
        *divmod(int(candidates[best]), MAX_BINS),
        left,
        complex(total_sum, n_total) - left,
    )
