"""Deterministic, exact-size random sampling based on row keys, independent of partitioning and row order."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from hotfire.operators.frames import with_columns
from hotfire.operators.quantiles import build_rank_predicates
from hotfire.schema import SEED

# Up to this sample size a top-k is cheapest; beyond it the final merge task would receive too many rows.
MAX_TOP_K = 1000


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return the ``size`` rows whose unique integer ``keys`` have the lowest hashes, or all rows if there are fewer."""
    if size <= MAX_TOP_K:
        return (
            _with_sample_hash(df, keys, seed)
            .orderBy("_draw", *keys)
            .limit(size)
            .drop("_draw")
        )
    return _sample_by_lowest_hash(df, keys, lambda _: size, seed)


def sample_share(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``floor(fraction * n)`` of the n rows."""
    if not 0 < fraction <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {fraction}.")
    return _sample_by_lowest_hash(
        df, keys, lambda n: math.floor(Fraction(str(fraction)) * n), seed
    )


def _with_sample_hash(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    return with_columns(df, {"_draw": f"xxhash64({seed}L, {', '.join(keys)})"})


def _sample_by_lowest_hash(
    df: DataFrame, keys: Sequence[str], get_size: Callable[[int], int], seed: int
) -> DataFrame:
    hashed_df = _with_sample_hash(df, keys, seed)
    [in_sample] = build_rank_predicates(
        hashed_df, ["_draw", *keys], lambda n: [get_size(n)]
    )
    return hashed_df.filter(in_sample).drop("_draw")
