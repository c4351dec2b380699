"""Bootstrap confidence intervals for test errors. Resamples whole runs, since readings in a run are not independent."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hotfire.functions.values import double_literal, unit_label
from hotfire.models.features import TARGET
from hotfire.operators.frames import (
    aggregate,
    with_columns,
    coalesce_batches,
    pack_binary_array,
)
from hotfire.operators.ranking import with_row_number
from hotfire.operators.staging import SideTable, stage
from hotfire.schema import SEED

DRAWS_AT_ONCE = 1 << 21

_RUN_AGGREGATES = {
    "n": "count(*)",
    "squares": "sum(residual * residual)",
    "sizes": "sum(abs(residual))",
    "mean": f"avg({TARGET})",
    "variance": f"var_pop({TARGET})",
    "low": f"min({TARGET})",
    "high": f"max({TARGET})",
}
_CENTRED_SUMS = {
    "shifts": "n * (mean - centre)",
    "spreads": "n * (variance + (mean - centre) * (mean - centre))",
}
_ADDITIVE_COLUMNS = ("n", "squares", "sizes", *_CENTRED_SUMS)
_GROUP_KEYS = ["model_name", "scope", "n_runs"]
_POOLED_SCHEMA = (
    "model_name string, scope string, n_runs long, resample long, "
    + ", ".join(f"{name} double" for name in (*_ADDITIVE_COLUMNS, "low", "high"))
)
_TOTAL_SUM_OF_SQUARES = "sum(spreads) - power(sum(shifts), 2) / sum(n)"
_POOLED_METRICS = {
    "rmse": "sqrt(sum(squares) / sum(n))",
    "mae": "sum(sizes) / sum(n)",
    "r2": f"""CASE WHEN sum(n) < 2 THEN NULL
                   WHEN min(low) < max(high) THEN 1 - try_divide(sum(squares), {_TOTAL_SUM_OF_SQUARES})
                   WHEN sum(sizes) = 0 THEN 1D ELSE 0D END""",
}


def _aggregate_resamples(runs: DataFrame, draws: DataFrame, width: int) -> DataFrame:
    """Compute partial aggregates for each resample and block of numbered ``runs``.

    Each draw is encoded as ``cell = number * width + resample``. There are ``width`` times as many draws as runs,
    so draws are packed, shuffled to their block and counted there to avoid a large join.
    """
    runs_per_block = max(1, DRAWS_AT_ONCE // width)

    def pack_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, runs_per_block * width):
            blocks, cells = np.divmod(
                np.sort(chunk["cell"].to_numpy()), runs_per_block * width
            )
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            yield pa.record_batch(
                {
                    "block": blocks[starts],
                    "cells": pack_binary_array(cells.astype(np.uint32), starts),
                }
            )

    def aggregate_block(block_draws: pa.Table, block_runs: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(block_draws["cells"].to_pylist()), np.uint32)
        counts = np.bincount(cells, minlength=runs_per_block * width).reshape(
            runs_per_block, width
        )
        tables = []
        for key, group in (
            block_runs.to_pandas().sort_values("number").groupby(_GROUP_KEYS)
        ):
            weights = counts[group["number"].to_numpy() % runs_per_block]
            is_sampled = weights > 0
            columns = {
                name: pa.repeat(value, width)
                for name, value in zip(_GROUP_KEYS, key, strict=True)
            }
            columns["resample"] = np.arange(width)
            columns |= {
                name: np.where(
                    is_sampled, weights * group[[name]].to_numpy(float), 0
                ).sum(axis=0)
                for name in _ADDITIVE_COLUMNS
            }
            columns["low"] = np.where(
                is_sampled, group[["low"]].to_numpy(float), np.inf
            ).min(axis=0)
            columns["high"] = np.where(
                is_sampled, group[["high"]].to_numpy(float), -np.inf
            ).max(axis=0)
            tables.append(pa.table(columns).filter(is_sampled.any(axis=0)))
        return pa.concat_tables(tables)

    draws_by_block = draws.mapInArrow(pack_draws, "block long, cells binary").groupBy(
        "block"
    )
    runs_by_block = with_columns(
        runs, {"block": f"number DIV {runs_per_block}"}
    ).groupBy("block")
    return draws_by_block.cogroup(runs_by_block).applyInArrow(
        aggregate_block, _POOLED_SCHEMA
    )


def bootstrap_error_intervals(
    scored: DataFrame, resamples: int = 1000, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute each model's RMSE, MAE and R squared with percentile intervals, overall (``test``) and per unit.

    Readings are pre-aggregated per run, and only those aggregates are resampled. The runs in each scope are numbered
    and sampled with replacement using a deterministic hash, so all models are evaluated on the same draws.
    """
    run_stats = aggregate(scored, ["model_name", "uid", "sn"], _RUN_AGGREGATES)
    run_stats = stage(
        with_columns(
            run_stats, {"scope": f"explode(array('test', {unit_label('sn')}))"}
        )
    )
    run_numbers = stage(
        with_row_number(
            run_stats.select("scope", "uid").distinct(), [], ["scope", "uid"], "number"
        )
    )
    numbered_stats = run_stats.join(run_numbers, ["scope", "uid"])
    scope_aggs = {
        "n_runs": "count(DISTINCT uid)",
        "first_number": "min(number)",
        "centre": "avg(mean)",
    }
    scopes = SideTable.of(aggregate(numbered_stats, ["scope"], scope_aggs))
    runs = with_columns(scopes.join_to(numbered_stats, ["scope"]), _CENTRED_SUMS)

    # Resample 0 includes every run exactly once, which gives the point estimate.
    hash_expr = f"xxhash64(scope, resample, number - first_number + 1, {seed})"
    sampled_run_expr = (
        f"if(resample = 0, number, first_number + pmod({hash_expr}, n_runs))"
    )
    width = resamples + 1
    parallelism = scored.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(run_numbers.count() * width / DRAWS_AT_ONCE)
    )
    repartitioned = scopes.join_to(run_numbers, ["scope"]).repartition(n_partitions)
    draws = with_columns(
        repartitioned, {"resample": f"explode(sequence(0, {resamples}))"}
    )
    partial_stats = _aggregate_resamples(
        runs,
        draws.selectExpr(f"{sampled_run_expr} * {width} + resample AS cell"),
        width,
    )
    metrics = aggregate(partial_stats, [*_GROUP_KEYS, "resample"], _POOLED_METRICS)

    def quantile_expr(probability: float) -> str:
        return (
            f"percentile(if(resample > 0, value, NULL), {double_literal(probability)})"
        )

    interval_aggs = {
        "value": "max(if(resample = 0, value, NULL))",
        "ci_low": quantile_expr((1 - confidence) / 2),
        "ci_high": quantile_expr((1 + confidence) / 2),
    }
    by_metric = metrics.unpivot(
        ["model_name", "scope", "n_runs", "resample"],
        list(_POOLED_METRICS),
        "metric",
        "value",
    )
    return aggregate(
        by_metric, ["model_name", "scope", "metric", "n_runs"], interval_aggs
    )
