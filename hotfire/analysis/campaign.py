"""Campaign-level analysis: test coverage, response delay and distribution drift per unit."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hotfire.functions.statistics import correlation, population_std
from hotfire.functions.values import finite_or_null
from hotfire.models.slabs import in_rounds, slab_edges
from hotfire.operators.frames import (
    aggregate,
    with_columns,
    coalesce_batches,
    unpivot_columns,
    pack_binary_array,
    union_all,
)
from hotfire.operators.layouts import RunLayout
from hotfire.operators.ranking import with_running_total
from hotfire.operators.recordings import Recordings
from hotfire.operators.staging import SideTable, stage_iteration, stage_table
from hotfire.runs.metadata import SPLIT_EXPR
from hotfire.schema import PLANNED_TESTS, PLANNED_UNITS, SAMPLING_RATE_HZ, SIGNALS
from hotfire.session import max_group_rows

# A single value is much smaller than a full row, so per-task and per-iteration row limits scale by this factor.
_VALUES_PER_ROW = 8
_RANGE_STATS_SCHEMA = pa.schema(
    {
        "variable": "string",
        "sn": "int64",
        "n_below": "int64",
        "n_above": "int64",
        "ks_distance": "double",
    }
)


def compute_test_coverage(metadata: DataFrame, samples: DataFrame) -> DataFrame:
    """Count runs and readings for each planned or listed unit, and list its planned tests with no recorded run."""
    reading_counts = aggregate(samples, ["uid"], {"n": "count(*)"})
    runs = (
        metadata.select("uid", "sn", "test_id")
        .distinct()
        .join(reading_counts, "uid", "left")
    )
    planned_units = metadata.sparkSession.range(
        1, PLANNED_UNITS + 1, numPartitions=1
    ).toDF("sn")
    agg_exprs = {
        "n_listed": "count(uid)",
        "n_recorded": "count(n)",
        "n_readings": "coalesce(sum(n), 0)",
        "done": f"collect_set(if(n > 0 AND test_id BETWEEN 1 AND {PLANNED_TESTS}, test_id, NULL))",
    }
    return aggregate(
        runs.unionByName(planned_units, allowMissingColumns=True), ["sn"], agg_exprs
    ).selectExpr(
        "sn",
        f"{SPLIT_EXPR} AS split",
        "n_listed",
        "n_recorded",
        "n_readings",
        "size(done) AS n_done",
        f"array_except(sequence(1L, {PLANNED_TESTS}L), done) AS missing_tests",
        f"size(done) = {PLANNED_TESTS} AS complete",
    )


def compute_response_delay(
    recordings: Recordings, metadata: DataFrame, max_lag: int = SAMPLING_RATE_HZ // 2
) -> DataFrame:
    """Cross-correlate each unit's signals with the valve command at lags 0 to ``max_lag``, and flag the ``peak``.

    Lags are measured in readings, and pairs are pooled across a unit's runs. The pairs are built and partially
    aggregated within each task, so they are never shuffled.
    """
    lags = {f"ton{lag}": ("ton", lag) for lag in range(1, max_lag + 1)}
    units = metadata.select("uid", "sn").distinct()

    def build_lagged_pairs(readings: DataFrame, layout: RunLayout) -> DataFrame:
        cleaned = readings.selectExpr(
            "uid",
            "pos",
            "ton",
            *(f"{finite_or_null(signal)} AS {signal}" for signal in SIGNALS),
        )
        lagged = layout.join(layout.with_lags(cleaned, lags), units)
        return lagged.selectExpr(
            "sn",
            *SIGNALS,
            f"posexplode(array(ton, {', '.join(lags)})) AS (lag_rows, command)",
        )

    signal_structs = ", ".join(
        f"struct('{signal}' AS signal, count({signal}, command) AS n, {correlation('command', signal)} AS r)"
        for signal in SIGNALS
    )
    correlations = aggregate(
        recordings.compute(build_lagged_pairs),
        ["sn", "lag_rows"],
        {"signals": f"array({signal_structs})"},
    )
    rank_expr = "row_number() OVER (PARTITION BY sn, signal ORDER BY r DESC, lag_rows)"
    return correlations.selectExpr("*", "inline(signals)").selectExpr(
        "sn",
        "signal",
        "lag_rows",
        f"lag_rows / {SAMPLING_RATE_HZ} AS delay_s",
        "n",
        "r",
        f"r IS NOT NULL AND {rank_expr} = 1 AS peak",
    )


def compute_unit_drift(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Measure each test unit's distribution drift from the train split. ``df`` should already be staged.

    The Kolmogorov-Smirnov distance is exact. The maximum occurs at or just below one of the unit's own values, so it
    can be computed from two cumulative counts over the distinct values: one for the train rows, one for the unit's.
    Each variable is range-partitioned into buckets (``slab``), with counts offset by the preceding buckets. Values
    are shuffled once, packed as binary and a few variables at a time; only summary statistics per bucket and unit
    are retained.
    """
    df = df.selectExpr(
        "bigint(if(split = 'train', NULL, sn)) AS sn",
        *(f"double({v}) AS {v}" for v in variables),
    )
    values = unpivot_columns(df, ["sn"], variables, "variable")
    summary_exprs = {
        "n_rows": "count(*)",
        "mean": "avg(value)",
        "std": population_std("value"),
    }
    group_stats = SideTable.of(
        aggregate(values, ["variable", "sn"], summary_exprs)
    ).frame
    train_stats = group_stats.where("sn IS NULL").selectExpr(
        "variable", "n_rows AS n_train", "mean AS train_mean", "std AS scale"
    )
    unit_stats = SideTable.of(
        group_stats.where("sn IS NOT NULL").join(train_stats, "variable")
    )

    spark, n_rows = df.sparkSession, df.count()
    effective_rows = math.ceil(n_rows / _VALUES_PER_ROW)
    edges = slab_edges(
        df, variables, n_rows, max(2, math.ceil(effective_rows / max_group_rows(spark)))
    )
    broadcast_edges = spark.sparkContext.broadcast(
        dict(zip(variables, edges, strict=True))
    )
    bucket_keys = ["variable", "slab"]
    unit_keys = ["variable", "sn"]
    counts = stage_table(
        aggregate(
            _count_values_by_range(df, variables, broadcast_edges),
            [*bucket_keys, "sn"],
            {"n": "sum(n)"},
        )
    )
    train_counts = aggregate(
        counts, bucket_keys, {"train_at": "sum(if(sn IS NULL, n, 0))"}
    )
    train_counts = with_running_total(
        train_counts, ["variable"], "slab", "train_at", "train_through"
    )
    unit_counts = with_running_total(
        counts.where("sn IS NOT NULL"), unit_keys, "slab", "n", "unit_through"
    )
    totals = stage_table(
        unit_stats.join_to(unit_counts.join(train_counts, bucket_keys), unit_keys)
    )

    def compute_bucket_stats(variable_batch: Sequence[str]) -> DataFrame:
        grouped_totals = totals.where(F.col("variable").isin(*variable_batch)).groupBy(
            *bucket_keys
        )
        cogrouped = (
            _count_values_by_range(df, variable_batch, broadcast_edges)
            .groupBy(*bucket_keys)
            .cogroup(grouped_totals)
        )
        return stage_iteration(
            cogrouped.applyInArrow(
                _compute_range_ks_stats, from_arrow_schema(_RANGE_STATS_SCHEMA)
            )
        )

    agg_exprs = {
        "n_below": "sum(n_below)",
        "n_above": "sum(n_above)",
        "mean_shift": "min((mean - train_mean) / if(scale > 0, scale, 1))",
        "ks_distance": "max(ks_distance)",
    }
    bucket_stats = union_all(
        map(compute_bucket_stats, in_rounds(spark, variables, effective_rows))
    )
    return aggregate(
        unit_stats.join_to(bucket_stats, unit_keys),
        ["sn", "variable", "n_rows", "n_train"],
        agg_exprs,
    )


def _count_values_by_range(
    df: DataFrame, variables: Sequence[str], edges: Broadcast
) -> DataFrame:
    """Return packed blocks of distinct ``numbers`` and their ``counts`` (total ``n``) by variable, bucket and unit."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            units = batch["sn"].dictionary_encode(null_encoding="encode")
            codes = units.indices.to_numpy()
            for sn, row_indices in zip(
                units.dictionary,
                np.split(np.argsort(codes), np.bincount(codes).cumsum()),
            ):
                unit_rows = batch.take(row_indices)
                yield pa.concat_batches(
                    [
                        pack_value_counts(sn, variable, unit_rows[variable])
                        for variable in variables
                    ]
                )

    def pack_value_counts(
        sn: pa.Scalar, variable: str, values: pa.Array
    ) -> pa.RecordBatch:
        unique_values, counts = np.unique(
            values.drop_null().to_numpy(), return_counts=True
        )
        buckets = np.searchsorted(edges.value[variable], unique_values)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        keys = {
            "variable": pa.repeat(variable, len(starts)),
            "slab": buckets[starts],
            "sn": pa.repeat(sn, len(starts)),
        }
        payload = {
            "numbers": pack_binary_array(unique_values, starts),
            "counts": pack_binary_array(counts.astype(np.int32), starts),
        }
        return pa.record_batch(keys | {"n": np.add.reduceat(counts, starts)} | payload)

    schema = (
        "variable string, slab long, sn long, n long, numbers binary, counts binary"
    )
    return df.select("sn", *variables).mapInArrow(count_partition, schema)


def _cumulative_counts(blocks: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values in ``blocks`` and their cumulative counts, with a leading zero."""
    values, inverse = np.unique(
        np.frombuffer(b"".join(block["numbers"] for block in blocks)),
        return_inverse=True,
    )
    counts = np.frombuffer(b"".join(block["counts"] for block in blocks), np.int32)
    return values, np.append(0, np.bincount(inverse, counts).cumsum()).astype(np.int64)


def _compute_range_ks_stats(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    blocks_by_unit, results = defaultdict(list), []
    for block in blocks.to_pylist():
        blocks_by_unit[block["sn"]].append(block)
    train_values, train_cum_counts = _cumulative_counts(blocks_by_unit[None])
    for unit in totals.to_pylist():
        values, cum_counts = _cumulative_counts(blocks_by_unit[unit["sn"]])
        ecdf = (unit["unit_through"] - unit["n"] + cum_counts) / unit["n_rows"]
        counts = np.diff(cum_counts)
        train_offset = unit["train_through"] - unit["train_at"]
        n_train = unit["n_train"]
        n_train_lt = (
            train_offset
            + train_cum_counts[np.searchsorted(train_values, values, "left")]
        )
        n_train_le = (
            train_offset
            + train_cum_counts[np.searchsorted(train_values, values, "right")]
        )
        distance = max(
            np.abs(ecdf[:-1] - n_train_lt / n_train).max(),
            np.abs(ecdf[1:] - n_train_le / n_train).max(),
        )
        out_of_range = {
            "n_below": counts[n_train_le == 0].sum(),
            "n_above": counts[n_train_lt == n_train].sum(),
        }
        results.append(unit | out_of_range | {"ks_distance": distance})
    return pa.Table.from_pylist(results, _RANGE_STATS_SCHEMA)
