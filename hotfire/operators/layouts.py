"""Order-dependent operations on runs, whether or not a run fits in a single task.

Cleaning, pulses and features are written once against ``RunLayout``. ``WholeRunLayout`` uses plain window
functions, so consecutive steps share one shuffle. ``SegmentedRuns`` splits each run into ranges of ``pos``,
processes those segments in parallel, and exchanges only one summary row per segment between them.

Each row has the run's key and an integer ``pos`` that is unique within the run. Gaps in ``pos`` are allowed.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hotfire.functions.values import double_literal
from hotfire.operators.frames import aggregate, with_columns, unpivot_columns
from hotfire.operators.quantiles import summarise_groups
from hotfire.operators.staging import SideTable, stage
from hotfire.session import max_broadcast_rows, max_group_rows, max_task_rows

# Segments are smaller than the row limit, so even a run just above the limit is split across several tasks.
SEGMENTS_PER_LIMIT = 4
MIN_ROW_LIMIT = 2 * SEGMENTS_PER_LIMIT
# A quantile's bounds extend this many times the sketch's relative error on either side. Runs too long for the
# maximum sketch accuracy fall back to histogram refinement, which takes more passes.
_BRACKET_SIZE = 3
MAX_SKETCH_ACCURACY = 50_000

Quantiles = Mapping[str, tuple[str, float]]
Lags = Mapping[str, tuple[str, int]]


def estimate_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the task count for windows over ``rows`` rows, or None if Spark's default of one per core is enough.

    Spark sizes tasks by their compressed input, up to a fixed task count. A chain of sorts and aggregations needs
    many times that input in memory, so for large inputs the task count scales with the row count.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / max_task_rows(spark) / cores)
    return waves * cores if waves > 1 else None


class RunLayout(ABC):
    """A strategy for partitioning runs across tasks, with the operations that depend on it."""

    key: str
    tasks: int | None

    def _spread(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        # Spark skips this shuffle if the rows are already partitioned this way.
        return (
            rows.repartition(self.tasks, self.key, *extra_keys) if self.tasks else rows
        )

    @abstractmethod
    def with_nearest(
        self, rows: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``<column>_before`` and ``<column>_after``: the previous and next non-null value in the run."""

    @abstractmethod
    def with_lags(self, rows: DataFrame, lags: Lags) -> DataFrame:
        """Add lag columns given as ``{name: (column, offset)}``, null where the run has no row at that offset."""

    @abstractmethod
    def with_total_before(
        self, rows: DataFrame, value_expr: str, name: str
    ) -> DataFrame:
        """Add ``name``: the sum of the integer expression ``value_expr`` over the run's preceding rows."""

    @abstractmethod
    def with_aggregates(
        self, rows: DataFrame, aggregates: Mapping[str, str]
    ) -> DataFrame:
        """Add run-level aggregates, given as ``{name: aggregate function call}``, to every row."""

    @abstractmethod
    def with_quantiles(self, rows: DataFrame, quantiles: Quantiles) -> DataFrame:
        """Add exact run-level quantiles, given as ``{name: (column, probability)}``, to every row."""

    @abstractmethod
    def join(
        self, rows: DataFrame, per_run_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a run-level table to the rows on the run key."""

    @abstractmethod
    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint expensive ``rows`` if later operations in this layout would recompute them."""


def _over_clause(*keys: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY pos {frame})"


def _nearest_non_null_exprs(
    before: Sequence[str], after: Sequence[str], window: str
) -> dict[str, str]:
    # Spark evaluates lead(...) IGNORE NULLS in a single pass, unlike first(...) over an unbounded frame.
    return {
        f"{column}_{suffix}": f"{function}({column}) IGNORE NULLS {window}"
        for suffix, function, columns in (
            ("before", "lag", before),
            ("after", "lead", after),
        )
        for column in columns
    }


def _lag_exprs(lags: Lags, window: str) -> dict[str, str]:
    return {
        name: f"lag({column}, {offset}) {window}"
        for name, (column, offset) in lags.items()
    }


def _preceding_sum_expr(value_expr: str, *keys: str) -> str:
    preceding_window = _over_clause(
        *keys, frame="ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"coalesce(sum({value_expr}) {preceding_window}, 0L)"


@dataclass(frozen=True)
class WholeRunLayout(RunLayout):
    """Layout for runs known to be within the row limit: each run is a single window partition."""

    key: str
    tasks: int | None = None

    def with_nearest(self, rows, before=(), after=()):
        return with_columns(
            self._spread(rows),
            _nearest_non_null_exprs(before, after, _over_clause(self.key)),
        )

    def with_lags(self, rows, lags):
        return with_columns(
            self._spread(rows), _lag_exprs(lags, _over_clause(self.key))
        )

    def with_total_before(self, rows, value_expr, name):
        return with_columns(
            self._spread(rows), {name: _preceding_sum_expr(value_expr, self.key)}
        )

    def with_aggregates(self, rows, aggregates):
        # Use the same ordering as the other windows so that they all share one sort.
        window = _over_clause(
            self.key, frame="ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return with_columns(
            self._spread(rows),
            {name: f"{expr} {window}" for name, expr in aggregates.items()},
        )

    def with_quantiles(self, rows, quantiles):
        exprs = {
            name: f"percentile({column}, {double_literal(p)})"
            for name, (column, p) in quantiles.items()
        }
        return self.with_aggregates(rows, exprs)

    def join(self, rows, per_run_df, how="inner"):
        # Unless it broadcasts the run-level table, Spark partitions the rows to match it. Repartitioning the rows
        # here would not work: a semi join is pushed below the repartition and runs with a fixed task count.
        return rows.join(self._spread(per_run_df), self.key, how)

    def keep(self, rows):
        return rows


@dataclass(frozen=True)
class RunSizes:
    """Size statistics for a set of runs: the run count, and the maximum and total row count and ``pos`` span."""

    runs: int
    longest: int
    widest: float
    total_span: float
    total_rows: int


@dataclass(frozen=True)
class SegmentedRuns(RunLayout):
    """Layout for runs of any length, split into segments of ``2 ** bits`` positions.

    A run's segment summaries form a much shorter run, with the segment number as ``pos``.
    ``outer`` is the layout for those summaries, and is itself segmented if they do not fit in one task.
    Run-level and segment-level tables are broadcast only if ``sizes`` guarantees that they are small.
    """

    key: str
    runs: SideTable
    sizes: RunSizes
    bits: int
    outer: RunLayout
    tasks: int | None = None

    @classmethod
    def covering(cls, key: str, runs: SideTable, sizes: RunSizes) -> "SegmentedRuns":
        """Build a layout for ``runs`` with enough nested levels to keep every window within the row limit."""
        limit = max(max_group_rows(runs.frame.sparkSession), MIN_ROW_LIMIT)
        bits = (limit // SEGMENTS_PER_LIMIT).bit_length() - 1
        layout = cls(key, runs, sizes, bits, WholeRunLayout(key))
        n_segments = sizes.widest / 2**bits
        while n_segments >= limit - 1:
            layout = cls(key, runs, sizes, bits, layout)
            n_segments = n_segments / 2**bits
        return replace(
            layout, tasks=estimate_task_count(runs.frame.sparkSession, sizes.total_rows)
        )

    def with_nearest(self, rows, before=(), after=()):
        last_aggs = {
            f"{column}_last": f"max_by({column}, if({column} IS NULL, NULL, pos))"
            for column in before
        }
        first_aggs = {
            f"{column}_first": f"min_by({column}, if({column} IS NULL, NULL, pos))"
            for column in after
        }
        boundary_df = self.outer.with_nearest(
            self._per_segment(rows, last_aggs | first_aggs),
            list(last_aggs),
            list(first_aggs),
        )
        fallback_exprs = [
            f"{column}_last_before AS {column}_before" for column in before
        ]
        fallback_exprs += [
            f"{column}_first_after AS {column}_after" for column in after
        ]
        segment_exprs = _nearest_non_null_exprs(
            before, after, _over_clause(self.key, "_segment")
        )
        nearest_exprs = {
            name: f"coalesce({expr}, {name})" for name, expr in segment_exprs.items()
        }
        return with_columns(
            self._carry(rows, boundary_df, fallback_exprs), nearest_exprs
        ).drop("_segment")

    def with_lags(self, rows, lags):
        # Pad each segment with the rows that precede it. A sparse segment may have only one row, so the
        # overlap can come from up to max_lag earlier segments.
        max_lag = max(offset for _, offset in lags.values())
        tail_fields = ", ".join(
            dict.fromkeys(["pos", *(column for column, _ in lags.values())])
        )
        rank_expr = (
            f"row_number() OVER (PARTITION BY {self.key}, _segment ORDER BY pos DESC)"
        )
        last_rows_df = with_columns(
            self._segmented(rows), {"_from_end": rank_expr}
        ).filter(f"_from_end <= {max_lag}")
        tails_df = self._per_segment(
            last_rows_df,
            {"_tail": f"sort_array(collect_list(struct({tail_fields})), false)"},
        )

        tail_lags = {
            f"_tail{offset}": ("_tail", offset) for offset in range(1, max_lag + 1)
        }
        latest_first_expr = f"flatten(array_compact(array({', '.join(tail_lags)})))"
        overlap_df = self.outer.with_lags(tails_df, tail_lags).selectExpr(
            self.key,
            "pos AS _segment",
            f"inline(slice({latest_first_expr}, 1, {max_lag}))",
        )
        padded_df = self._segmented(rows).unionByName(
            overlap_df, allowMissingColumns=True
        )
        lagged_df = with_columns(
            self._spread(padded_df, "_segment"),
            _lag_exprs(lags, _over_clause(self.key, "_segment")),
        )
        return lagged_df.filter(f"_segment = shiftright(pos, {self.bits})").drop(
            "_segment"
        )

    def with_total_before(self, rows, value_expr, name):
        totals_df = self._per_segment(rows, {"_total": f"sum({value_expr})"})
        joined_df = self._carry(
            rows, self.outer.with_total_before(totals_df, "_total", name), [name]
        )
        segment_sum_expr = _preceding_sum_expr(value_expr, self.key, "_segment")
        return with_columns(joined_df, {name: f"{name} + {segment_sum_expr}"}).drop(
            "_segment"
        )

    def with_aggregates(self, rows, aggregates):
        return self._side(
            aggregate(rows, [self.key], aggregates), self.sizes.runs
        ).join_to(rows, [self.key], "left")

    def with_quantiles(self, rows, quantiles):
        # Bound each quantile with a sketch. Clamping values to those bounds leaves the quantile unchanged, and
        # limits the number of distinct values that Spark's exact percentile has to hold in memory.
        limit = max_group_rows(rows.sparkSession)
        accuracy = math.ceil(2 * (_BRACKET_SIZE + 1) * self.sizes.longest / limit)
        if accuracy > MAX_SKETCH_ACCURACY:
            return self._with_narrowed_quantiles(rows, quantiles)
        # The second term covers the two ranks between which a quantile is interpolated.
        margin = _BRACKET_SIZE / accuracy + 2 / limit
        bound_aggs = {}
        exact_aggs = {}
        for name, (column, probability) in quantiles.items():
            bounds = ", ".join(
                double_literal(p)
                for p in (max(0, probability - margin), min(1, probability + margin))
            )
            bound_aggs[f"_{name}"] = (
                f"approx_percentile({column}, array({bounds}), {accuracy})"
            )
            bound_aggs[f"_{name}_values"] = f"count({column})"
            clamped = f"if({column} IS NULL, NULL, greatest(_{name}[0], least(_{name}[1], {column})))"
            exact_aggs[name] = (
                f"percentile(if(_{name}_values <= {limit}, {column}, {clamped}), {double_literal(probability)})"
            )
        per_run_df = aggregate(
            self.with_aggregates(rows, bound_aggs), [self.key], exact_aggs
        )
        return self._side(per_run_df, self.sizes.runs).join_to(rows, [self.key], "left")

    def _with_narrowed_quantiles(
        self, rows: DataFrame, quantiles: Quantiles
    ) -> DataFrame:
        columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
        values_df = unpivot_columns(rows, [self.key], columns, "_of")
        probabilities = {
            name: probability for name, (_, probability) in quantiles.items()
        }
        per_column_df = summarise_groups(
            values_df, [self.key, "_of"], {}, probabilities
        )
        pivot_aggs = {
            name: f"max(if(_of = '{column}', {name}, NULL))"
            for name, (column, _) in quantiles.items()
        }
        return SideTable.of(aggregate(per_column_df, [self.key], pivot_aggs)).join_to(
            rows, [self.key], "left"
        )

    def join(self, rows, per_run_df, how="inner"):
        matched_df = per_run_df.join(self.runs.hinted(), self.key, "left_semi")
        return SideTable.of(matched_df).join_to(rows, [self.key], how)

    def keep(self, rows):
        return stage(rows)

    def _segmented(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, {"_segment": f"shiftright(pos, {self.bits})"})

    def _per_segment(self, rows: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        summary_df = aggregate(
            self._segmented(rows), [self.key, "_segment"], aggregates
        )
        summary_df = summary_df.withColumnRenamed("_segment", "pos")
        return self.outer.keep(summary_df)

    @staticmethod
    def _side(rows: DataFrame, max_rows: float) -> SideTable:
        return (
            SideTable(rows, small=True)
            if max_rows <= max_broadcast_rows(rows.sparkSession)
            else SideTable.of(rows)
        )

    def _carry(
        self, rows: DataFrame, summary_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        max_segments = self.sizes.total_span / 2**self.bits + 2 * self.sizes.runs
        lookup = self._side(
            summary_df.selectExpr(self.key, "pos AS _segment", *columns), max_segments
        )
        return self._spread(
            self._segmented(rows).join(lookup.hinted(), [self.key, "_segment"]),
            "_segment",
        )
