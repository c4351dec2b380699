"""A collection of recordings in which the few oversized runs are processed separately from the rest."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.operators.frames import aggregate, union_all
from hotfire.operators.layouts import (
    RunLayout,
    RunSizes,
    SegmentedRuns,
    WholeRunLayout,
    estimate_task_count,
)
from hotfire.operators.staging import SideTable, stage_table
from hotfire.session import temporary_conf_defaults, max_group_rows

# Up to this many long runs are selected with a literal IN filter, which can be pushed down to the scan.
MAX_LISTED_RUNS = 100
# A scan task holds only one copy of its rows, so it can take as many as several tasks that sort and aggregate.
_TASKS_PER_SCAN = 4

ReadingsTransform = Callable[[DataFrame, RunLayout], DataFrame]


@dataclass(frozen=True)
class Recordings:
    """Readings from many runs, split by run length into parts that each have a suitable layout."""

    parts: tuple[tuple[DataFrame, RunLayout], ...]

    @classmethod
    def of(
        cls,
        readings_df: DataFrame,
        key: str = "uid",
        lengths_df: DataFrame | None = None,
    ) -> "Recordings":
        """Choose each run's layout from its row count ``n`` and position ``span``, computed unless provided."""
        spark = readings_df.sparkSession
        limit = max_group_rows(spark)
        n_rows = readings_df.count()
        if lengths_df is None:
            lengths_df = aggregate(
                readings_df,
                [key],
                {"n": "count(*)", "span": "double(max(pos)) - min(pos)"},
            )
        long_run_stats = SideTable.of(lengths_df.filter(f"n > {limit}"))
        long_runs = long_run_stats.narrowed(lambda df: df.select(key))
        collected_stats = long_run_stats.frame.select(key, "n", "span").take(
            MAX_LISTED_RUNS + 1
        )
        if not collected_stats:
            return cls(
                (
                    (
                        readings_df,
                        WholeRunLayout(key, estimate_task_count(spark, n_rows)),
                    ),
                )
            )

        if long_runs.small and len(collected_stats) <= MAX_LISTED_RUNS:
            keys, counts, spans = zip(*collected_stats, strict=True)
            sizes = RunSizes(
                len(keys), max(counts), max(spans), sum(spans), sum(counts)
            )
            is_long = F.col(key).isin(*keys)
            regular_df = readings_df.filter(~is_long)
            long_df = readings_df.filter(is_long)
        else:
            size_exprs = "count(*)", "max(n)", "max(span)", "sum(span)", "sum(n)"
            sizes = RunSizes(*long_run_stats.frame.selectExpr(*size_exprs).first())
            regular_df, long_df = (
                long_runs.join_to(readings_df, [key], how)
                for how in ("left_anti", "left_semi")
            )
        regular_layout = WholeRunLayout(
            key, estimate_task_count(spark, n_rows - sizes.total_rows)
        )
        return cls(
            (
                (regular_df, regular_layout),
                (long_df, SegmentedRuns.covering(key, long_runs, sizes)),
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The union of all parts as one DataFrame."""
        return union_all(df for df, _ in self.parts)

    @property
    def file_tasks(self) -> int:
        """The task count for writing one file per run. Tasks are not coalesced by size, due to per-file overhead."""
        shuffle_partitions = int(
            self.parts[0][0].sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return max(shuffle_partitions, self._tasks)

    @property
    def _tasks(self) -> int:
        return sum(layout.tasks or 0 for _, layout in self.parts)

    def small_scans(self) -> AbstractContextManager:
        """Return a context manager that bounds the rows per task when scanning this data or staged copies of it.

        A task that feeds a wide shuffle buffers all of its input, and Spark sizes it by compressed bytes alone.
        """
        spark = self.parts[0][0].sparkSession
        n_scan_tasks = self._tasks // _TASKS_PER_SCAN
        exceeds_default = n_scan_tasks > spark.sparkContext.defaultParallelism
        return temporary_conf_defaults(
            spark,
            (
                {"spark.sql.files.minPartitionNum": str(n_scan_tasks)}
                if exceeds_default
                else {}
            ),
        )

    def transform(self, func: ReadingsTransform) -> "Recordings":
        """Apply ``func(df, layout)`` to every part. It may drop rows from a run but must not add any."""
        return Recordings(
            tuple((func(df, layout), layout) for df, layout in self.parts)
        )

    def compute(self, func: ReadingsTransform) -> DataFrame:
        """Apply ``func(df, layout)`` to every part and union the results."""
        return self.transform(func).rows

    def only(self, runs_df: DataFrame) -> "Recordings":
        """Filter to the recordings whose key appears in ``runs_df``."""
        return self.transform(
            lambda df, layout: layout.join(
                df, runs_df.select(layout.key).distinct(), "left_semi"
            )
        )

    def joined(self, runs_df: DataFrame) -> "Recordings":
        """Inner join the readings with ``runs_df``, which must have one row per key."""
        return self.transform(lambda df, layout: layout.join(df, runs_df))

    def kept(self) -> "Recordings":
        """Prepare expensive rows for one downstream step: stage only the long runs, which it reads repeatedly."""
        return self.transform(lambda df, layout: layout.keep(df))

    def staged(self) -> "Recordings":
        """Stage every part as Parquet so that several downstream steps can reuse expensive rows."""
        return self.transform(lambda df, _: stage_table(df))
