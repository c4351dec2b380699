"""The exploration job: data processing, then statistics and chart tables from the saved run dataset."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from hotfire.analysis import statistics
from hotfire.analysis.charts import CHARTS
from hotfire.functions.values import title
from hotfire.operators.frames import run_concurrently, create_local_df
from hotfire.plans.processing import load_run_dataset
from hotfire.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

STAGES = ("process", "statistics", "charts")


def write_statistics(out: OutputFolder) -> DataFrame:
    """Write the summary and correlation tables for the saved run dataset, then write and return the report."""
    dataset_df = load_run_dataset(out)
    stats_out = out / "statistics"
    summary_df, target_corr_df, _ = run_concurrently(
        out.spark,
        [
            lambda: stats_out.report(
                "summary", statistics.summary_statistics(dataset_df)
            ),
            lambda: stats_out.report(
                "target_correlations", statistics.target_correlations(dataset_df)
            ),
            lambda: stats_out.report(
                "correlation_matrix", statistics.correlation_matrix(dataset_df)
            ),
        ],
    )
    scope_summaries = {
        f"summary_{scope}": summary_df.filter(f"scope = '{scope}'")
        for scope in statistics.SCOPES
    }
    report_df = statistics.exploration_report(dataset_df, summary_df, target_corr_df)
    return stats_out.report_all({"exploration_report": report_df, **scope_summaries})[
        "exploration_report"
    ]


def write_charts(out: OutputFolder) -> DataFrame:
    """Write one table per chart from the saved run dataset, and return the row count of each.

    Charts with missing required columns are skipped. The ``titles`` table maps each variable to its label.
    """
    dataset_df = load_run_dataset(out)
    charts_out = out / "charts"
    titles = [(variable, title(variable)) for variable in dataset_df.columns]
    charts_out.report(
        "titles", create_local_df(out.spark, titles, "variable string, title string")
    )

    def write_chart(name: str) -> tuple[str, int]:
        return name, charts_out.report(name, CHARTS[name].build(dataset_df)).count()

    write_jobs = []
    for name, chart in CHARTS.items():
        if missing_cols := sorted(set(chart.needs) - set(dataset_df.columns)):
            log.warning(
                "Skipped the chart %s: the run dataset lacks %s.",
                name,
                ", ".join(missing_cols),
            )
        else:
            write_jobs.append(partial(write_chart, name))
    return create_local_df(
        out.spark,
        run_concurrently(out.spark, write_jobs),
        "chart string, n_rows bigint",
    )


def run_exploration(
    process: Callable[[OutputFolder], DataFrame],
    out: OutputFolder,
    stages: Collection[str] = STAGES,
) -> dict[str, DataFrame]:
    """Run the selected stages and return the result of each.

    ``process`` is the processing job that saves the run dataset. The other stages read that saved dataset,
    so they can be rerun independently after an interruption.
    """
    if unknown_stages := sorted(set(stages) - set(STAGES)):
        raise ValueError(f"Unknown stages {unknown_stages}; choose among {STAGES}.")
    results = {"process": process(out)} if "process" in stages else {}
    writers = {"statistics": write_statistics, "charts": write_charts}
    write_jobs = {
        name: partial(writer, out) for name, writer in writers.items() if name in stages
    }
    return results | dict(
        zip(write_jobs, run_concurrently(out.spark, write_jobs.values()), strict=True)
    )
