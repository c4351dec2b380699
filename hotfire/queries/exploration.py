"""Queries on the archive's run dataset: run-level features, statistics and chart data.

Each query rebuilds the dataset. To compute many results, run ``statistics_report`` and ``chart_tables`` with
the same ``output_dir``, so that the dataset is saved once and reused.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hotfire.analysis import charts, statistics
from hotfire.models.run_regression import predict_mean_thrust
from hotfire.operators.frames import with_columns
from hotfire.operators.staging import stage
from hotfire.plans import exploration, processing
from hotfire.runs import features
from hotfire.schema import PERFORMANCE_COLUMNS, RUN_METRICS
from hotfire.sources.outputs import OutputFolder
from hotfire.sources.tables import Archive


def _build_dataset(
    spark: SparkSession, data_dir: str, figures: Sequence[str] = RUN_METRICS
) -> DataFrame:
    return processing.build_run_dataset(Archive.read(spark, data_dir), figures)


def _stage_dataset_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Stage only the given ``columns`` of the dataset, for queries that read them several times."""
    return stage(
        _build_dataset(
            spark, data_dir, [name for name in columns if name in RUN_METRICS]
        ).select(*columns)
    )


def _build_chart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    chart = charts.CHARTS[name]
    return chart.build(_stage_dataset_columns(spark, data_dir, chart.needs))


def _ensure_saved_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> OutputFolder:
    out = OutputFolder.at(spark, output_dir)
    if not processing.get_run_dataset_table(out).exists():
        processing.process_archive(Archive.read(spark, data_dir), out)
    return out


def statistics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the statistics tables of the saved run dataset, and return the exploration report."""
    return exploration.write_statistics(
        _ensure_saved_dataset(spark, data_dir, output_dir)
    )


def chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data table for every chart of the saved run dataset, and return each table's row count."""
    return exploration.write_charts(_ensure_saved_dataset(spark, data_dir, output_dir))


def mode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each run's test mode, using the modes found in the data."""
    return features.with_mode_flags(
        _stage_dataset_columns(spark, data_dir, ["uid", "test_mode"])
    ).drop("test_mode")


def acceptance_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level, spread and trend of each test unit's performance in its acceptance tests."""
    return features.compute_acceptance_baselines(
        _build_dataset(spark, data_dir, PERFORMANCE_COLUMNS)
    )


def run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run dataset with mode flags, acceptance baselines, interaction terms and ageing ratios."""
    return features.run_features(stage(_build_dataset(spark, data_dir)))


def run_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run features, excluding identifiers, anomaly labels and the test units' acceptance runs."""
    return features.model_table(
        run_features(spark, data_dir), without_acceptance_runs=True
    )


def run_level_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean thrust of each later test run using only pressure, duty cycle and age."""
    return predict_mean_thrust(
        with_columns(_build_dataset(spark, data_dir), features.DERIVED_FEATURES)
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the run dataset for train, test and all runs."""
    return statistics.summary_statistics(stage(_build_dataset(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric columns of the run dataset."""
    return statistics.correlation_matrix(_build_dataset(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the run-level variables by the strength of their correlation with mean thrust."""
    return statistics.target_correlations(_build_dataset(spark, data_dir))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, duplicate rows and negative means in the run dataset."""
    return statistics.data_quality(_build_dataset(spark, data_dir))


def ageing_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends of performance against each measure of age, across all units."""
    return charts.ageing_trends(_build_dataset(spark, data_dir, PERFORMANCE_COLUMNS))


def unit_degradation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each unit's thrust and flow change with cumulative propellant use."""
    return charts.unit_degradation_rates(
        _build_dataset(spark, data_dir, PERFORMANCE_COLUMNS)
    )


def anomalies_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous runs per split."""
    return charts.anomalies_by_split(_build_dataset(spark, data_dir, figures=()))


def anomalies_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous runs per unit."""
    return charts.anomalies_by_unit(_build_dataset(spark, data_dir, figures=()))


def top_anomaly_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent anomaly codes."""
    return charts.top_anomaly_codes(_build_dataset(spark, data_dir, figures=()))


def performance_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of mean thrust and mean flow, with summary markers."""
    return _build_chart(spark, data_dir, "performance_histograms")


def split_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test histograms of four key variables."""
    return _build_chart(spark, data_dir, "split_histograms")


def anomaly_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of mean thrust for normal and anomalous runs."""
    return _build_chart(spark, data_dir, "anomaly_histograms")


def box_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of performance, pressure and age per split."""
    return _build_chart(spark, data_dir, "box_by_split")


def box_by_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of performance per inlet pressure."""
    return _build_chart(spark, data_dir, "box_by_pressure")


def outlying_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose performance is outside the box-plot fences for their inlet pressure."""
    return charts.outlier_runs(
        _stage_dataset_columns(
            spark, data_dir, ["uid", "sn", "test_pressure", *PERFORMANCE_COLUMNS]
        )
    )


def box_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of performance per test mode."""
    return _build_chart(spark, data_dir, "box_by_mode")


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for mean thrust and mean flow."""
    return _build_chart(spark, data_dir, "normal_qq")


def degradation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime performance series for the first three units of each split."""
    return _build_chart(spark, data_dir, "degradation_series")


def performance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of performance against pressure and age."""
    return charts.performance_points(
        _build_dataset(spark, data_dir, PERFORMANCE_COLUMNS)
    )


def pair_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 runs with four key variables."""
    return charts.pair_sample(_build_dataset(spark, data_dir, PERFORMANCE_COLUMNS))
