"""Queries that evaluate the models in the ``saved_models`` table on the archive's test units, without training."""

from pyspark.sql import DataFrame, SparkSession

from hotfire.models import evaluation
from hotfire.models.bootstrap import bootstrap_error_intervals
from hotfire.models.features import STANDARD_SPEC
from hotfire.models.linear import LinearModel, models_from_terms
from hotfire.operators.staging import stage
from hotfire.plans import modelling
from hotfire.plans.feature_tables import ArchivedRuns
from hotfire.sources.outputs import OutputFolder
from hotfire.sources.tables import read_table


def _load_models(spark: SparkSession, data_dir: str) -> dict[str, LinearModel]:
    return models_from_terms(
        read_table(spark, data_dir, "saved_models"), STANDARD_SPEC.names
    )


def _load_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ArchivedRuns(spark, data_dir).features("test").rows


def _evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, DataFrame]:
    out = OutputFolder.at(spark, output_dir)
    return modelling.evaluate_models(
        _load_models(spark, data_dir), _load_test_features(spark, data_dir), out
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's prediction and residual for every test reading."""
    return evaluation.score(
        _load_test_features(spark, data_dir), _load_models(spark, data_dir)
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each model's overall and per-unit error metrics, and return the overall metrics."""
    return _evaluate(spark, data_dir, output_dir)["model_comparison"]


def unit_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return each model's errors per test unit, to find units it fails to generalise to."""
    return _evaluate(spark, data_dir, output_dir)["unit_errors"]


def error_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's overall and per-unit errors, to assess significance."""
    return bootstrap_error_intervals(score_saved_models(spark, data_dir))


def run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors per test run, to find the runs it fits worst."""
    return evaluation.errors_by_run(
        score_saved_models(spark, data_dir), ArchivedRuns(spark, data_dir).runs()
    )


def errors_by_valve_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors during valve transitions, steady firing and idle periods."""
    return evaluation.errors_by_valve_phase(
        _load_test_features(spark, data_dir), _load_models(spark, data_dir)
    )


def example_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured and predicted thrust over time for three random test runs."""
    source = ArchivedRuns(spark, data_dir)
    return modelling.example_traces(
        source, source.features("test"), _load_models(spark, data_dir)
    )


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, spread, skewness and exact percentiles of each model's test residuals."""
    residuals = score_saved_models(spark, data_dir).select("model_name", "residual")
    return evaluation.residual_diagnostics(stage(residuals))


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail percentiles of each model's absolute error per test unit."""
    return evaluation.estimated_error_percentiles(score_saved_models(spark, data_dir))


def prediction_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10,000 pairs of predicted and measured values per model, with robust axis limits."""
    return evaluation.prediction_scatter(
        stage(score_saved_models(spark, data_dir).drop("sn"))
    )
