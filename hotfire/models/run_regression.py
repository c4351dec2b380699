"""Run-level regression that predicts mean thrust from only pressure, duty cycle and age."""

from pyspark.sql import DataFrame

from hotfire.functions.values import all_not_null
from hotfire.models.evaluation import score
from hotfire.models.linear import fit_linear
from hotfire.operators.moments import compute_moments
from hotfire.operators.staging import stage
from hotfire.runs.features import IS_ACCEPTANCE_RUN
from hotfire.schema import AGE_COLUMNS

RUN_TARGET = "thrust_mean"
RUN_INPUTS = (
    "test_pressure",
    *AGE_COLUMNS,
    "duty_cycle",
    "pressure_throughput_interaction",
    "pressure_duty_interaction",
    "throughput_per_hour",
    "pulses_per_hour",
)


def predict_mean_thrust(runs_df: DataFrame) -> DataFrame:
    """Fit a ridge model on the training units' runs and score the test units' post-acceptance runs."""
    columns = [*RUN_INPUTS, RUN_TARGET]
    valid_df = stage(runs_df.select("uid", "sn", "split", "test_id", *columns)).filter(
        all_not_null(RUN_INPUTS)
    )
    train_moments = compute_moments(
        valid_df.filter(f"split = 'train' AND {RUN_TARGET} IS NOT NULL"), columns
    )
    test_df = valid_df.filter(f"split = 'test' AND NOT {IS_ACCEPTANCE_RUN}")
    models = (
        {"ridge": fit_linear(train_moments, RUN_INPUTS, target=RUN_TARGET)}
        if train_moments
        else {}
    )
    return score(test_df, models, ["uid", "sn"], RUN_TARGET).drop(
        "model_name", "residual"
    )
