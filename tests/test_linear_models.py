"""Test linear models and their validation against least-squares fits on row-level data."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hotfire.models.run_regression import RUN_INPUTS
from hotfire.queries import exploration
from tests.brute_force import fit_ridge
from tests.support import assert_same_rows, run_sql_query

close = partial(pytest.approx, rel=1e-7, abs=1e-10)
to_arrow = partial(pa.Table.from_pandas, preserve_index=False)


def test_mean_thrust_is_predicted_for_test_runs_after_acceptance(spark, awkward):
    runs = (
        run_sql_query("run_features", awkward)
        .to_pandas()
        .dropna(subset=list(RUN_INPUTS))
    )
    model = fit_ridge(
        runs[runs.split == "train"].dropna(subset="thrust_mean"),
        RUN_INPUTS,
        target="thrust_mean",
    )
    post_acceptance_runs = runs[(runs.split == "test") & (runs.test_id > 12)]
    expected = post_acceptance_runs[["uid", "sn", "thrust_mean"]].assign(
        prediction=model.predict(post_acceptance_runs)
    )
    assert_same_rows(
        exploration.run_level_regression(spark, awkward), to_arrow(expected)
    )
