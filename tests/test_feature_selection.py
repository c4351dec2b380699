"""Test feature ranking, components and feature elimination against models refitted on row-level data."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from hotfire.models import selection
from hotfire.operators.moments import Moments
from tests.support import settings

close = partial(pytest.approx, rel=1e-7, abs=1e-10)


def leave_one_out_subsets(features: list[str]) -> list[list[str]]:
    return [[name for name in features if name != excluded] for excluded in features]


def test_constant_and_perfect_features_break_ties_by_feature_order():
    x, noise = np.random.default_rng(2).normal(size=(2, 50))
    columns = {
        "flat": np.full(50, 0.1),
        "noisy": x + noise,
        "level": np.ones(50),
        "exact": 3 * x,
        "other": x**3,
    }
    moments = Moments.of_matrix([*columns, "thrust"], np.stack([*columns.values(), x]))
    scores = selection.compute_f_scores(moments, list(columns))
    assert (scores[0], scores[2], scores[3]) == (0, 0, math.inf)
    steps = selection.eliminate_by_holdout_rmse(
        moments, moments, ["flat", "level", "noisy", "other"]
    )
    assert [step.removed for step in steps] == [None, "flat"]
    assert selection.select_best_step(steps) is steps[1]
