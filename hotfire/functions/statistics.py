"""SQL aggregate expressions that return null, rather than NaN or an error, when a statistic is undefined.

Constant columns are detected by comparing min and max, because floating-point error can leave a variance
merged across partitions slightly different from zero.
"""


def is_non_constant(value: str) -> str:
    """Return a predicate that is true if the group has at least two distinct values, and null if it has none."""
    return f"min({value}) < max({value})"


def sample_std(value: str) -> str:
    """Return the sample standard deviation, or null for fewer than two values."""
    return f"CASE WHEN {is_non_constant(value)} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def population_std(value: str) -> str:
    """Return the population standard deviation, or null if there are no values."""
    return f"CASE WHEN {is_non_constant(value)} THEN stddev_pop({value}) WHEN count({value}) > 0 THEN 0D END"


def population_skewness(value: str) -> str:
    """Return the skewness without a sample size correction, or null for constant values."""
    return f"CASE WHEN {is_non_constant(value)} THEN skewness({value}) END"


def adjusted_skewness(value: str) -> str:
    """Return the skewness corrected for sample size: null for fewer than three values, otherwise 0 if constant."""
    n = f"double(count({value}))"
    return (
        f"CASE WHEN {n} < 3 THEN NULL "
        f"WHEN {is_non_constant(value)} THEN skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2) ELSE 0D END"
    )


def _pairwise_complete(x: str, y: str) -> tuple[str, str]:
    return f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there."""
    x, y = _pairwise_complete(x, y)
    std_product = f"(stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"CASE WHEN {is_non_constant(x)} AND {is_non_constant(y)} AND {std_product} > 0 "
        f"THEN greatest(-1D, least(1D, covar_pop({x}, {y}) / {std_product})) END"
    )


def linear_fit(x: str, y: str) -> dict[str, str]:
    """Return ``slope``, ``intercept`` and ``r2`` for the least-squares fit of y on x, all null if x is constant."""
    is_defined = is_non_constant(_pairwise_complete(x, y)[0])
    return {
        "slope": f"CASE WHEN {is_defined} THEN regr_slope({y}, {x}) END",
        "intercept": f"CASE WHEN {is_defined} THEN regr_intercept({y}, {x}) END",
        "r2": f"power({correlation(x, y)}, 2)",
    }


def error_metrics(target: str, residual: str) -> dict[str, str]:
    """Return ``n_rows``, ``rmse``, ``mae`` and ``r2``. For a constant target, r2 is 1 for a perfect fit, else 0."""
    mse = f"avg({residual} * {residual})"
    return {
        "n_rows": "count(*)",
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({residual}))",
        "r2": (
            f"CASE WHEN count(*) < 2 THEN NULL "
            f"WHEN {is_non_constant(target)} THEN 1 - try_divide({mse}, var_pop({target})) "
            f"WHEN avg(abs({residual})) = 0 THEN 1D ELSE 0D END"
        ),
    }
