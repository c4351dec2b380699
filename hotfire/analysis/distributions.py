"""Compute the data for histograms, box plots and normal probability plots.

Each function takes a long-format DataFrame with group keys and a non-null ``value``, and scans it more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hotfire.analysis.statistics import QUARTILES
from hotfire.functions.normal import normal_quantile
from hotfire.functions.statistics import correlation, linear_fit, is_non_constant
from hotfire.functions.values import outlier_fences
from hotfire.operators.frames import aggregate, with_columns
from hotfire.operators.quantiles import summarise_groups
from hotfire.operators.ranking import with_row_number
from hotfire.operators.staging import SideTable


def histogram(df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Count values in ``bins`` equal-width bins over each group's range, including empty bins and the group ``mean``.

    The last bin includes its upper edge. The range of a constant group is widened by 0.5 on both sides.
    """
    margin_expr = f"if({is_non_constant('value')}, 0D, 0.5D)"
    range_exprs = {
        "lo": f"min(value) - {margin_expr}",
        "hi": f"max(value) + {margin_expr}",
        "mean": "avg(value)",
    }
    ranges = SideTable.of(aggregate(df, keys, range_exprs))
    bin_expr = (
        f"int(least(floor(try_divide((value - lo) * {bins}, hi - lo)), {bins - 1}))"
    )
    binned = with_columns(ranges.join_to(df, keys), {"bin_no": bin_expr})
    counts = aggregate(binned, [*keys, "bin_no"], {"n": "count(*)"})
    all_bins = with_columns(
        ranges.frame, {"bin_no": f"explode(sequence(0, {bins - 1}))"}
    )
    return all_bins.join(counts, [*keys, "bin_no"], "left").selectExpr(
        *keys,
        "bin_no",
        f"lo + (hi - lo) * bin_no / {bins} AS bin_low",
        f"if(bin_no = {bins - 1}, hi, lo + (hi - lo) * (bin_no + 1) / {bins}) AS bin_high",
        "coalesce(n, 0) AS n",
        "mean",
    )


def box_plot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, exact quartiles, whiskers and sorted outliers (``fliers``) for each group.

    A whisker extends to the most extreme value within the outlier fences, and never ends inside the box.
    """
    quartiles = SideTable.of(summarise_groups(df, keys, {}, QUARTILES))
    lower, upper = outlier_fences("q1", "q3")
    return aggregate(
        quartiles.join_to(df, keys),
        keys,
        {
            "n": "count(*)",
            "mean": "avg(value)",
            **{quartile: f"min({quartile})" for quartile in QUARTILES},
            "whisker_low": f"min(if(value BETWEEN {lower} AND q1, value, q1))",
            "whisker_high": f"max(if(value BETWEEN q3 AND {upper}, value, q3))",
            "fliers": f"sort_array(collect_list(if(value < {lower} OR value > {upper}, value, NULL)))",
        },
    )


def fliers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return box plot outliers as rows with their group's fences. Unlike an array column, this has no size limit."""
    quartiles = SideTable.of(summarise_groups(df, keys, {}, QUARTILES))
    lower, upper = outlier_fences("q1", "q3")
    with_fences = with_columns(
        quartiles.join_to(df, keys), {"lower_fence": lower, "upper_fence": upper}
    )
    return with_fences.filter("value NOT BETWEEN lower_fence AND upper_fence").drop(
        *QUARTILES
    )


def normal_probability_plot(
    df: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Pair each group's sorted values with normal quantiles and fit a least-squares line.

    The plotting positions are Filliben's (1975) estimates of the medians of uniform order statistics.
    ``tie_breaker`` is a unique column that avoids skew by letting equal values be split across tasks.
    """
    ranked = with_row_number(df, keys, ["value", tie_breaker], "rank_no")
    with_counts = SideTable.of(aggregate(df, keys, {"n": "count(*)"})).join_to(
        ranked, keys
    )
    position_expr = """
        CASE rank_no WHEN n THEN power(0.5D, 1 / n)
                     WHEN 1 THEN -expm1(ln(0.5D) / n)
                     ELSE (rank_no - 0.3175D) / (n + 0.365D) END"""
    points = with_columns(
        with_columns(with_counts, {"p": position_expr}),
        {"normal_quantile": normal_quantile("p")},
    )
    fit_exprs = {
        **linear_fit("normal_quantile", "value"),
        "r": correlation("normal_quantile", "value"),
    }
    fits = SideTable.of(aggregate(points, keys, fit_exprs))
    return fits.join_to(points, keys).select(
        *keys, "rank_no", "value", "normal_quantile", "slope", "intercept", "r"
    )
