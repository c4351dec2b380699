"""Descriptive statistics, correlations and data quality checks for the run dataset."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from hotfire.functions.statistics import adjusted_skewness, correlation, sample_std
from hotfire.functions.values import finite_or_null
from hotfire.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    unpivot_columns,
    union_all,
)
from hotfire.operators.quantiles import summarise_groups
from hotfire.schema import PERFORMANCE_COLUMNS, SIGNALS, SPLITS

SCOPES = (*SPLITS, "all")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_STATS = (
    "n",
    "mean",
    "median",
    "std",
    "min_value",
    "max_value",
    "q1",
    "q3",
    "iqr",
    "skewness",
)
TOP_CORRELATIONS = 15

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def numeric_variables(dataset: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the run id."""
    return [
        f.name
        for f in dataset.schema
        if isinstance(f.dataType, NumericType) and f.name != "uid"
    ]


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``SUMMARY_STATS`` of ``value`` for each group, with exact quartiles."""
    agg_exprs = {
        "n": "count(*)",
        "mean": "avg(value)",
        "std": sample_std("value"),
        "min_value": "min(value)",
        "max_value": "max(value)",
        "skewness": adjusted_skewness("value"),
    }
    summary = summarise_groups(df, keys, agg_exprs, QUARTILES)
    return with_columns(summary, {"iqr": "q3 - q1"}).select(*keys, *SUMMARY_STATS)


def describe_by_scope(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Summarise ``columns`` per split and overall. A column with no values still gets a row."""
    keys = ["scope", label_col]
    scoped = with_columns(df, {"scope": "explode(array(split, 'all'))"})
    summary = describe(unpivot_columns(scoped, ["scope"], columns, label_col), keys)
    all_keys = create_local_df(
        df.sparkSession, product(SCOPES, columns), f"scope string, {label_col} string"
    )
    return with_columns(all_keys.join(summary, keys, "left"), {"n": "coalesce(n, 0)"})


def summary_statistics(dataset: DataFrame) -> DataFrame:
    """Summarise every numeric variable for the train split, the test split and all runs."""
    return describe_by_scope(dataset, numeric_variables(dataset), "variable")


def correlation_matrix(dataset: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric variables, using pairwise-complete runs.

    ``in_heatmap`` flags the cells shown in the heatmap: the lower triangle, excluding ``test_id``.
    """
    variables = numeric_variables(dataset)
    triangle = _correlate_pairs(
        dataset,
        variables,
        list(combinations_with_replacement(range(len(variables)), 2)),
    )
    symmetric_pairs_expr = "array_distinct(array(struct(i, j), struct(j AS i, i AS j)))"
    names_expr = _sql_string_array(variables)
    return triangle.selectExpr(f"inline({symmetric_pairs_expr})", "n", "r").selectExpr(
        f"{names_expr}[i] AS variable_a",
        f"{names_expr}[j] AS variable_b",
        "n",
        "r",
        f"i >= j AND 'test_id' NOT IN ({names_expr}[i], {names_expr}[j]) AS in_heatmap",
    )


def target_correlations(dataset: DataFrame) -> DataFrame:
    """Correlate non-target variables with mean thrust and mean flow, ranked by absolute correlation with thrust."""
    variables = [
        *PERFORMANCE_COLUMNS,
        *(
            name
            for name in numeric_variables(dataset)
            if name not in PERFORMANCE_COLUMNS
        ),
    ]
    pairs = list(
        product(
            range(len(PERFORMANCE_COLUMNS), len(variables)),
            range(len(PERFORMANCE_COLUMNS)),
        )
    )
    correlations = with_columns(
        _correlate_pairs(dataset, variables, pairs),
        {"variable": f"{_sql_string_array(variables)}[i]"},
    )
    pivot_exprs = {
        f"r_{signal}": f"max(if(j = {j}, r, NULL))" for j, signal in enumerate(SIGNALS)
    }
    ranked = sorted(
        aggregate(correlations, ["variable"], pivot_exprs).collect(),
        key=lambda row: (row.r_thrust is None, -abs(row.r_thrust or 0), row.variable),
    )
    rows = [(*row, rank) for rank, row in enumerate(ranked, start=1)]
    return create_local_df(
        dataset.sparkSession,
        rows,
        "variable string, r_thrust double, r_mfr double, rank_no int",
    )


def data_quality(dataset: DataFrame) -> DataFrame:
    """Count nulls per column, total rows, duplicate rows and runs with negative mean thrust or flow."""
    checks = [
        ("missing", column, f"if({column} IS NULL, copies, 0)")
        for column in dataset.columns
    ]
    checks += [("total_rows", "*", "copies"), ("duplicate_rows", "*", "copies - 1")]
    checks += [
        (f"negative_{signal}", "*", f"if({signal}_mean < 0, copies, 0)")
        for signal in SIGNALS
    ]
    check_structs = ", ".join(
        f"struct('{measure}' AS measure, '{column}' AS column_name, coalesce(sum({count_expr}), 0) AS n)"
        for measure, column, count_expr in checks
    )
    distinct_rows = aggregate(dataset, dataset.columns, {"copies": "count(*)"})
    return aggregate(
        distinct_rows, [], {"results": f"array({check_structs})"}
    ).selectExpr("inline(results)")


def exploration_report(
    dataset: DataFrame, summary: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Report run counts, data quality, summaries and top correlations as ``section, item, statistic, value`` rows."""
    count_exprs = {
        "total": "count(*)",
        **{split: f"count_if(split = '{split}')" for split in SPLITS},
    }
    overview = aggregate(dataset, [], count_exprs)
    quality = data_quality(dataset).filter(
        "column_name = '*' AND measure != 'total_rows'"
    )
    top_correlations = correlations.filter(
        f"rank_no <= {TOP_CORRELATIONS}"
    ).withColumnsRenamed({f"r_{signal}": f"{signal}_mean" for signal in SIGNALS})
    return union_all(
        [
            _unpivot_to_report_rows(
                overview, "'overview'", "'runs'", list(count_exprs)
            ),
            quality.selectExpr(
                "'quality' AS section",
                "'runs' AS item",
                "measure AS statistic",
                "double(n) AS value",
            ),
            _unpivot_to_report_rows(
                summary.filter("scope != 'all'"), "scope", "variable", SUMMARY_STATS
            ),
            _unpivot_to_report_rows(
                top_correlations, "'top_correlations'", "variable", PERFORMANCE_COLUMNS
            ),
        ]
    )


def estimated_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's exact count ``n`` and approximate percentiles ``pNN`` of ``value`` in a single pass."""
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    sketch_expr = f"approx_percentile(value, array({probabilities}), {SKETCH_ACCURACY})"
    percentile_exprs = {
        f"p{percentile:02d}": f"{sketch_expr}[{i}]"
        for i, percentile in enumerate(percentiles)
    }
    return aggregate(df, keys, {"n": "count(*)", **percentile_exprs})


def estimated_signal_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of thrust and flow per unit from raw readings with an ``sn`` column."""
    cleaned = with_columns(
        readings, {signal: finite_or_null(signal) for signal in SIGNALS}
    )
    values = unpivot_columns(cleaned, ["sn"], SIGNALS, "signal")
    return estimated_percentiles(values, ["sn", "signal"], (1, 25, 50, 75, 99))


def _sql_string_array(names: Sequence[str]) -> str:
    return "array({})".format(", ".join(f"'{name}'" for name in names))


def _correlate_pairs(
    dataset: DataFrame, variables: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return ``i, j, n, r`` for the given column pairs. Each task partially aggregates its runs to one row per pair."""
    vectors = dataset.selectExpr(
        "array({}) AS numbers".format(", ".join(f"double({v})" for v in variables))
    )
    # A null placeholder row keeps every pair in the result even if the dataset is empty.
    placeholder = create_local_df(
        dataset.sparkSession, [(None,)], "numbers array<double>"
    )
    n_variables = len(variables)
    pair_ids = ", ".join(str(i * n_variables + j) for i, j in pairs)
    pair_values = (
        vectors.union(placeholder)
        .selectExpr("numbers", f"explode(array({pair_ids})) AS pair")
        .selectExpr(
            "pair",
            f"numbers[pair DIV {n_variables}] AS x",
            f"numbers[pair % {n_variables}] AS y",
        )
    )
    pair_stats = aggregate(
        pair_values, ["pair"], {"n": "count(x, y)", "r": correlation("x", "y")}
    )
    return pair_stats.selectExpr(
        f"int(pair DIV {n_variables}) AS i", f"pair % {n_variables} AS j", "n", "r"
    )


def _unpivot_to_report_rows(
    df: DataFrame, section_expr: str, item_expr: str, statistics: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', double({name})" for name in statistics)
    return df.selectExpr(
        f"{section_expr} AS section",
        f"{item_expr} AS item",
        f"stack({len(statistics)}, {stack_args}) AS (statistic, value)",
    )
