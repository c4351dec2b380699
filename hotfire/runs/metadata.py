"""Cleaning of run metadata."""

from pyspark.sql import DataFrame

from hotfire.functions.values import double_literal, finite_or_null
from hotfire.operators.frames import aggregate, with_columns, unpivot_columns
from hotfire.operators.quantiles import summarise_groups
from hotfire.schema import AGE_COLUMNS, FIRST_TRAIN_UNIT, FLAG_COLUMNS, LAST_TRAIN_UNIT

MEDIAN_IMPUTED_METADATA_COLUMNS = ("test_pressure", *AGE_COLUMNS)
UNKNOWN_MODE = "unknown"
SPLIT_EXPR = f"if(sn BETWEEN {FIRST_TRAIN_UNIT} AND {LAST_TRAIN_UNIT}, 'train', 'test')"


def impute_metadata(metadata: DataFrame, missing_flag: bool = False) -> DataFrame:
    """Impute missing values and add the ``split`` column, keeping all rows.

    Pressure and age columns are imputed with their exact median. The anomaly code defaults to 0, the test mode
    to ``unknown`` and null flags to ``missing_flag``.
    """
    finite_df = with_columns(
        metadata,
        {
            column: finite_or_null(column)
            for column in (*MEDIAN_IMPUTED_METADATA_COLUMNS, "anomaly_code")
        },
    )
    unpivoted_df = unpivot_columns(
        finite_df, [], MEDIAN_IMPUTED_METADATA_COLUMNS, "variable"
    )
    medians = dict(
        summarise_groups(unpivoted_df, ["variable"], {}, {"median": 0.5}).collect()
    )
    return with_columns(
        finite_df,
        {
            **{
                column: f"coalesce({column}, {double_literal(medians.get(column, 0))})"
                for column in MEDIAN_IMPUTED_METADATA_COLUMNS
            },
            **{flag: f"coalesce({flag}, {missing_flag})" for flag in FLAG_COLUMNS},
            "anomaly_code": "coalesce(anomaly_code, 0D)",
            "test_mode": f"coalesce(test_mode, '{UNKNOWN_MODE}')",
            "split": SPLIT_EXPR,
        },
    )


def clean_metadata(metadata: DataFrame, missing_flag: bool = False) -> DataFrame:
    """Impute metadata and deduplicate it to one row per run. Medians are computed before deduplication."""
    return impute_metadata(metadata, missing_flag).distinct()


def find_unmatched_runs(metadata: DataFrame, samples: DataFrame) -> DataFrame:
    """Return runs with metadata but no readings (``no_samples``) or readings but no metadata (``no_metadata``)."""
    runs_df = metadata.select("uid", "filename", "sn").distinct()
    sample_counts_df = aggregate(samples, ["uid"], {"n_rows": "count(*)"})
    return (
        runs_df.join(sample_counts_df, "uid", "full")
        .filter("sn IS NULL OR n_rows IS NULL")
        .selectExpr(
            "uid",
            "if(n_rows IS NULL, 'no_samples', 'no_metadata') AS problem",
            "filename",
            "sn",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )
