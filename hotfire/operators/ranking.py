"""Row numbers and running totals within groups that may be too large for a single window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.operators.frames import aggregate, with_columns, create_local_df
from hotfire.operators.staging import SideTable, stage, stage_table


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: the 1-based row number within each group, in ascending order of the ``order_by`` columns.

    The rows are globally sorted and checkpointed, so their order is stable even if an executor is lost.
    Each row number is derived from the row's position in its partition and the sizes of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    staged_df = stage(
        with_columns(
            sorted_df,
            {"_part": "spark_partition_id()", "_id": "monotonically_increasing_id()"},
        )
    )

    partition_stats = sorted(
        aggregate(
            staged_df, ["_part"], {"size": "count(*)", "first_id": "min(_id)"}
        ).collect()
    )
    starts = accumulate((stats.size for stats in partition_stats), initial=1)
    offsets = [
        (stats["_part"], start - stats.first_id)
        for stats, start in zip(partition_stats, starts)
    ]
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "_part int, _shift bigint")
    )
    numbered_df = with_columns(
        staged_df.join(offsets_df, "_part"), {name: "_id + _shift"}
    )
    if keys:
        group_starts = SideTable.of(
            aggregate(numbered_df, keys, {"_first": f"min({name})"})
        )
        numbered_df = with_columns(
            group_starts.join_to(numbered_df, keys), {name: f"{name} - _first + 1"}
        )
    return numbered_df.select(*df.columns, name)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_expr: str, name: str
) -> DataFrame:
    """Add ``name``: the inclusive running total of ``value_expr`` within each group, by ascending ``order_by``.

    Each group is range-partitioned. Totals are computed per partition and offset by the sum of the preceding ones.
    """
    keys_sql = ", ".join(keys)
    staged_df = stage_table(
        with_columns(
            df.repartitionByRange(*keys, order_by), {"_part": "spark_partition_id()"}
        )
    )
    sums_df = aggregate(staged_df, [*keys, "_part"], {"_sum": f"sum({value_expr})"})
    offsets = SideTable.of(
        with_columns(
            sums_df,
            {"_sum": f"sum(_sum) OVER (PARTITION BY {keys_sql} ORDER BY _part) - _sum"},
        )
    )
    running_sum_expr = (
        f"sum({value_expr}) OVER (PARTITION BY {keys_sql}, _part ORDER BY {order_by})"
    )
    joined_df = staged_df.join(offsets.hinted(), [*keys, "_part"])
    return with_columns(joined_df, {name: f"_sum + {running_sum_expr}"}).select(
        *df.columns, name
    )
