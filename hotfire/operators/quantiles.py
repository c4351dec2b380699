"""Exact order statistics for groups of any size.

Spark's ``percentile`` collects a whole group in one task. Here only groups within the row limit are sorted
in a task. For a larger group, a histogram finds the small value range (a cell) that contains each target
rank, and the cell is refined the same way until it is small enough to sort. Histograms are aggregated
map-side, so a large group is scanned three times but never shuffled.

Inputs have a non-null numeric column ``value``; group keys must not be null. Internally, a *cells* table
stores each ``_cell`` with its bounds ``_lo`` and ``_hi``, its ``_size``, the number of the group's rows
``_below`` it and the zero-based ``_ranks`` it contains. The *members* are the rows inside the cells, each
with the ``_item`` to return if it is at a target rank.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from hotfire.functions.values import double_literal, interpolate, alias_expressions
from hotfire.operators.frames import aggregate, with_columns, create_local_df
from hotfire.operators.staging import SideTable, stage
from hotfire.session import max_group_rows

NUM_BUCKETS = 4096
_EXTENT_AGGS = {"_size": "count(*)", "_lo": "min(value)", "_hi": "max(value)"}


def summarise_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute aggregates and exact ``{name: probability}`` quantiles of ``value``, one row per group.

    ``df`` is scanned more than once, so stage it first if it is expensive to compute.
    """
    is_large = f"_size > {max_group_rows(df.sparkSession)}"
    groups = SideTable.of(aggregate(df, keys, {**aggregates, **_EXTENT_AGGS}))
    large_groups = groups.narrowed(lambda groups_df: groups_df.filter(is_large))
    if large_groups.frame.isEmpty():
        return _summarise_by_sorting(df, keys, aggregates, quantiles)

    positions = [
        f"({double_literal(probability)} * (_size - 1))"
        for probability in quantiles.values()
    ]
    adjacent_ranks = ", ".join(
        f"floor{position}, ceil{position}" for position in positions
    )
    by_rank_df = _find_values_at_ranks(
        df, keys, large_groups, f"array({adjacent_ranks})"
    )
    exprs = {
        name: _quantile_expr(probability, "_size", "by_rank")
        for name, probability in quantiles.items()
    }
    summary_df = by_rank_df.join(large_groups.hinted(), list(keys)).selectExpr(
        *keys, *aggregates, *alias_expressions(exprs)
    )
    if groups.frame.filter(f"NOT {is_large}").isEmpty():
        return summary_df
    small_groups_df = large_groups.join_to(df, keys, "left_anti")
    return summary_df.unionByName(
        _summarise_by_sorting(small_groups_df, keys, aggregates, quantiles)
    )


def compute_equal_frequency_edges(
    df: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the ``n_bins - 1`` ascending ``edges`` that split each group into equal-frequency bins.

    The number of edges strictly below a value is ``floor(n_bins * smaller / n)``, where ``smaller`` counts
    the group's strictly smaller values. Equal values therefore share a bin.
    """
    groups = SideTable.of(aggregate(df, keys, _EXTENT_AGGS))
    ranks_expr = (
        f"transform(sequence(1, {n_bins - 1}), edge -> (edge * _size - 1) DIV {n_bins})"
    )
    by_rank_df = _find_values_at_ranks(df, keys, groups, ranks_expr).join(
        groups.hinted(), list(keys)
    )
    return by_rank_df.selectExpr(
        *keys, f"transform({ranks_expr}, r -> by_rank[r]) AS edges"
    )


def build_rank_predicates(
    df: DataFrame, order_by: Sequence[str], get_ranks: Callable[[int], Sequence[int]]
) -> list[str]:
    """Build a SQL predicate matching exactly the first r rows, for each r in ``get_ranks(row count)``.

    ``order_by`` lists integer columns that together form a unique key. Only those columns are staged, so
    a table can be split at exact row counts without sorting or copying it.
    """
    return _build_rank_predicates(stage(df.select(*order_by)), get_ranks)


def _build_rank_predicates(
    keys_df: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> list[str]:
    order_by = keys_df.columns
    leading_col = keys_df.columns[0]
    values_df = keys_df.selectExpr(
        f"bigint({leading_col}) AS value", "struct(*) AS _item"
    )
    n_rows, lo, hi = aggregate(values_df, [], _EXTENT_AGGS).first()
    ranks = get_ranks(n_rows)
    predicates = {rank: "false" if rank <= 0 else "true" for rank in ranks}
    if interior_ranks := sorted({rank for rank in ranks if 0 < rank < n_rows}):
        schema = "_cell bigint, _ranks array<bigint>, _below bigint, _size bigint, _lo bigint, _hi bigint"
        root_cell = SideTable.of(
            create_local_df(
                keys_df.sparkSession, [(0, interior_ranks, 0, n_rows, lo, hi)], schema
            )
        )
        resolved_df, tied_df = _select_ranks(
            with_columns(values_df, {"_cell": "0L", "_lo": f"{lo}L", "_hi": f"{hi}L"}),
            [],
            root_cell,
        )
        for rank, item in resolved_df.collect():
            predicates[rank] = _lexicographic_less_than_expr(order_by, item)
        for rank, n_below, value in tied_df.collect():
            tied_keys_df = keys_df.filter(f"{leading_col} = {value}L").drop(leading_col)
            [tiebreaker] = _build_rank_predicates(
                tied_keys_df, lambda _, remaining=rank - n_below: [remaining]
            )
            predicates[rank] = (
                f"({leading_col} < {value}L OR {leading_col} = {value}L AND {tiebreaker})"
            )
    return [predicates[rank] for rank in ranks]


def _quantile_expr(probability: float, size_expr: str, by_rank: str) -> str:
    """Build SQL that interpolates linearly at ``probability * (size - 1)`` in an array or map indexed by rank."""
    position = f"({double_literal(probability)} * ({size_expr} - 1))"
    return interpolate(
        f"{by_rank}[floor{position}]",
        f"{by_rank}[ceil{position}]",
        f"{position} - floor{position}",
    )


def _summarise_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Summarise each group by sorting its values in memory. Groups must be within the row limit."""
    exprs = {
        name: _quantile_expr(probability, "size(_sorted)", "_sorted")
        for name, probability in quantiles.items()
    }
    grouped_df = aggregate(
        df, keys, {**aggregates, "_sorted": "sort_array(collect_list(value))"}
    )
    return grouped_df.selectExpr(*keys, *aggregates, *alias_expressions(exprs))


def _lexicographic_less_than_expr(order_by: Sequence[str], bound: Sequence[int]) -> str:
    if not order_by:
        return "false"
    tiebreaker = _lexicographic_less_than_expr(order_by[1:], bound[1:])
    return (
        f"({order_by[0]} < {bound[0]}L OR {order_by[0]} = {bound[0]}L AND {tiebreaker})"
    )


def _find_values_at_ranks(
    df: DataFrame, keys: Sequence[str], groups: SideTable, ranks_expr: str
) -> DataFrame:
    """Return each group's rank-to-value map ``by_rank`` for ``ranks_expr``, an array expression over its ``_size``."""
    root_cells_df = groups.frame.selectExpr(
        *keys,
        *_EXTENT_AGGS,
        "monotonically_increasing_id() AS _cell",
        "0L AS _below",
        f"array_distinct({ranks_expr}) AS _ranks",
    )
    cells = SideTable.of(root_cells_df)
    bounds = cells.narrowed(
        lambda cells_df: cells_df.select(*keys, "_cell", "_lo", "_hi")
    )
    members_df = bounds.join_to(df.select(*keys, "value"), keys)
    resolved_df, tied_df = _select_ranks(
        members_df.selectExpr("_cell", "_lo", "_hi", "value", "value AS _item"),
        keys,
        cells,
    )
    rank_values_df = resolved_df.union(tied_df.drop("_below"))
    return aggregate(
        rank_values_df,
        keys,
        {"by_rank": "map_from_entries(collect_list(struct(_rank, _item)))"},
    )


def _select_ranks(
    members_df: DataFrame, keys: Sequence[str], cells: SideTable
) -> tuple[DataFrame, DataFrame]:
    """Refine the cells until each can be sorted in one task or contains a single distinct value.

    Returns ``(keys, _rank, _item)`` for ranks in sortable cells, and ``(keys, _rank, _below, value)`` for
    ranks in oversized single-value cells, where ``_below`` counts the group's smaller values.
    """
    is_large = f"_size > {max_group_rows(members_df.sparkSession)}"

    def needs_refinement(table: SideTable) -> bool:
        return not table.frame.filter(f"{is_large} AND _lo < _hi").isEmpty()

    while needs_refinement(cells):
        members_df, cells = _narrow_cells(members_df, keys, cells)
        if needs_refinement(cells):
            members_df = stage(members_df)

    sortable = cells.narrowed(lambda cells_df: cells_df.filter(f"NOT {is_large}"))
    counts_df = aggregate(
        sortable.join_to(members_df, ["_cell"], "left_semi"),
        ["_cell", "_item"],
        {"_size": "count(*)"},
    )
    resolved_df = _locate_ranks(counts_df, "_item", keys, sortable).select(
        *keys, "_rank", "_item"
    )
    return resolved_df, cells.frame.filter(is_large).selectExpr(
        *keys, "explode(_ranks) AS _rank", "_below", "_lo AS value"
    )


def _narrow_cells(
    members_df: DataFrame, keys: Sequence[str], cells: SideTable
) -> tuple[DataFrame, SideTable]:
    """Split each cell into buckets. The buckets that contain a target rank become the new cells."""
    if isinstance(members_df.schema["value"].dataType, IntegralType):
        interior_expr = (
            f"(value DIV greatest(1, _hi DIV {NUM_BUCKETS} - _lo DIV {NUM_BUCKETS}))"
        )
    else:
        interior_expr = f"coalesce(floor(try_divide(value / 2 - _lo / 2, _hi / 2 - _lo / 2) * {NUM_BUCKETS}), 0)"
    # The minimum and maximum get their own buckets, so every iteration makes progress on any distribution.
    bucket_expr = f"CASE value WHEN _lo THEN {-(2**63)}L WHEN _hi THEN {2**63 - 1}L ELSE {interior_expr} END"
    bucketed_df = members_df.selectExpr(
        "_cell", f"{bucket_expr} AS _bucket", "value", "_item"
    )
    bucket_keys = ["_cell", "_bucket"]

    located_df = _locate_ranks(
        aggregate(bucketed_df, bucket_keys, _EXTENT_AGGS), "_bucket", keys, cells
    )
    target_buckets_df = aggregate(
        located_df,
        [*bucket_keys, *keys, *_EXTENT_AGGS, "_below"],
        {"_ranks": "collect_list(_rank)"},
    )
    child_cells = SideTable.of(
        with_columns(target_buckets_df, {"_child": "monotonically_increasing_id()"})
    )
    bounds = child_cells.narrowed(
        lambda cells_df: cells_df.select(*bucket_keys, "_child", "_lo", "_hi")
    )

    def rekey_by_child(df: DataFrame) -> DataFrame:
        return df.drop(*bucket_keys).withColumnRenamed("_child", "_cell")

    return rekey_by_child(
        bounds.join_to(bucketed_df, bucket_keys)
    ), child_cells.narrowed(rekey_by_child)


def _locate_ranks(
    histogram_df: DataFrame, order_by: str, keys: Sequence[str], cells: SideTable
) -> DataFrame:
    """Find the histogram bucket that contains each target ``_rank``, and the row count ``_below`` that bucket."""
    offsets_df = with_columns(
        histogram_df,
        {"_ahead": f"sum(_size) OVER (PARTITION BY _cell ORDER BY {order_by}) - _size"},
    )
    targets = cells.narrowed(
        lambda cells_df: cells_df.select(*keys, "_cell", "_below", "_ranks")
    )
    candidates_df = with_columns(
        offsets_df.join(targets.hinted(), "_cell"),
        {"_below": "_below + _ahead", "_rank": "explode(_ranks)"},
    )
    return candidates_df.filter("_rank >= _below AND _rank < _below + _size")
