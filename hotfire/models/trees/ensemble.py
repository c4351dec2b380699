"""A trained regression tree ensemble, stored as a DataFrame because a deep forest may not fit in one process."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hotfire.operators.frames import coalesce_batches
from hotfire.operators.staging import new_staging_path, stage_iteration
from hotfire.sources.files import qualify_path, read_in_task, write_in_task

# A tree is an array of nodes with the root first. Rows whose feature exceeds ``value`` go to node left + 1, the
# others to node left. A leaf has left = 0, and its ``value`` is its contribution to the prediction.
NODE_DTYPE = np.dtype([("feature", "<i2"), ("left", "<i4"), ("value", "<f8")])

# One row per tree part: the root part (``graft`` = -1), or a subtree replacing the root part's leaf at index ``graft``.
# ``gains`` is the squared error reduction from the part's splits, per feature. Predictions are clipped to the minimum
# ``floor`` and the maximum ``ceiling``.
TREE_PARTS_SCHEMA = "tree long, graft long, n_nodes long, nodes binary, gains array<double>, floor double, ceiling double"
ROOT_PART = -1
MAX_NODES_PER_BATCH = 1 << 22
# Small enough for a batch to stay in the CPU cache during tree traversal.
_ROWS_PER_BATCH = 1 << 13


def make_part_row(
    tree_id: int,
    leaf_idx: int,
    nodes: np.ndarray,
    gains: np.ndarray,
    floor: float = -np.inf,
    ceiling: float = np.inf,
) -> dict:
    """Build a row matching ``TREE_PARTS_SCHEMA``."""
    row = {
        "tree": tree_id,
        "graft": leaf_idx,
        "n_nodes": len(nodes),
        "nodes": nodes.tobytes(),
    }
    return row | {
        "gains": gains.tolist(),
        "floor": float(floor),
        "ceiling": float(ceiling),
    }


def convert_bins_to_thresholds(tree: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a copy of ``tree`` with each split's bin index replaced by its feature value threshold."""
    tree, is_split = tree.copy(), tree["left"] > 0
    tree["value"][is_split] = edges[
        tree["feature"][is_split], tree["value"][is_split].astype(int)
    ]
    return tree


def find_leaves(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row of a feature matrix, traversing the tree level by level in batches."""
    flat_matrix = np.ascontiguousarray(matrix).ravel()
    leaves = np.zeros(len(matrix), np.intp)
    feature = tree["feature"].copy()
    left = tree["left"].astype(np.intp)
    value = tree["value"].copy()
    for start in range(0, len(matrix), _ROWS_PER_BATCH):
        row_ids = np.arange(start, min(start + _ROWS_PER_BATCH, len(matrix)))
        nodes = np.zeros_like(row_ids)
        while len(row_ids):
            if not (children := left.take(nodes)).all():
                leaves[row_ids], non_leaf = nodes, np.flatnonzero(children > 0)
                row_ids = row_ids.take(non_leaf)
                nodes = nodes.take(non_leaf)
                children = children.take(non_leaf)
            nodes = children + (
                flat_matrix.take(row_ids * matrix.shape[1] + feature.take(nodes))
                > value.take(nodes)
            )
    return leaves


def predict(trees: Iterable[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Sum the trees' leaf values for each row of a feature matrix."""
    return sum(
        (tree["value"][find_leaves(tree, matrix)] for tree in trees),
        np.zeros(len(matrix)),
    )


def _assemble_tree(parts: Sequence[Row]) -> np.ndarray:
    """Assemble a complete tree from its parts. The root part must come first."""
    tree = np.frombuffer(bytearray().join(part.nodes for part in parts), NODE_DTYPE)
    offset = parts[0].n_nodes
    for part in parts[1:]:
        children = tree["left"][offset : offset + part.n_nodes]
        children[children > 0] += offset
        tree[part.graft] = tree[offset]
        offset += part.n_nodes
    return tree


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble of regression trees over named features. ``parts`` follows ``TREE_PARTS_SCHEMA``."""

    features: tuple[str, ...]
    parts: DataFrame

    @classmethod
    def from_frame(cls, parts_df: DataFrame, features: Sequence[str]) -> "TreeEnsemble":
        """Load an ensemble from a DataFrame produced by ``to_frame``."""
        return cls(tuple(features), parts_df)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the DataFrame used to save the model."""
        return self.parts

    def trees(self, ids: Iterable[int]) -> list[np.ndarray]:
        """Collect the given trees to the driver. Each tree's size is bounded by its depth or leaf limit."""
        parts = sorted(
            self.parts.filter(F.col("tree").isin(*ids)).collect(),
            key=lambda row: (row.tree, row.graft),
        )
        return [
            _assemble_tree(list(tree_parts))
            for _, tree_parts in groupby(parts, lambda row: row.tree)
        ]

    @cached_property
    def _summaries(self) -> list[Row]:
        agg_exprs = (
            F.sum("n_nodes").alias("n_nodes"),
            F.min("floor").alias("floor"),
            F.max("ceiling").alias("ceiling"),
        )
        return sorted(self.parts.groupBy("tree").agg(*agg_exprs).collect())

    @cached_property
    def _trees_in_task(self) -> Callable[[], Iterable[np.ndarray]]:
        """A tree loader for tasks. Small models are broadcast; large ones are read tree by tree from shared storage."""
        spark = self.parts.sparkSession
        if sum(summary.n_nodes for summary in self._summaries) <= MAX_NODES_PER_BATCH:
            broadcast_trees = spark.sparkContext.broadcast(
                self.trees(summary.tree for summary in self._summaries)
            )
            return lambda: broadcast_trees.value
        staging_dir = qualify_path(spark, new_staging_path(spark, "trees"))

        def write_tree(parts_table: pa.Table) -> pa.Table:
            tree_parts = [
                Row(**part) for part in parts_table.sort_by("graft").to_pylist()
            ]
            write_in_task(
                path := f"{staging_dir}/{tree_parts[0].tree}",
                [_assemble_tree(tree_parts).tobytes()],
            )
            return pa.table({"tree": [tree_parts[0].tree], "path": [path]})

        paths_df = stage_iteration(
            self.parts.groupBy("tree").applyInArrow(
                write_tree, "tree long, path string"
            )
        )
        paths = [path for _, path in sorted(paths_df.collect())]
        return lambda: (np.frombuffer(read_in_task(path), NODE_DTYPE) for path in paths)

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column in a single pass over ``df``, regardless of model size."""
        load_trees = self._trees_in_task

        @F.arrow_udf("double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in coalesce_batches(
                map(pa.RecordBatch.from_struct_array, batches)
            ):
                matrix = np.column_stack(
                    [column.to_numpy(zero_copy_only=False) for column in chunk.columns]
                )
                yield pa.array(predict(load_trees(), matrix))

        df = df.withColumn(output_col, predict_udf(F.struct(*self.features)))
        floor = min(tree.floor for tree in self._summaries)
        ceiling = max(tree.ceiling for tree in self._summaries)
        return df.withColumn(
            output_col, F.greatest(F.lit(floor), F.least(F.lit(ceiling), output_col))
        )

    def importance(self) -> np.ndarray:
        """Return each feature's fraction of the total squared error reduction, or all zeros if there are no splits."""
        gain_exprs = (F.sum(F.col("gains")[i]) for i in range(len(self.features)))
        gains = np.array(self.parts.agg(*gain_exprs).first())
        return gains / (gains.sum() or 1.0)
