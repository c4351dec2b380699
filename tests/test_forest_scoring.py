"""Test that a model too large to broadcast is scored in one pass without collecting its nodes to the driver."""

import numpy as np

from hotfire.models.trees.ensemble import (
    NODE_DTYPE,
    MAX_NODES_PER_BATCH,
    TREE_PARTS_SCHEMA,
    ROOT_PART,
    TreeEnsemble,
    make_part_row,
)
from hotfire.operators.frames import with_columns, create_local_df


def test_large_model_is_scored_without_collecting_trees_or_staging_rows(
    spark, monkeypatch
):
    def make_stump(
        tree_id: int,
        part_id: int,
        threshold: float,
        left_value: float,
        right_value: float,
    ):
        nodes = np.array(
            [(0, 1, threshold), (0, 0, left_value), (0, 0, right_value)], NODE_DTYPE
        )
        return make_part_row(tree_id, part_id, nodes, np.zeros(1)).values()

    parts = [
        part
        for i in range(5)
        for part in (make_stump(i, 2, 20_000, 1, 2), make_stump(i, ROOT_PART, i, 0, 0))
    ]
    nodes_per_part = MAX_NODES_PER_BATCH // len(parts) + 1
    padding_exprs = {
        "n_nodes": f"{nodes_per_part}L",
        "nodes": f"rpad(nodes, {nodes_per_part * NODE_DTYPE.itemsize}, x'00')",
    }
    large_model_df = with_columns(
        create_local_df(spark, parts, TREE_PARTS_SCHEMA).repartition(2), padding_exprs
    )
    monkeypatch.delattr(TreeEnsemble, "trees")
    features_df = spark.range(25_000, numPartitions=1).selectExpr("double(id) AS x")
    scored_df = TreeEnsemble(("x",), large_model_df).with_prediction(
        features_df, "prediction"
    )
    assert not scored_df.inputFiles()
    assert scored_df.collect() == [
        (x, min(x, 5) + 5 * (x > 20_000)) for x in range(25_000)
    ]
