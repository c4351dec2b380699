"""Connected components over a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.llm.corpus import saved
from hotfire.session import max_group_rows

_EDGE_SCHEMA = "high long, low long"


def update_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a copy of ``labels`` (each node's smallest reachable node) updated with the new edges."""
    labels = labels.copy()
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("high", "low") for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[
        update_component_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    ]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )


def _contract_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    """Contract edges into stars within each partition, about ``max_edges`` at a time, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) > max_edges:
                yield _to_star_edges(buffered)
                buffered = []
        if buffered:
            yield _to_star_edges(buffered)

    return saved(edges.mapInArrow(contract_partition, _EDGE_SCHEMA))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return saved(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable id) for every node connected to a smaller id.

    ``input_edges`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until the
    graph consists of stars or the remaining edges fit in one task. High-degree nodes only go through
    aggregations, or joins whose skewed partitions Spark can split.
    """
    max_edges = max_group_rows(input_edges.sparkSession)
    oriented = input_edges.toDF("a", "b").selectExpr(
        "bigint(greatest(a, b)) AS high", "bigint(least(a, b)) AS low"
    )
    edges = _contract_edges(oriented, max_edges)
    while (n_edges := edges.count()) > max_edges:
        min_neighbours = _min_neighbours(edges)
        edges_with_min = edges.join(
            min_neighbours, F.col("low") == F.col("node"), "left"
        )
        if (
            min_neighbours.count() == n_edges
            and edges_with_min.filter("smallest IS NOT NULL").isEmpty()
        ):
            return edges.toDF("node", "component")
        large_star = saved(
            edges_with_min.selectExpr("high", "coalesce(smallest, low) AS low")
        )
        small_star = large_star.join(
            _min_neighbours(large_star), F.col("high") == F.col("node")
        )
        small_star = small_star.selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        )
        edges = _contract_edges(small_star.distinct(), max_edges)
    return _contract_edges(edges.coalesce(1), max_edges).toDF("node", "component")
