"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated, and the rest are hash-partitioned into shards by id, so that even a huge cluster
causes no skew. An HNSW index is built and materialized for each shard. Every pair of shards is then searched, one
pair per task, in waves that each shuffle a bounded number of replicas. A task returns link counts and one edge per
linked vector, never all pairs. Cost grows with vectors times shards, so make shards as large as tasks allow.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotfire.llm import arrays
from hotfire.llm.components import connected_components, update_component_labels
from hotfire.llm.corpus import deduplicate_by_key, saved
from hotfire.llm.hnsw import Graph
from hotfire.llm.shard_search import Clique, GraphSearchParams, Shard, links_between
from hotfire.operators.frames import collect_at_most, union_all

DISTANCES_PER_WAVE = 8
_MAX_DISTINCT_DIMENSIONS = 1000
_INDEX_SCHEMA = "length int, shard int, vec_id long, copies long, embedding array<double>, node long, links array<int>"
_LINK_SUMMARY_SCHEMA = "vec_id long, n_links long, reaches long"
_IS_VALID_EMBEDDING = """coalesce(
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0), false)"""


def _scaled_vectors(table: pa.Table) -> np.ndarray:
    """Scale each embedding by a power of two to avoid overflow and underflow when it is squared."""
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _index_shard(table: pa.Table, search: GraphSearchParams) -> pa.Table:
    """Build a shard's HNSW index, appending each row's ``node`` id and its ``links`` on all layers, lowest first."""
    table = table.take(np.argsort(arrays.mix64(table["vec_id"].to_numpy())))
    layers = Graph.build(
        Shard(_scaled_vectors(table), []).units, search.degree, search.beam
    ).layers
    nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    links = np.vstack(layers)[np.argsort(nodes, kind="stable")]
    offsets = arrays.sizes_to_offsets(np.bincount(nodes) * links.shape[1])
    table = table.append_column("node", pa.array(np.arange(len(table))))
    return table.append_column("links", arrays.to_list_array(links.ravel(), offsets))


def _load_shard(table: pa.Table, search: GraphSearchParams) -> Shard:
    column = table["links"].combine_chunks()
    width = 2 * search.degree
    links = column.flatten().to_numpy().reshape(-1, width)
    offsets = arrays.list_offsets(column) // width
    layer_counts = np.diff(offsets)
    return Shard(
        _scaled_vectors(table),
        [
            links[offsets[:-1][layer_counts > level] + level]
            for level in range(layer_counts.max())
        ],
    )


def _link_shards(
    table: pa.Table, threshold: float, search: GraphSearchParams
) -> pa.Table:
    """Return each linked vector's link count and the smallest id in its component, within one pair of shards."""
    table = table.sort_by([("shard", "ascending"), ("node", "ascending")])
    ids = table["vec_id"].to_numpy()
    copies = table["copies"].to_numpy()
    counts = np.zeros(len(table))
    labels = np.arange(len(table))
    shard_ids = sorted({table["low"][0].as_py(), table["high"][0].as_py()})
    shard_tables = [
        table.filter(pc.equal(table["shard"], shard_id)) for shard_id in shard_ids
    ]
    if all(map(len, shard_tables)):
        shards = [_load_shard(shard_table, search) for shard_table in shard_tables]
        for links in links_between(shards[0], shards[-1], threshold, search):
            left = links[0]
            right = links[1] + len(table) - len(shard_tables[-1])
            if isinstance(links, Clique):
                counts[left] += copies[right].sum()
                # Within a single shard both sides are the same rows, so subtract the self-links.
                counts[right] += (
                    copies[left].sum() if len(shard_tables) == 2 else -copies[right]
                )
                members = np.append(left, right)
                labels = update_component_labels(
                    labels, members, np.full_like(members, members[0])
                )
            else:
                counts += np.bincount(left, copies[right], len(table)) + np.bincount(
                    right, copies[left], len(table)
                )
                labels = update_component_labels(labels, left, right)
    return pa.table(
        {"vec_id": ids, "n_links": counts.astype(np.int64), "reaches": ids[labels]}
    ).filter(counts > 0)


def _compute_link_summaries(
    distinct_df: DataFrame, threshold: float, search: GraphSearchParams
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and a connected id (``reaches``) per vector and shard in which it has links."""
    rows_per_dim = collect_at_most(
        distinct_df.groupBy("length").count(),
        _MAX_DISTINCT_DIMENSIONS,
        "vector lengths",
    )
    shard_counts = {
        dim: -(-num_rows // search.shard_rows) for dim, num_rows in rows_per_dim
    } or {0: 1}
    num_shards = F.create_map(*map(F.lit, chain(*shard_counts.items())))[
        F.col("length")
    ]
    max_shards = max(shard_counts.values())

    def repartition_by_task(
        df: DataFrame, task_id: Column, num_tasks: int
    ) -> DataFrame:
        return df.withColumn("task", task_id.cast("int")).repartitionById(
            num_tasks, F.col("task")
        )

    def build_index(table: pa.Table) -> pa.Table:
        return _index_shard(table.drop_columns("task"), search)

    def link_shard_pair(table: pa.Table) -> pa.Table:
        return _link_shards(table, threshold, search)

    shard_id = F.pmod(F.xxhash64("vec_id"), num_shards).cast("int").alias("shard")
    sharded_df = repartition_by_task(
        distinct_df.select("length", shard_id, "vec_id", "copies", "embedding"),
        F.col("shard"),
        max_shards,
    )
    index_df = saved(
        sharded_df.groupBy("task", "length").applyInArrow(build_index, _INDEX_SCHEMA)
    )

    wave_dfs = []
    for min_distance in range(0, max_shards, DISTANCES_PER_WAVE):
        distances = range(
            min_distance, min(min_distance + DISTANCES_PER_WAVE, max_shards)
        )
        steps = F.lit(
            sorted({sign * distance for distance in distances for sign in (1, -1)})
        )
        pair_columns = {
            "low": F.expr("shard + least(step, 0)"),
            "high": F.expr("shard + greatest(step, 0)"),
        }
        paired_df = index_df.withColumn("step", F.explode(steps)).withColumns(
            pair_columns
        )
        paired_df = paired_df.filter((F.col("low") >= 0) & (F.col("high") < num_shards))
        paired_df = repartition_by_task(
            paired_df,
            F.expr(f"(abs(step) - {min_distance}) * {max_shards} + low"),
            len(distances) * max_shards,
        )
        wave_dfs.append(
            saved(
                paired_df.groupBy("task", "length").applyInArrow(
                    link_shard_pair, _LINK_SUMMARY_SCHEMA
                )
            )
        )
    return union_all(wave_dfs)


def group_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    search: GraphSearchParams = GraphSearchParams(),
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows by linking pairs with a cosine similarity of at least ``threshold``.

    The search is approximate, with the audited recall set by ``search``; no pair below the threshold is linked.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether the vector has that id). Vectors that are null,
    empty or zero, or contain a null or non-finite element, have no links, and vectors of different dimensions are
    never linked. Rows with a null id are dropped, the rest are deduplicated by id, other columns are ignored, and
    empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or search.degree < 2:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the degree at least 2."
        )
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    deduped_df = deduplicate_by_key(typed_df, "vec_id", "embedding")
    key_expr = "struct(xxhash64(0, embedding), xxhash64(1, embedding)) AS key"
    members_df = saved(
        deduped_df.filter(_IS_VALID_EMBEDDING).selectExpr("vec_id", key_expr)
    )
    canonical_df = saved(
        members_df.groupBy("key").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    distinct_df = deduped_df.join(canonical_df, F.col("vec_id") == F.col("node"))
    distinct_df = saved(
        distinct_df.select(
            "vec_id", "copies", "embedding", F.size("embedding").alias("length")
        )
    )

    summaries_df = _compute_link_summaries(distinct_df, threshold, search)
    link_counts_df = summaries_df.groupBy(F.col("vec_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = connected_components(summaries_df.select("vec_id", "reaches"))
    groups_df = saved(
        canonical_df.join(link_counts_df, "node", "left").join(
            components_df, "node", "left"
        )
    )
    grouped_df = deduped_df.select("vec_id").join(
        members_df.join(groups_df, "key"), "vec_id", "left"
    )
    return grouped_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
