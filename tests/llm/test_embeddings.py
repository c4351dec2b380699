import numpy as np
import pytest

from hotfire.llm import embeddings
from hotfire.llm.embeddings import group_similar_vectors
from hotfire.llm.hnsw import Graph
from hotfire.llm.shard_search import (
    Clique,
    GraphSearchParams,
    Shard,
    calibrate_beam_width,
    links_between,
)
from hotfire.operators.frames import create_local_df
from tests.llm.samples import index_by_id, find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def build_indexed_shard(vectors: np.ndarray, params: GraphSearchParams) -> Shard:
    return Shard(
        vectors,
        Graph.build(Shard(vectors, []).units, params.degree, params.beam).layers,
    )


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_multi_shard_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "DISTANCES_PER_WAVE", 2)
    rng = np.random.default_rng(0)
    background = rng.normal(size=(500, 24))
    angles = np.arange(12) * 0.3
    neighbours = background[:100] + 0.2 * rng.normal(size=(100, 24))
    cluster = background[100] + 0.3 * rng.normal(size=(300, 24))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)])
    vectors = rng.permutation(
        np.vstack(
            [
                background,
                neighbours,
                cluster,
                chain,
                np.tile(neighbours[0], (200, 1)),
                7 * neighbours[:3],
            ]
        )
    )
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).repartition(3)
    adjacency = brute_force_adjacency(vectors)
    assert index_by_id(
        group_similar_vectors(vectors_df, search=GraphSearchParams(shard_rows=320)),
        "vec_id",
    ) == {
        vec_id: {
            "n_links": adjacency[vec_id].sum(),
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, component_id in find_connected_components(
            range(len(vectors)), zip(*np.nonzero(adjacency))
        ).items()
    }


def make_clustered_vectors() -> np.ndarray:
    """Generate three dense clusters (two adjacent, one distant), a sparse cluster, noise and exact duplicates."""
    rng = np.random.default_rng(3)
    main_centre, far_centre = rng.normal(size=(2, 24))
    clusters = [
        (main_centre, 0.05, 500),
        (main_centre + 0.45 * far_centre, 0.05, 150),
        (far_centre, 0.1, 150),
        (main_centre, 0.4, 40),
        (0, 1, 600),
    ]
    vectors = np.vstack(
        [centre + std * rng.normal(size=(size, 24)) for centre, std, size in clusters]
    )
    return rng.permutation(np.vstack([vectors, np.tile(vectors[0], (30, 1))]))


def test_multi_shard_dense_clusters_match_brute_force(spark):
    vectors = make_clustered_vectors()
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    adjacency = brute_force_adjacency(vectors)
    assert index_by_id(
        group_similar_vectors(vectors_df, search=GraphSearchParams(shard_rows=500)),
        "vec_id",
    ) == {
        vec_id: {
            "n_links": adjacency[vec_id].sum(),
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, component_id in find_connected_components(
            range(len(vectors)), zip(*np.nonzero(adjacency))
        ).items()
    }


@pytest.mark.parametrize("parts", [1, 2])
def test_large_near_duplicate_cluster_yields_clique_instead_of_pairs(parts):
    rng = np.random.default_rng(4)
    params = GraphSearchParams()
    vectors = rng.normal(size=(1800, 32))
    vectors[::3] = vectors[0] + 0.1 * rng.normal(size=(600, 32))
    shards = [
        build_indexed_shard(shard_vectors, params)
        for shard_vectors in np.split(vectors, parts)
    ]
    clique, *pair_batches = links_between(shards[0], shards[-1], 0.9, params)
    assert isinstance(clique, Clique)
    assert (
        clique.rows.tolist()
        == clique.partners.tolist()
        == list(range(0, 1800 // parts, 3))
    )
    assert not any(len(src) for src, _ in pair_batches)


def test_edge_recall_near_threshold():
    rng = np.random.default_rng(1)
    params = GraphSearchParams()
    originals = rng.normal(size=(2000, 64))
    vectors = rng.permutation(
        np.vstack([originals, originals + 0.46 * rng.normal(size=originals.shape)])
    )
    shard = build_indexed_shard(vectors, params)
    adjacency = brute_force_adjacency(vectors)
    src, dst = np.hstack(
        [np.stack(pairs) for pairs in links_between(shard, shard, 0.9, params)]
    )
    assert adjacency[src, dst].all()
    assert len(set(zip(src, dst))) == len(src) >= 0.99 * adjacency.sum() / 2 > 1000


def test_calibration_widens_narrow_beam_and_falls_back_on_disconnected_graph():
    vectors = np.random.default_rng(2).normal(size=(1500, 48))
    params = GraphSearchParams(degree=4, beam=4, audit_queries=64)
    shard = build_indexed_shard(vectors, params)
    assert calibrate_beam_width(shard, shard.units, 0.9, params) > 4
    disconnected = Shard(vectors, [np.full_like(layer, -1) for layer in shard.layers])
    assert calibrate_beam_width(disconnected, shard.units, 0.9, params) is None
    assert (
        sum(
            len(src)
            for src, _ in links_between(
                disconnected, Shard(vectors, disconnected.layers), 0.9, params
            )
        )
        == 1500
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [0.0, 1.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
    ]
    rows += [
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0]),
        (25, [2.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
    ]
    vectors_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "'x' AS kept", "1 AS shard", "2 AS key"
    )
    result = index_by_id(group_similar_vectors(vectors_df), "vec_id")
    singletons = {
        vec_id: {"n_links": 0, "component_id": vec_id, "kept": True}
        for vec_id in (*range(12), 23, 24, 25)
    }
    duplicates = {
        vec_id: {"n_links": 2, "component_id": 20, "kept": vec_id == 20}
        for vec_id in (20, 21, 22)
    }
    assert result == singletons | duplicates
    assert group_similar_vectors(vectors_df.limit(0)).count() == 0
