"""Find similar vector pairs across two shards using HNSW search, with recall validated against brute force."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from hotfire.llm.hnsw import Graph

# The graph uses single precision, so pairs up to this far below the threshold are still verified.
_ROUNDING_TOLERANCE = 1e-4
_VALUES_PER_BATCH = 1 << 21
_CLIQUE_SEEDS = 32


@dataclass(frozen=True)
class GraphSearchParams:
    """Parameters for indexing and searching shards.

    Each shard has about ``shard_rows`` vectors, each inserted with ``degree`` edges. The beam width starts at
    ``beam`` and doubles until it reaches the target ``recall`` on both ``audit_queries`` sampled queries and the
    same number of synthetic queries.
    """

    shard_rows: int = 16_384
    degree: int = 16
    beam: int = 32
    recall: float = 0.99
    audit_queries: int = 256


@dataclass(frozen=True)
class Shard:
    """Double-precision vectors and the layers of their HNSW graph."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.linalg.norm(self.vectors, axis=1)

    @cached_property
    def units(self) -> np.ndarray:
        """The single-precision unit vectors used by the graph."""
        return (self.vectors / self.norms[:, None]).astype(np.float32)

    def near(
        self, queries: np.ndarray, beam: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate (query, node) pairs and a mask of queries whose candidates saturate the beam."""
        graph = Graph(self.units, self.layers)
        batch_size = max(1, _VALUES_PER_BATCH // beam)
        pairs = []
        for start in range(0, len(queries), batch_size):
            nodes, similarities = graph.search(
                queries[start : start + batch_size], beam
            )
            rows, columns = np.nonzero(similarities >= threshold - _ROUNDING_TOLERANCE)
            pairs.append(np.stack([rows + start, nodes[rows, columns]]))
        rows, nodes = np.concatenate(pairs, axis=1)
        return rows, nodes, np.bincount(rows, minlength=len(queries)) > beam // 4


class Clique(NamedTuple):
    """Row indices of mutually similar vectors in two shards. Within a single shard, both fields are identical."""

    rows: np.ndarray
    partners: np.ndarray


def _make_threshold_queries(
    units: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a random query per vector with similarity just above the threshold, the worst case for recall."""
    cosine = min(1.0, threshold + _ROUNDING_TOLERANCE)
    orthogonal = rng.standard_normal(units.shape)
    orthogonal -= units * (orthogonal * units).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return (cosine * units + np.sqrt(1 - cosine**2) * orthogonal).astype(np.float32)


def calibrate_beam_width(
    index: Shard, queries: np.ndarray, threshold: float, params: GraphSearchParams
) -> int | None:
    """Return the smallest beam width that meets the recall target against brute force, or None if a scan is needed."""
    rng = np.random.default_rng(len(queries))
    sampled, index_rows = (
        rng.permutation(len(rows))[: params.audit_queries]
        for rows in (queries, index.units)
    )
    probes = np.vstack(
        [
            queries[sampled],
            _make_threshold_queries(index.units[index_rows], threshold, rng),
        ]
    )
    is_match = np.vstack(
        [batch @ index.units.T >= threshold for batch in np.array_split(probes, 8)]
    )
    expected, beam = is_match.sum(axis=1), params.beam
    while True:
        rows, nodes, saturated = index.near(probes, beam, threshold)
        found = np.where(
            saturated, expected, np.bincount(rows, is_match[rows, nodes], len(probes))
        )
        splits = zip(
            np.split(found, [len(sampled)]),
            np.split(expected, [len(sampled)]),
            strict=True,
        )
        if all(
            (hits / np.maximum(total, 1)).sum()
            >= params.recall * np.count_nonzero(total)
            for hits, total in splits
        ):
            return beam
        if beam >= len(index.units):
            return None
        beam *= 2


def _query_index(
    index: Shard, queries: Shard, threshold: float, params: GraphSearchParams
) -> tuple[np.ndarray, ...]:
    beam = calibrate_beam_width(index, queries.units, threshold, params)
    if beam is None:
        return (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.ones(len(queries.vectors), bool),
        )
    return index.near(queries.units, beam, threshold)


def _brute_force_scan(
    source: Shard, rows: np.ndarray, target: Shard, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all matching pairs between the given ``rows`` of ``source`` and the vectors in ``target``."""
    batch_size = max(1, _VALUES_PER_BATCH // len(target.vectors))
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        cosines = (
            source.vectors[batch]
            @ target.vectors.T
            / np.outer(source.norms[batch], target.norms)
        )
        positions, neighbours = np.nonzero(cosines >= threshold)
        yield batch[positions], neighbours


def _find_cliques(
    units: np.ndarray, saturated: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find cliques seeded from the first ``saturated`` vectors.

    Returns one membership mask per clique and a mask of all vectors in range of any clique.

    By the triangle inequality, vectors within half the threshold angle of a centroid all match each other, and
    cannot match any vector more than 1.5 times that angle from the centroid. No clique is in range of an earlier one.
    """
    angle = np.arccos(threshold)
    cliques = []
    covered = np.zeros(len(units), bool)
    for seed in np.flatnonzero(saturated)[:_CLIQUE_SEEDS]:
        if covered[seed]:
            continue
        centroid = units[units @ units[seed] >= threshold - _ROUNDING_TOLERANCE].sum(
            axis=0
        )
        cosines = units @ (centroid / np.linalg.norm(centroid))
        members = (
            (cosines >= np.cos(angle / 2) + _ROUNDING_TOLERANCE) & saturated & ~covered
        )
        in_range = cosines >= np.cos(1.5 * angle) - _ROUNDING_TOLERANCE
        # Clique members skip the brute-force scan, but every other vector in range needs one.
        if members.sum() > (in_range & ~saturated).sum():
            cliques.append(members)
            covered |= in_range
    return np.array(cliques, bool).reshape(-1, len(units)), covered


def _verify_pairs(
    left: Shard, right: Shard, pairs: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    batch_size = max(1, _VALUES_PER_BATCH // left.vectors.shape[1])
    for start in range(0, len(pairs), batch_size):
        rows, neighbours = np.divmod(pairs[start : start + batch_size], 1 << 32)
        dot_products = (left.vectors[rows] * right.vectors[neighbours]).sum(axis=1)
        is_match = (
            dot_products / (left.norms[rows] * right.norms[neighbours]) >= threshold
        )
        yield rows[is_match], neighbours[is_match]


def links_between(
    left: Shard, right: Shard, threshold: float, params: GraphSearchParams
) -> Iterator[tuple[np.ndarray, np.ndarray] | Clique]:
    """Yield each match across two shards (or within one) once, in a ``Clique`` or as left and right row indices.

    Each shard's vectors query the other's graph, and candidates from either side are verified in double precision.
    A vector whose neighbours saturate the beam is either assigned to a clique, whose pairs are never materialised,
    or compared against the whole shard, so there is no limit on the number of matches.
    """
    rows, neighbours, saturated = _query_index(right, left, threshold, params)
    if left is right:
        units, rows, neighbours = (
            left.units,
            np.minimum(rows, neighbours),
            np.maximum(rows, neighbours),
        )
        rows, neighbours = rows[rows < neighbours], neighbours[rows < neighbours]
    else:
        reverse_neighbours, reverse_rows, reverse_saturated = _query_index(
            left, right, threshold, params
        )
        rows = np.append(rows, reverse_rows)
        neighbours = np.append(neighbours, reverse_neighbours)
        units = np.vstack([left.units, right.units])
        saturated = np.append(saturated, reverse_saturated)

    def split_by_shard(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return mask[: len(left.units)], mask[-len(right.units) :]

    cliques, covered = _find_cliques(units, saturated, threshold)
    yield from (
        Clique(*map(np.flatnonzero, split_by_shard(members))) for members in cliques
    )

    left_exact, right_exact = split_by_shard(saturated | covered)
    pairs = np.unique(
        (rows << 32 | neighbours)[~left_exact[rows] & ~right_exact[neighbours]]
    )
    yield from _verify_pairs(left, right, pairs, threshold)

    left_scanned, right_scanned = split_by_shard(
        (saturated | covered) & ~cliques.any(axis=0)
    )
    for rows, neighbours in _brute_force_scan(
        left, np.flatnonzero(left_scanned), right, threshold
    ):
        keep = (
            (rows < neighbours) | ~right_scanned[neighbours]
            if left is right
            else slice(None)
        )
        yield rows[keep], neighbours[keep]
    if left is not right:
        for neighbours, rows in _brute_force_scan(
            right, np.flatnonzero(right_scanned), left, threshold
        ):
            yield rows[~left_scanned[rows]], neighbours[~left_scanned[rows]]
