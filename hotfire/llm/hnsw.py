"""A hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin, 2018).

Searches and insertions are batched, so that every step is a vectorized NumPy operation.
Nodes must be in random order: each layer holds the first ``1 / degree`` of the nodes of the layer below.
"""

from dataclasses import dataclass

import numpy as np

from hotfire.llm.arrays import concat_ranges, run_offsets

_NO_NODE = -1
_UNREACHED_SIMILARITY = np.float32(-2)
_SIMILARITY_SCALE = 1 << 29
_FLOATS_PER_BATCH = 1 << 20
_FLOATS_PER_CACHE_BLOCK = 1 << 16
_VISITED_PER_BATCH = 1 << 23
_MAX_BATCH_SIZE = 1024


def _pack_beam_items(nodes: np.ndarray, similarities: np.ndarray) -> np.ndarray:
    """Pack similarities and node ids into integers that sort by similarity. The lowest bit flags unexpanded nodes."""
    return (
        (similarities * _SIMILARITY_SCALE).astype(np.int64) << 32
        | (nodes + 1) << 1
        | (nodes != _NO_NODE)
    )


def _unpack_nodes(items: np.ndarray) -> np.ndarray:
    return (items.astype(np.int32) >> 1) - 1


_EMPTY_BEAM_ITEM = _pack_beam_items(np.int32(_NO_NODE), _UNREACHED_SIMILARITY)


def _top_k_indices(similarities: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` largest values in each row, unordered."""
    k = min(k, similarities.shape[1])
    return np.argpartition(similarities, -k, axis=1)[:, -k:]


def _gather_columns(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return values.ravel().take(
        columns + values.shape[1] * np.arange(len(values))[:, None]
    )


@dataclass(frozen=True)
class Graph:
    """An HNSW index. ``layers[0]`` covers all ``vectors``; each layer row lists a node's neighbours, padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the index, linking each vector to ``degree`` of its ``beam_width`` approximate nearest neighbours."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            vectors, [np.full((size, 2 * degree), _NO_NODE, np.int32) for size in sizes]
        )
        for level in reversed(range(len(sizes))):
            inserted = 0
            while inserted < sizes[level]:
                batch = np.arange(
                    inserted,
                    min(
                        sizes[level],
                        inserted + min(max(beam_width, inserted // 2), _MAX_BATCH_SIZE),
                    ),
                )
                graph._insert(level, batch, degree, beam_width)
                inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest nodes per query and their similarities, padded with -1 and -2."""
        return self._search_layer(0, queries, self._entries(0, queries), beam_width)

    def _entries(self, level: int, queries: np.ndarray) -> np.ndarray:
        """Find each query's entry point into a layer by greedy descent through the layers above."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._search_layer(upper_level, queries, entry_points, 1)[0][
                :, 0
            ]
        return entry_points

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with its nodes, in blocks that fit in the CPU cache.

        Leading padding shared by all rows of a block is skipped.
        """
        products = np.empty((*nodes.shape, 1), np.float32)
        block_size = max(
            1, _FLOATS_PER_CACHE_BLOCK // (nodes.shape[1] * self.vectors.shape[1])
        )
        starts = range(0, len(nodes), block_size)
        pad_widths = np.minimum.reduceat(
            (nodes != _NO_NODE).argmax(axis=1), starts
        ).tolist()
        for start, pad_width in zip(starts, pad_widths, strict=True):
            block = slice(start, start + block_size)
            gathered = self.vectors.take(nodes[block, pad_width:], axis=0, mode="clip")
            np.matmul(
                gathered, queries[block, :, None], out=products[block, pad_width:]
            )
        return np.where(nodes == _NO_NODE, _UNREACHED_SIMILARITY, products[:, :, 0])

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        links = self.layers[level]
        nodes_per_step = max(1, beam_width // 8)
        batch_size = max(
            1,
            min(
                _FLOATS_PER_CACHE_BLOCK // (nodes_per_step * links.shape[1]),
                _VISITED_PER_BATCH // len(links),
            ),
        )
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        )
        beams = np.vstack(
            [
                self._walk(
                    links,
                    queries[batch],
                    entry_points[batch],
                    beam_width,
                    nodes_per_step,
                )
                for batch in batches
            ]
        )
        return _unpack_nodes(beams), (beams >> 32) / _SIMILARITY_SCALE

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
        nodes_per_step: int,
    ) -> np.ndarray:
        """Run beam search, expanding each beam's best ``nodes_per_step`` unexpanded nodes until none remain."""
        beams = np.full((len(queries), beam_width), _EMPTY_BEAM_ITEM)
        beams[:, -1:] = _pack_beam_items(
            entry_points[:, None], self._similarities(queries, entry_points[:, None])
        )
        # One visited flag per query and node. Each query has an extra leading slot for the padding value, -1.
        visited_offsets = np.arange(len(queries))[:, None] * (len(links) + 1) + 1
        visited = np.zeros(len(queries) * (len(links) + 1), bool)
        visited[visited_offsets + entry_points[:, None]] = True
        while len(rows := np.flatnonzero((beams & 1).any(axis=1))):
            active_beams = beams[rows]
            frontier = np.sort(
                np.where(active_beams & 1, active_beams, _EMPTY_BEAM_ITEM), axis=1
            )[:, -nodes_per_step:]
            active_beams &= ~(active_beams >= frontier[:, :1]).astype(np.int64)
            neighbours = links.take(_unpack_nodes(frontier), axis=0)
            neighbours[frontier == _EMPTY_BEAM_ITEM] = _NO_NODE

            neighbours = np.sort(neighbours.reshape(len(rows), -1), axis=1)
            is_visited = visited.take(
                flag_indices := visited_offsets[rows] + neighbours
            )
            is_visited[:, 1:] |= neighbours[:, 1:] == neighbours[:, :-1]
            visited[flag_indices] = True
            # Replace visited nodes with padding, sort the rows by padding width, and trim the padding they all share.
            neighbours = np.sort(neighbours | -is_visited.astype(np.int32), axis=1)
            pad_widths = (
                (neighbours == _NO_NODE).sum(axis=1).clip(max=neighbours.shape[1] - 1)
            )
            order = np.argsort(pad_widths)
            rows = rows[order]
            active_beams = active_beams[order]
            neighbours = neighbours[order, pad_widths.min() :]
            new_items = _pack_beam_items(
                neighbours, self._similarities(queries[rows], neighbours)
            )
            beams[rows] = np.partition(
                np.hstack([active_beams, new_items]), -beam_width, axis=1
            )[:, -beam_width:]
        return beams

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours per base node, preferring candidates closer to it than to any closer neighbour."""
        selected = np.full((len(base_nodes), k), _NO_NODE, np.int32)
        batch_size = max(
            1,
            _FLOATS_PER_BATCH
            // (candidates.shape[1] * max(candidates.shape[1], self.vectors.shape[1])),
        )
        for start in range(0, len(base_nodes), batch_size):
            batch = slice(start, start + batch_size)
            similarities = self._similarities(
                self.vectors[base_nodes[batch]], candidates[batch]
            )
            order = np.argsort(-similarities, axis=1)
            nodes = _gather_columns(candidates[batch], order)
            similarities = _gather_columns(similarities, order)
            vectors = self.vectors.take(nodes, axis=0)
            occludes = (
                np.matmul(vectors, vectors.transpose(0, 2, 1))
                > similarities[:, None, :]
            )
            preferred = nodes != _NO_NODE
            for column in range(nodes.shape[1] - 1):
                preferred[:, column + 1 :] &= ~(
                    occludes[:, column, column + 1 :] & preferred[:, column, None]
                )
            ranked = _gather_columns(
                nodes, np.argsort(~preferred, axis=1, kind="stable")[:, :k]
            )
            selected[batch, : ranked.shape[1]] = ranked
        return selected

    def _insert(
        self, level: int, batch: np.ndarray, degree: int, beam_width: int
    ) -> None:
        links = self.layers[level]
        queries = self.vectors[batch]
        batch_similarities = queries @ queries.T
        np.fill_diagonal(batch_similarities, -np.inf)
        candidates = batch[_top_k_indices(batch_similarities, degree)]
        candidates[candidates == batch[:, None]] = _NO_NODE
        if batch[0] > 0:
            # Upper layers give useful entry points only once all their nodes have been inserted into this layer.
            upper_size = (
                len(self.layers[level + 1]) if level + 1 < len(self.layers) else 0
            )
            entry_points = (
                self._entries(level, queries)
                if batch[0] >= upper_size
                else np.zeros(len(batch), np.int32)
            )
            candidates = np.hstack(
                [
                    candidates,
                    self._search_layer(level, queries, entry_points, beam_width)[0],
                ]
            )
        links[batch, :degree] = selected = self._diverse(batch, candidates, degree)

        sources = np.repeat(batch, degree)
        targets = selected.ravel()
        needs_backlink = (targets != _NO_NODE) & ~(
            links[targets] == sources[:, None]
        ).any(axis=1)
        order = np.argsort(targets[needs_backlink], kind="stable")
        self._link_back(
            links, targets[needs_backlink][order], sources[needs_backlink][order]
        )

    def _link_back(
        self, links: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add backlinks from the sorted ``targets`` to their ``sources``, pruning neighbour lists that overflow."""
        max_degree = links.shape[1]
        while len(targets):
            runs = run_offsets(targets)
            nodes, sizes = targets[runs[:-1]], np.diff(runs)
            rows = np.repeat(np.arange(len(nodes)), sizes)
            columns = concat_ranges(np.zeros_like(sizes), sizes)
            in_batch = columns < max_degree // 2
            new_links = np.full(
                (len(nodes), columns[in_batch].max() + 1), _NO_NODE, np.int32
            )
            new_links[rows[in_batch], columns[in_batch]] = sources[in_batch]
            merged = -np.sort(-np.hstack([links[nodes], new_links]), axis=1)
            needs_pruning = merged[:, max_degree] != _NO_NODE
            links[nodes] = merged[:, :max_degree]
            links[nodes[needs_pruning]] = self._diverse(
                nodes[needs_pruning], merged[needs_pruning], max_degree
            )
            targets = targets[~in_batch]
            sources = sources[~in_batch]
