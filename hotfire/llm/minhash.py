"""Group near-duplicate documents by word shingle similarity, using circulant MinHash (Li and Li, 2022).

Documents with identical shingle sets are deduplicated, and the rest are assigned to LSH buckets by signature band.
A bucket may hold a third of the corpus, so its pairs are never fully enumerated. Instead:

1. Each document is compared with the hub (most representative member) of each of its buckets. This connects almost
   every group.
2. Buckets that still span multiple components are searched exactly. A document is eligible only if most of its
   shingles also occur in other components, which prunes documents that merely share a passage.

Every edge is verified against the full sets of 64-bit shingle hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.llm import arrays
from hotfire.llm.blocks import (
    BLOCK_SCHEMA,
    Buckets,
    RecordChunks,
    Records,
    joined,
    get_shuffle_partitions,
    take,
)
from hotfire.llm.components import connected_components
from hotfire.llm.corpus import (
    BATCH_BYTES,
    WorkerCached,
    broadcast_if_small,
    deduplicate_by_key,
    map_batches,
    saved,
    make_text_udf,
    with_struct_fields,
)
from hotfire.llm.text import Texts, iter_chunks, to_bytes_list, sequence_hashes

_UNIVERSE_BITS = 22
_SHINGLES_PER_BATCH = 256
_BITMAP_WORDS = 16
_HUBS_TRIED = 2
_SKETCH_SCHEMA = "n_shingles long, set_key binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "n_shingles long, bitmap array<long>, shingles binary"
# A record normally holds one shingle of one document. A ``known`` record is instead either a marker that a shingle
# occurs in multiple components, or a partial count (``weight``) of a document's shingles found in other components.
_SHINGLE_FIELDS = ("shingle", "component", "doc_id", "weight", "known")


def shingle_sets(strings: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's ``size``-word shingles. A shorter text forms one shingle."""
    words = Texts.of(strings).lowered().words()
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, size), counts)
    hashes = arrays.mix64(sequence_hashes(words.hashes(), starts, ends))
    sorted_hashes = map(
        np.sort, np.split(hashes, arrays.sizes_to_offsets(counts)[1:-1])
    )
    return [shingles[arrays.is_run_start(shingles)] for shingles in sorted_hashes]


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with two permutations: one permutes the set, the other is circularly shifted by one per coordinate."""

    coordinates: int = 256
    seed: int = 1

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        universe = np.arange(1 << _UNIVERSE_BITS, dtype=np.uint32)
        initial_perm = rng.permutation(universe)
        circulant_perm = rng.permutation(universe)
        # All shifts of an element are adjacent in memory, so a shingle costs one contiguous read and no hashing.
        return initial_perm, sliding_window_view(
            np.append(circulant_perm, circulant_perm[: self.coordinates - 1]),
            self.coordinates,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum permuted value of the set under each shift."""
        initial_perm, shifts = self._permutations
        indices = initial_perm[shingles >> 64 - _UNIVERSE_BITS]
        min_values = np.full(self.coordinates, 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            np.minimum(
                min_values,
                shifts[indices[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                out=min_values,
            )
        return min_values

    def band_rows(self, threshold: float, miss_rate: float) -> int:
        """Return the maximum rows per band whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        row_counts = range(1, self.coordinates + 1)
        feasible = [
            rows
            for rows in row_counts
            if (1 - threshold**rows) ** (self.coordinates // rows) <= miss_rate
        ]
        if not feasible:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a threshold of {threshold}."
            )
        return max(feasible)


def _build_sketches(
    sets: list[np.ndarray], minhash: CirculantMinHash, band_rows: int
) -> pa.StructArray:
    signatures = np.stack([minhash.signature(shingles) for shingles in sets])
    n_bands = minhash.coordinates // band_rows
    buckets = np.arange(n_bands, dtype=np.uint64) << 32
    for row in range(band_rows):
        buckets = arrays.mix64(
            buckets + signatures[:, row * n_bands : (row + 1) * n_bands]
        )
    return arrays.to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets]),
        set_key=pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
        buckets=arrays.matrix_to_list_array(buckets.view(np.int64)),
    )


def _pack_shingle_sets(sets: list[np.ndarray]) -> pa.StructArray:
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = arrays.parity_bitmaps(
        np.concatenate(sets), arrays.sizes_to_offsets(sizes), _BITMAP_WORDS
    )
    packed = pa.array([shingles.tobytes() for shingles in sets])
    return arrays.to_struct_array(
        n_shingles=sizes, bitmap=arrays.matrix_to_list_array(bitmaps), shingles=packed
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(to_bytes_list(left), to_bytes_list(right), strict=True)
    merged = (
        np.sort(np.frombuffer(left_bytes + right_bytes, np.uint64))
        for left_bytes, right_bytes in pairs
    )
    return pa.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged], pa.int64()
    )


def _count_shared_shingles(records: Records) -> tuple[Records, Records, Records]:
    """Count the shingles that occur in multiple components according to these records.

    Returns the per-document counts, the records for all other shingles, and a marker for each counted shingle.
    """
    records = take(records, np.argsort(records["shingle"]))
    runs = arrays.run_offsets(records["shingle"])
    component_differs = records["component"] != np.repeat(
        records["component"][runs[:-1]], np.diff(runs)
    )
    is_shared_run = arrays.reduce_rows(
        np.logical_or, component_differs | (records["known"] > 0), runs
    )
    is_shared = np.repeat(is_shared_run, np.diff(runs))
    shingles = records["shingle"][runs[:-1][is_shared_run]]
    markers = dict.fromkeys(_SHINGLE_FIELDS, np.zeros_like(shingles))
    markers |= {"shingle": shingles, "known": np.ones_like(shingles)}
    return (
        _sum_weights_by_document(take(records, is_shared & (records["weight"] > 0))),
        take(records, ~is_shared),
        markers,
    )


def _sum_weights_by_document(records: Records) -> Records:
    doc_ids, rows = np.unique(records["doc_id"], return_inverse=True)
    return {
        "doc_id": doc_ids,
        "weight": np.bincount(rows, records["weight"]).astype(np.int64),
    }


def _count_cross_component_shingles(members: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with ``n_foreign``, the number of its shingles found in other components of ``members``."""
    n_docs, n_shingles = members.selectExpr(
        "count(*)", "coalesce(sum(n_shingles), 0)"
    ).first()
    buckets = Buckets.holding(
        n_shingles, _SHINGLE_FIELDS, get_shuffle_partitions(members.sparkSession)
    )
    # Each bucket emits at most one count per document.
    document_buckets = Buckets.holding(
        min(n_shingles, n_docs * buckets.count), _SHINGLE_FIELDS
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, BATCH_BYTES, "shingles"):
            sizes = chunk["n_shingles"].to_numpy()
            records = {
                name: np.repeat(chunk[name].to_numpy(), sizes)
                for name in ("doc_id", "component")
            }
            records["shingle"] = np.frombuffer(
                b"".join(to_bytes_list(chunk["shingles"])), np.int64
            )
            records |= {
                "weight": np.ones(sizes.sum(), np.int8),
                "known": np.zeros(sizes.sum(), np.int8),
            }
            counts, unresolved, markers = _count_shared_shingles(records)
            counts["known"] = np.ones_like(counts["weight"])
            for key, part in (
                ("doc_id", counts),
                ("shingle", unresolved),
                ("shingle", markers),
            ):
                yield buckets.pack(part[key], part)

    def count_shared_in_bucket(chunks: RecordChunks) -> Iterator[pa.RecordBatch]:
        carryover: list[Records] = []
        for chunk in chunks:
            counts, *carryover = _count_shared_shingles(joined([*carryover, chunk]))
            yield document_buckets.pack(counts["doc_id"], counts)

    def sum_partial_counts(chunks: RecordChunks) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(_sum_weights_by_document(joined(chunks)))

    counts = buckets.each(
        map_batches(members, partition_shingles, BLOCK_SCHEMA),
        count_shared_in_bucket,
        BLOCK_SCHEMA,
    )
    return document_buckets.each(
        counts, sum_partial_counts, "doc_id long, weight long"
    ).toDF("doc_id", "n_foreign")


def _as_right_side(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except ``join_keys`` with ``other_``, for use as the right side of a self-join."""
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


@dataclass(frozen=True)
class _CandidateDocuments:
    """Documents that share an LSH bucket with at least one other document."""

    memberships: DataFrame  # bucket, doc_id, bucket_size
    sets: DataFrame  # doc_id, n_shingles, bitmap, shingles
    threshold: Fraction

    def _suffices(self, overlap: str, other_size: str = "other_n_shingles") -> str:
        """Build a SQL predicate that checks whether a pair sharing ``overlap`` shingles meets the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"{numerator + denominator} * ({overlap}) >= {numerator} * (n_shingles + {other_size})"

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the size and bitmap filters, with the Hamming ``distance`` of their bitmaps."""
        distance = " + ".join(
            f"bit_count(bitmap[{word}] ^ other_bitmap[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        pairs = pairs.filter(self._suffices("least(n_shingles, other_n_shingles)"))
        pairs = pairs.withColumn("distance", F.expr(distance))
        return pairs.filter(
            self._suffices("(n_shingles + other_n_shingles - distance) DIV 2")
        )

    def _beside(self, pairs: DataFrame, *columns: str) -> DataFrame:
        features = self.sets.select("doc_id", "n_shingles", *columns)
        return (
            pairs.select("doc_id", "other_doc_id")
            .join(features, "doc_id")
            .join(_as_right_side(features), "other_doc_id")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        overlap = F.arrow_udf(_intersection_sizes, "long")("shingles", "other_shingles")
        pair_ids = saved(pairs.select("doc_id", "other_doc_id"))
        pairs_with_overlap = self._beside(pair_ids, "shingles").withColumn(
            "overlap", overlap
        )
        return saved(
            pairs_with_overlap.filter(self._suffices("overlap")).select(
                "doc_id", "other_doc_id"
            )
        )

    def links_to_hubs(self) -> DataFrame:
        """Return edges from each document to its most similar hubs.

        A bucket's hub is the member whose buckets have the largest total size.
        """
        weighted = self.memberships.withColumn(
            "weight", F.expr("sum(bucket_size) OVER (PARTITION BY doc_id)")
        )
        hubs = saved(
            weighted.groupBy("bucket").agg(
                F.expr("max_by(doc_id, struct(weight, doc_id)) AS other_doc_id")
            )
        )
        pairs = (
            self.memberships.join(hubs, "bucket")
            .select("doc_id", "other_doc_id")
            .filter("doc_id != other_doc_id")
        )
        pairs = self._plausible(self._beside(pairs.distinct(), "bitmap"))
        rank = F.expr(
            "row_number() OVER (PARTITION BY doc_id ORDER BY distance, other_doc_id)"
        )
        return self._confirmed(
            pairs.withColumn("rank", rank).filter(F.col("rank") <= _HUBS_TRIED)
        )

    def links_between(self, components: DataFrame) -> DataFrame | None:
        """Return all edges within a bucket that connect two ``components``, or None if no such edge is possible."""
        labelled = self.memberships.join(
            components, F.col("doc_id") == F.col("node"), "left"
        )
        labelled = saved(
            labelled.selectExpr(
                "bucket", "doc_id", "coalesce(component, doc_id) AS component"
            )
        )
        members = (
            labelled.join(_find_multi_component_buckets(labelled), "bucket")
            .select("doc_id", "component")
            .distinct()
        )
        members = saved(members.join(self.sets, "doc_id"))
        numerator, denominator = self.threshold.as_integer_ratio()
        eligible = members.drop("shingles", "component").join(
            _count_cross_component_shingles(members), "doc_id"
        )
        eligible = saved(
            labelled.join(
                eligible.filter(
                    f"{denominator} * n_foreign >= {numerator} * n_shingles"
                ),
                "doc_id",
            )
        )
        # Exclude each bucket's largest component from the probe side to avoid self-joining a large group.
        probes = eligible.join(
            _find_multi_component_buckets(eligible, "n_shingles"), "bucket"
        ).filter("component != largest")
        probes = saved(
            probes.filter(self._suffices("n_foreign", other_size="least_n_shingles"))
        )
        if probes.isEmpty():
            return None
        pairs = probes.join(_as_right_side(eligible, "bucket"), "bucket")
        pairs = pairs.filter("other_component = largest OR other_component < component")
        pairs = self._plausible(
            pairs.filter(self._suffices("least(n_foreign, other_n_foreign)"))
        )
        return self._confirmed(pairs.select("doc_id", "other_doc_id").distinct())


def _find_multi_component_buckets(labelled: DataFrame, *columns: str) -> DataFrame:
    """Return buckets spanning multiple components, with their ``largest`` component and ``least_<column>`` minimums."""
    min_exprs = [F.min(name).alias(f"least_{name}") for name in columns]
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), *(F.min(c).alias(c) for c in columns)
    )
    largest = F.max_by("component", F.struct("n", "component")).alias("largest")
    return saved(
        component_stats.groupBy("bucket")
        .agg(largest, F.count("*").alias("n"), *min_exprs)
        .filter("n > 1")
        .drop("n")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash | None = None,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and group them.

    Words are split on ASCII whitespace, with A to Z lowercased. A pair exactly at the threshold is missed with
    probability at most ``miss_rate``, and more similar pairs far less often. Pairs below it are never linked.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether the document has that id). A text shorter than ``shingle_words`` words forms
    one shingle. Null and blank texts have no shingles and are never linked. Rows with a null id are dropped, rows
    are deduplicated by id, other columns are ignored, and empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    minhash = minhash or CirculantMinHash()
    band_rows = minhash.band_rows(threshold, miss_rate)
    cached_minhash = WorkerCached(docs.sparkSession, minhash)

    def compute_features(
        texts: DataFrame,
        feature_fn: Callable[[list[np.ndarray]], pa.Array],
        schema: str,
    ) -> DataFrame:
        feature_udf = make_text_udf(
            lambda strings: feature_fn(shingle_sets(strings, shingle_words)), schema
        )
        return saved(with_struct_fields(texts, feature_udf("text")).drop("text"))

    texts = deduplicate_by_key(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    sketches = compute_features(
        texts,
        lambda sets: _build_sketches(sets, cached_minhash.get(), band_rows),
        _SKETCH_SCHEMA,
    )
    non_empty = sketches.filter("n_shingles > 0")
    canonical_docs = saved(
        non_empty.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    )
    duplicates = (
        non_empty.join(canonical_docs, "set_key")
        .filter("doc_id != node")
        .select("doc_id", "node")
    )
    duplicates = broadcast_if_small(saved(duplicates), "1")

    doc_buckets = non_empty.join(duplicates, "doc_id", "anti").select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = doc_buckets.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    memberships = saved(
        doc_buckets.join(
            broadcast_if_small(saved(bucket_sizes.filter("bucket_size > 1")), "1"),
            "bucket",
        )
    )
    candidate_ids = broadcast_if_small(saved(memberships.select("doc_id").distinct()))
    sets = compute_features(
        texts.join(candidate_ids, "doc_id", "semi"),
        _pack_shingle_sets,
        _SHINGLE_SET_SCHEMA,
    )
    candidates = _CandidateDocuments(
        memberships, sets, Fraction(threshold).limit_denominator(10_000)
    )

    components = connected_components(candidates.links_to_hubs())
    if (cross_component_edges := candidates.links_between(components)) is not None:
        components = connected_components(components.union(cross_component_edges))

    doc_nodes = sketches.join(duplicates, "doc_id", "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )
    grouped = doc_nodes.join(components, "node", "left")
    grouped = grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
    )
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
