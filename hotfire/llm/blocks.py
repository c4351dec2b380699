"""Pack many small integer records into each Spark row to reduce shuffle overhead.

Shuffling one record per word would cost more in row overhead than in data. Instead, all records from one text chunk
that hash to the same bucket share a row (a block), and each field uses only the bytes its value range requires.

A large corpus has more buckets than a chunk has records, which would degrade to one record per row again. In that
case records are shuffled in two stages, each with a fan-out of only the square root of the number of buckets.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfire.llm.arrays import (
    LOW_BYTE_MASKS,
    hash_bucket,
    sliding_uint64_view,
    sizes_to_offsets,
    run_offsets,
)
from hotfire.llm.corpus import map_batches
from hotfire.llm.text import to_binary_array, iter_chunks, to_bytes_list
from hotfire.session import max_group_rows

Records = dict[str, np.ndarray]
RecordChunks = Iterator[Records]

BLOCK_SCHEMA = "bucket long, layout binary, records binary"
RECORDS_PER_BUCKET = 400_000
# Break-even point: a chunk emits two or three records per bucket, and one shuffle stage costs about as much as two.
MAX_DIRECT_BUCKETS = 131_072
_CHUNK_BYTES_PER_GROUP_ROW = 96


def take(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: values[indexer] for name, values in records.items()}


def pack(
    buckets: np.ndarray, records: Mapping[str, np.ndarray], fields: Sequence[str]
) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per bucket. Missing ``fields`` default to 0 and take no space."""
    order = np.argsort(buckets, kind="stable")
    base_values, columns = [], []
    for name in fields:
        if name in records and len(order):
            values = records[name].astype(np.int64, copy=False)[order]
            base_values.append(values.min())
            deltas = (
                (values - base_values[-1]).view(np.uint64).astype("<u8", copy=False)
            )
            width = max(1, -(-int(deltas.max()).bit_length() // 8))
            columns.append(deltas.view(np.uint8).reshape(-1, 8)[:, :width])
        else:
            base_values.append(0)
            columns.append(np.empty((len(order), 0), np.uint8))
    packed = np.concatenate(columns, axis=1)
    buckets = buckets[order]
    layout = np.array(
        [base_values, [column.shape[1] for column in columns]], "<i8"
    ).tobytes()
    offsets = run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int64),
            "layout": pa.repeat(layout, len(offsets) - 1),
            "records": to_binary_array(packed.ravel(), offsets * packed.shape[1]),
        }
    )


def _decode_layouts(
    blocks: pa.Table, fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frame-of-reference base value and the byte width of each field in each block."""
    layouts = np.frombuffer(b"".join(to_bytes_list(blocks["layout"])), "<i8").reshape(
        -1, 2, len(fields)
    )
    return layouts[:, 0], layouts[:, 1]


def unpack_blocks(blocks: pa.Table, fields: Sequence[str]) -> Records:
    """Decode ``BLOCK_SCHEMA`` rows into records of 64-bit integers."""
    base_values, widths = _decode_layouts(blocks, fields)
    payloads = to_bytes_list(blocks["records"])
    counts = np.array([len(payload) for payload in payloads], np.int64) // widths.sum(
        axis=1
    )
    uint64_view = sliding_uint64_view(b"".join([*payloads, bytes(8)]))
    byte_offsets = sizes_to_offsets(np.repeat(widths.sum(axis=1), counts))[:-1]
    records = {}
    for name, base_value, width in zip(fields, base_values.T, widths.T, strict=True):
        deltas = uint64_view[byte_offsets] & np.repeat(LOW_BYTE_MASKS[width], counts)
        records[name] = deltas.view(np.int64) + np.repeat(base_value, counts)
        byte_offsets += np.repeat(width, counts)
    return records


def joined(chunks: Iterable[Records]) -> Records:
    """Concatenate record chunks. Requires at least one chunk."""
    chunks = list(chunks)
    return (
        chunks[0]
        if len(chunks) == 1
        else {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
    )


def map_texts_to_blocks(
    texts: DataFrame,
    build_blocks: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    chunk_bytes: int,
) -> DataFrame:
    """Apply ``build_blocks`` to each chunk of (``doc_id``, ``text``) rows.

    A chunk's output depends on which texts it contains, so partitions are sorted for determinism: a task retried
    after an executor loss must produce the same output as before.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield from build_blocks(chunk)

    return map_batches(
        texts.sortWithinPartitions("doc_id"), process_partition, BLOCK_SCHEMA
    )


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield a group's rows in chunks of about ``chunk_bytes``."""
    buffered, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, chunk_bytes, "records"):
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(chunk)
        buffered_bytes += chunk.nbytes
    yield pa.Table.from_batches(buffered)


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of records by key into ``count`` buckets.

    If ``relays`` is non-zero, records are first shuffled to that many intermediate (relay) buckets.
    """

    fields: tuple[str, ...]
    count: int
    relays: int = 0

    @classmethod
    def holding(
        cls, records: int, fields: tuple[str, ...], min_buckets: int = 1
    ) -> "Buckets":
        """Choose enough buckets for each to fit in memory, given a total count of ``records``."""
        count = max(min_buckets, -(-int(records) // RECORDS_PER_BUCKET))
        return cls(fields, count, isqrt(count) if count > MAX_DIRECT_BUCKETS else 0)

    def pack(self, keys: np.ndarray, records: Records) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows, routed by the hash of their 64-bit keys."""
        buckets = hash_bucket(keys, self.count)
        if not self.relays:
            return pack(buckets, records, self.fields)
        sub_buckets, relay_ids = np.divmod(buckets, self.relays)
        relay_ids = relay_ids.astype(np.min_scalar_type(self.relays))
        return pack(
            relay_ids, records | {"onward": sub_buckets}, (*self.fields, "onward")
        )

    def _forward(self, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        """Repack one relay's rows by final bucket. Different field sets are packed separately to save space."""
        fields = (*self.fields, "onward")
        relay_id = blocks["bucket"][0].as_py()
        is_present = _decode_layouts(blocks, fields)[1] > 0
        for field_mask in np.unique(is_present, axis=0):
            records = unpack_blocks(
                blocks.filter((is_present == field_mask).all(axis=1)), fields
            )
            projected = {name: records[name] for name in compress(fields, field_mask)}
            yield pack(
                records["onward"] * self.relays + relay_id, projected, self.fields
            )

    def each(
        self,
        blocks: DataFrame,
        func: Callable[[RecordChunks], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the rows produced by ``pack`` and apply ``func`` to the records of each bucket.

        A bucket usually arrives as one chunk. A bucket skewed by a hot key arrives as several chunks of bounded size.
        """
        chunk_bytes = _CHUNK_BYTES_PER_GROUP_ROW * max_group_rows(blocks.sparkSession)

        def process_relay(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_group_chunks(batches, chunk_bytes):
                yield from self._forward(chunk)

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(
                unpack_blocks(chunk, self.fields)
                for chunk in _iter_group_chunks(batches, chunk_bytes)
            )

        if self.relays:
            # Salting splits each relay into bucket-sized groups and spreads a hot key across all of them.
            salt = F.pmod(
                F.xxhash64("layout", "records"), F.lit(self.count // self.relays)
            )
            blocks = (
                blocks.withColumn("salt", salt)
                .groupBy("bucket", "salt")
                .applyInArrow(process_relay, BLOCK_SCHEMA)
            )
        return blocks.groupBy("bucket").applyInArrow(process_bucket, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, the minimum number of buckets needed to give every task work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
