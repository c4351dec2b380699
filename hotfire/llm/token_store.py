"""ORC storage for a tokenized corpus.

``<path>/tokens`` holds one row per document, in ascending ``doc_id`` order within and across files. ORC stores the
ids with integer run-length encoding in stripes that are read in parallel. Row indexes and a Bloom filter on
``doc_id`` let a reader skip all files, stripes and row groups that do not contain a requested document.
``<path>/shards`` stores the global token offset of each file.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hotfire.llm.arrays import list_offsets, to_list_array, sizes_to_offsets
from hotfire.llm.corpus import (
    CHUNK_BYTES,
    WorkerCached,
    deduplicate_by_key,
    map_batches,
)
from hotfire.llm.text import Texts, to_binary_array, iter_chunks, to_bytes_list
from hotfire.llm.word_cache import WordCache
from hotfire.operators.frames import create_local_df
from hotfire.operators.staging import SideTable

_TOKEN_SCHEMA = (
    "doc_id long, shard long, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard long, shard_start long"
_WORDS_PER_CALL = 32
_SPACING_PROBE = " It's  a\ttest,\r\nof 12 34\v- ! été\f́e 中文.\n\n"


@dataclass(frozen=True)
class Encoder:
    """Wrapper for a ``tokenizers`` tokenizer, built from its JSON definition."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> "Encoder":
        """Load a tokenizer definition from a file, which only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        """A word cache if the tokenizer drops whitespace and encodes words independently, otherwise None."""
        per_word_ids = [
            token
            for word in _SPACING_PROBE.split()
            for token in self._encode_text(word)
        ]
        return (
            WordCache(self._encode_words)
            if per_word_ids == self._encode_text(_SPACING_PROBE)
            else None
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches to reduce call overhead, mapping tokens back to words by character offset."""
        texts = [word.decode(errors="replace") for word in words]
        word_starts = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        ids, spans, counts = [], [], []
        for batch_start in range(0, len(texts), _WORDS_PER_CALL):
            batch_text = " ".join(texts[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids += encoding.ids
            spans += chain.from_iterable(encoding.offsets)
            counts.append(len(encoding))
        token_starts, token_ends = np.array(spans, np.int64).reshape(
            -1, 2
        ).T + np.repeat(word_starts[:-1:_WORDS_PER_CALL], counts)
        offsets = np.searchsorted(token_starts, word_starts)
        if (token_ends >= np.repeat(word_starts[1:], np.diff(offsets))).any():
            # Normalisation made a token span cross a word boundary, so fall back to encoding each word separately.
            return [
                np.array(self._encode_text(text), np.int32).tobytes() for text in texts
            ]
        return to_bytes_list(to_binary_array(np.array(ids, np.int32), 4 * offsets))

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text without adding special tokens. Nulls are treated as empty."""
        if self._cache is None:
            texts = (text.decode(errors="replace") for text in to_bytes_list(strings))
            return pa.array(map(self._encode_text, texts), pa.list_(pa.int32()))
        return self._cache.encode(Texts.of(strings).words())


def write_token_store(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    path: str,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the store to ``path``, which must not already contain one.

    Null or blank text is stored as just the EOS token. Rows with a null ``doc_id`` are dropped and the rest are
    deduplicated by ``doc_id``. Extra columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    cached_encoder = WorkerCached(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens_written = None, 0
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            shard = chunk["doc_id"][0] if shard is None else shard
            ids = cached_encoder.get().encode(chunk["text"])
            offsets = list_offsets(ids)
            ids_with_eos = np.insert(ids.flatten().to_numpy(), offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": pa.repeat(shard, len(chunk)),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids_with_eos, offsets),
                }
            )
            tokens_written += len(ids_with_eos)

    texts = deduplicate_by_key(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    tokens = map_batches(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
        encode_partition,
        _TOKEN_SCHEMA,
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens.write.options(**options).orc(f"{path}/tokens")

    # This collects only one row per output file.
    shard_totals = sorted(
        spark.read.schema(_TOKEN_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    shard_starts = sizes_to_offsets(
        np.array([total for _, total in shard_totals], np.int64)
    )[:-1].tolist()
    shards = create_local_df(
        spark,
        zip([shard for shard, _ in shard_totals], shard_starts, strict=True),
        _SHARD_SCHEMA,
    )
    shards.coalesce(1).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` is pushed down to the files' indexes and Bloom filters.
    """
    shards = SideTable.of(spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards"))
    tokens = (
        spark.read.schema(_TOKEN_SCHEMA)
        .orc(f"{path}/tokens")
        .join(shards.hinted(), "shard")
    )
    return tokens.select(
        "doc_id",
        (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
        "n_tokens",
        "ids",
    )
