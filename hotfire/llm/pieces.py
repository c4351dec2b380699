"""Encode text to SentencePiece token ids and decode ids back to text.

The ``sentencepiece`` library is only used to load the vocabulary and apply the model's normalisation rules.
Segmentation uses the streaming Viterbi search in ``piece_lattice``.
"""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hotfire.llm import arrays
from hotfire.llm.corpus import (
    WorkerCached,
    limit_arrow_batch_size,
    make_text_udf,
    with_struct_fields,
)
from hotfire.llm.piece_lattice import PieceLattice
from hotfire.llm.text import PADDING, Words, to_bytes_list
from hotfire.llm.word_cache import WordCache

SPACE = "▁"
# Field numbers and model types from SentencePiece's protobuf model format.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_ADD_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2

_WORD_CACHE_SIZE = 750_000


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a dict keyed by field number, keeping the last value of each field."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 | read_varint(next(stream)) << 7

    fields: dict[int, int | bytes] = {}
    for byte in stream:
        field_number, wire_type = divmod(read_varint(byte), 8)
        if wire_type == 0:
            fields[field_number] = read_varint(next(stream))
        else:
            length = (
                read_varint(next(stream)) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
            fields[field_number] = bytes(next(stream) for _ in range(length))
    return fields


class _Codec:
    """Encoder and decoder backed by lookup tables built from a SentencePiece model."""

    def __init__(self, serialized: bytes):
        self._processor = model = SentencePieceProcessor(model_proto=serialized)
        specs = _parse_protobuf_fields(serialized)
        trainer, normalizer = (
            _parse_protobuf_fields(specs.get(spec, b""))
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Only unigram and BPE models that put the space before a word are supported."
            )
        self._dummy_prefix = bool(normalizer.get(_ADD_DUMMY_PREFIX, True))

        pieces = [model.id_to_piece(token) for token in range(len(model))]
        self._byte_ids = {
            int(piece[1:-1], 16): token
            for token, piece in enumerate(pieces)
            if model.is_byte(token)
        }
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            piece: token
            for token, piece in enumerate(pieces)
            if not any(check(token) for check in special_checks)
        }
        self._packed_ids = {
            piece: struct.pack("=i", token) for piece, token in vocab.items()
        }
        self._unknown = struct.pack("=i", model.unk_id())
        scores = {piece: model.get_score(token) for piece, token in vocab.items()}
        self._lattice = PieceLattice(scores, merges=model_type == _BPE)
        self._pieces_span_words = any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in vocab
        )
        self._cache = WordCache(
            lambda words: [b"".join(self._encode_word(word)) for word in words],
            _WORD_CACHE_SIZE,
        )

        surfaces = [b""] * len(pieces)
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for piece, token in vocab.items():
            surfaces[token] = piece.replace(SPACE, " ").encode()
        for byte, token in self._byte_ids.items():
            surfaces[token] = bytes([byte])
        self._surfaces = pa.array(surfaces)
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        self._opens_word = np.array(
            [piece in vocab and piece.startswith(SPACE) for piece in pieces]
        )

    def _encode_word(self, word: bytes) -> Iterator[bytes]:
        prev_unknown = False
        for piece in self._lattice.segment(word.decode()):
            if packed := self._packed_ids.get(piece):
                yield packed
            elif self._byte_ids:
                yield from (
                    struct.pack("=i", self._byte_ids[byte]) for byte in piece.encode()
                )
            elif not prev_unknown:
                yield self._unknown
            prev_unknown = packed is None

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, treating null as empty."""
        normalized = [
            self._processor.normalize(text) or b"" for text in to_bytes_list(strings)
        ]
        raw = b"".join(normalized)
        offsets = arrays.sizes_to_offsets(
            np.array([len(text) for text in normalized], np.int64)
        )
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[offsets] = True
        if not self._pieces_span_words:
            # All lattice paths converge at word boundaries, so words can be segmented independently and cached.
            data, (first, second, third) = np.frombuffer(raw, np.uint8), SPACE.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[
                spaces[
                    np.diff(spaces, prepend=-1 - len(SPACE.encode()))
                    > len(SPACE.encode())
                ]
            ] = True
        bounds = np.flatnonzero(is_boundary)
        return self._cache.encode(
            Words(
                raw + PADDING, bounds[:-1], bounds[1:], np.searchsorted(bounds, offsets)
            )
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, treating null as empty."""
        offsets = arrays.list_offsets(id_lists)
        unk_id = self._processor.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unk_id)
        joined = pc.binary_join(
            arrays.to_list_array(self._surfaces.take(ids), offsets), pa.scalar(b"")
        )
        visible = np.flatnonzero(self._is_visible[ids])
        first_ids = np.append(ids[visible], unk_id)[
            np.searchsorted(visible, offsets[:-1])
        ]
        prefixes = (self._opens_word[first_ids] & self._dummy_prefix).tolist()
        texts = zip(to_bytes_list(joined), prefixes, strict=True)
        return pa.array(
            [text[prefix:].decode(errors="replace") for text, prefix in texts],
            pa.string(),
        )


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model in SentencePiece format. User-defined symbols are treated as normal pieces."""

    serialized: bytes

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model from a file, which only needs to exist on the machine submitting the job."""
        return cls(Path(path).read_bytes())

    @cached_property
    def codec(self) -> _Codec:
        """The codec used to encode and decode Arrow columns."""
        return _Codec(self.serialized)

    def __reduce__(self) -> tuple:
        return type(self), (self.serialized,)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input).

    The round trip only fails where the model itself is lossy: it normalises the text, it has no byte fallback, or
    the text contains the space marker U+2581. Null text is treated as empty and produces no ids.
    All rows are returned, and existing columns with these names are replaced.
    """
    cached_model = WorkerCached(docs.sparkSession, model)

    def encode(strings: pa.Array) -> pa.Array:
        ids = cached_model.get().codec.encode(strings)
        round_trip = pc.equal(
            cached_model.get().codec.decode(ids), strings.fill_null("")
        )
        return arrays.to_struct_array(
            ids=ids, n_tokens=np.diff(arrays.list_offsets(ids)), round_trip=round_trip
        )

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(docs, make_text_udf(encode, schema)("text"))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into ``text``, replacing that column if it exists.

    A null ``ids`` array decodes to an empty string. Control ids are skipped, out-of-vocabulary ids map to the
    unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    cached_model = WorkerCached(df.sparkSession, model)
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return cached_model.get().codec.decode(ids)

    return df.withColumn("text", decode("ids"))
