import random
from itertools import count, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hotfire.llm.inputs import PIECE_MODEL, get_tokenizer_path
from hotfire.llm.piece_lattice import PieceLattice
from hotfire.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    make_documents_df,
    assign_random_ids,
    make_random_text,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(2000, 1, language) for language in SYLLABLES),
        make_random_text(3000, 2).replace(" ", ""),
    ]
    texts = assign_random_ids(
        [
            *texts,
            *(f"a{' ' * length}the" for length in range(70)),
            "<s> <0x41></s>",
            "=" * 999,
            "a▁b",
        ]
    )
    encoded_df = encode_pieces(make_documents_df(spark, texts), model)
    result = index_by_id(decode_pieces(encoded_df.drop("text"), model))
    for doc_id, text in texts.items():
        expected_ids = library.encode(text or "")
        expected_text = (text or "").replace("▁", " ")
        assert result[doc_id] == {
            "ids": expected_ids,
            "n_tokens": len(expected_ids),
            "round_trip": text != "a▁b",
            "text": expected_text,
        }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=30) | st.text("ether in-.\n", max_size=120),
        min_size=1,
        max_size=4,
    )
)
def test_codec_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    ids = model.codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.codec.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_unigram_segmentation_maximizes_total_score(model):
    # Appending another trainer spec creates a synthetic unigram model with the same pieces and scores.
    unigram_model = PieceModel(model.serialized + b"\x12\x02\x18\x01")
    processor = SentencePieceProcessor(model_proto=unigram_model.serialized)
    texts = [make_random_text(40, seed, "cc") for seed in range(30)]
    for text, ids in zip(
        texts, unigram_model.codec.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        assert processor.decode(ids) == text
        assert sum(map(processor.get_score, ids)) == sum(
            map(processor.get_score, processor.encode(text))
        )


@pytest.mark.parametrize("merges", [False, True])
def test_segments_infinite_stream_with_bounded_lookahead(merges):
    rng, char_counter = random.Random(1), count()
    lattice = PieceLattice(
        {
            "a": -3.0,
            "b": -3.1,
            "c": -3.2,
            "ab": -1.0,
            "bc": -2.0,
            "abc": -2.5,
            "caab": -0.5,
        },
        merges,
    )
    pieces = list(
        islice(lattice.segment(rng.choice("abc") for _ in char_counter), 5000)
    )
    assert next(char_counter) - len("".join(pieces)) <= 16


def test_decodes_null_special_and_invalid_ids(model, library):
    word_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xE4>")
    ids = pa.array(
        [None, [], [1, *word_ids, 2], [lead_byte_id], [99_999], [None], [-1]],
        pa.list_(pa.int32()),
    )
    assert model.codec.decode(ids).to_pylist() == [
        "",
        "",
        "hello",
        "�",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
    ]
