import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from hotfire.llm.inputs import WORD_TOKENIZER, get_tokenizer_path
from hotfire.llm.token_store import Encoder, read_token_store, write_token_store
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    assign_random_ids,
    make_random_text,
)
from tests.support import settings

TRICKY = [
    "It's  'll\n12.5%",
    "a<|endoftext|>b <|startoftext|>",
    "ΟΔΟΣ ΟΔΟΣ. İ",
    "e ́x y\x1cz\x85",
    " ",
]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        make_random_text(3000, 1, "cc"),
        make_random_text(3000, 1, "cc"),
    ]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoder = Encoder.load(get_tokenizer_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert [
        encoder.encode(pa.array([text], pa.string()))[0].as_py() for text in texts
    ] == expected


def test_encoder_matches_reference_tokenizer_on_arbitrary_text():
    encoder = Encoder.load(get_tokenizer_path(WORD_TOKENIZER))
    tokenizer = Tokenizer.from_str(encoder.definition)
    # Characters that normalisation composes, decomposes, reorders or drops.
    normalisation_chars = (
        "ae' s\u0301\u0323\u0344\u0130\u1100\u1161\u11a8\u0958\u2000\u00a0\u212b"
    )

    @examples(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.text(max_size=20) | st.text(normalisation_chars, max_size=30),
            min_size=1,
            max_size=20,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


def test_store_contains_all_token_ids_in_document_order(spark, tmp_path):
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *TRICKY,
            *(make_random_text(60, seed) for seed in range(300)),
        ]
    )
    encoder = Encoder.load(get_tokenizer_path(WORD_TOKENIZER))
    path = str(tmp_path / "store")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_store(make_documents_df(spark, texts), encoder, 1, path)

    tokenizer = Tokenizer.from_str(encoder.definition)
    expected = {}
    offset = 0
    for doc_id in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            1,
        ]
        expected[doc_id] = {
            "start": offset,
            "n_tokens": len(token_ids),
            "ids": token_ids,
        }
        offset += len(token_ids)
    assert index_by_id(read_token_store(spark, path)) == expected

    files = sorted((tmp_path / "store/tokens").glob("*.orc"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted(texts)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(make_documents_df(spark, texts), encoder, 1, path)


def test_bloom_filters_skip_row_groups_for_missing_id_within_min_max_range(
    spark, tmp_path
):
    docs_df = spark.range(0, 60_000, 2).selectExpr(
        "id AS doc_id", "string(xxhash64(id)) AS text"
    )
    write_token_store(
        docs_df,
        Encoder.load(get_tokenizer_path(WORD_TOKENIZER)),
        1,
        str(tmp_path),
        stripe_bytes=1 << 16,
    )
    assert max(orc.ORCFile(file).nstripes for file in tmp_path.glob("tokens/*.orc")) > 1

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(30_500) <= 1000
    assert count_scanned_rows(30_501) == 0
    assert read_token_store(spark, str(tmp_path)).filter("doc_id = 30500").count() == 1
