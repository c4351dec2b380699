"""Test the queries on the provided dataset, on empty tables and on tables of edge-case rows."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hotfire.llm import queries, statements
from hotfire.llm.__main__ import main
from hotfire.llm.inputs import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from hotfire.llm.token_store import read_token_store
from tests.llm.samples import index_by_id
from tests.support import assert_same_rows

ROW_WISE_QUERIES = [
    queries.document_languages,
    queries.document_fluency,
    queries.document_quality,
    queries.document_pieces,
]
ID_KEYED_QUERIES = [
    queries.repeated_passages,
    queries.near_duplicates,
    queries.stored_tokens,
    queries.similar_lines,
    queries.benchmark_overlap,
]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name], strict=True))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.repeated_passages,
            statements.REPEATED_PASSAGES,
            id="repeated_passages",
        ),
        pytest.param(
            queries.near_duplicates, statements.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.benchmark_overlap,
            statements.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.similar_embeddings,
            statements.SIMILAR_EMBEDDINGS,
            id="similar_embeddings",
        ),
    ],
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    result = index_by_id(queries.document_languages(spark, data_dir))
    labels = column(data_dir, "documents", "lang")
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == held_out_ids
    assert (
        np.mean(
            [result[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    result = index_by_id(queries.document_quality(spark, data_dir))
    labels = column(data_dir, "labels", "quality")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in result.items()
    )
    assert (
        np.mean(
            [
                result[doc_id]["predicted"] == labels[doc_id]
                for doc_id in labels
                if result[doc_id]["held_out"]
            ]
        )
        > 0.93
    )


def test_high_quality_documents_have_higher_fluency(spark, data_dir):
    result = index_by_id(queries.document_fluency(spark, data_dir))
    labels = column(data_dir, "labels", "quality")
    low_quality_scores, high_quality_scores = (
        [result[doc_id]["score"] for doc_id in labels if labels[doc_id] == label]
        for label in (0, 1)
    )
    assert np.mean(low_quality_scores) < np.mean(high_quality_scores) < 0


def test_stored_tokens_and_pieces_match_reference_tokenizers(spark, data_dir):
    stored_tokens = index_by_id(queries.stored_tokens(spark, data_dir))
    pieces = index_by_id(queries.document_pieces(spark, data_dir))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))
    processor = SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL)))
    offset = 0
    for doc_id, text in sorted(column(data_dir, "documents", "text").items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert stored_tokens[doc_id] == {
            "start": offset,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        assert (
            pieces[doc_id]["ids"] == processor.encode(text)
            and pieces[doc_id]["round_trip"]
        )
        offset += len(ids)


@pytest.mark.parametrize("query", ROW_WISE_QUERIES + ID_KEYED_QUERIES)
def test_edge_case_rows_return_expected_doc_ids(spark, odd_corpus, query):
    input_ids = pq.read_table(f"{odd_corpus}/documents.parquet")["doc_id"]
    expected_ids = (
        input_ids
        if query in ROW_WISE_QUERIES
        else pa.chunked_array([input_ids.drop_null().unique()])
    )
    assert (
        query(spark, odd_corpus).toArrow()["doc_id"].sort().equals(expected_ids.sort())
    )


@pytest.mark.parametrize("query", ROW_WISE_QUERIES + ID_KEYED_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_results(spark, data_dir, tmp_path):
    for job in ("contamination", "token-store"):
        main([job, data_dir, str(tmp_path / job)], spark)
    assert_same_rows(
        pq.read_table(tmp_path / "contamination"),
        queries.benchmark_overlap(spark, data_dir),
    )
    assert read_token_store(spark, str(tmp_path / "token-store")).count() == len(
        column(data_dir, "documents", "text")
    )
