import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hotfire.llm.corpus import saved
from hotfire.llm.inputs import PIECE_MODEL, read_table, get_tokenizer_path
from hotfire.llm.pieces import PieceModel, decode_pieces
from tests.llm.samples import index_by_id, make_random_text, words


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    footer = make_random_text(12, 1)
    question = make_random_text(20, 2)
    essay = words(120, 3)
    texts = {
        1: f"{make_random_text(50, 4)}\n{footer}",
        2: f"{make_random_text(50, 5, 'bb')}\n{footer} more",
        3: "12 345 !?",
        4: footer,
        5: " ".join(essay),
        6: "\n".join(
            " ".join(essay[start : start + 30]) for start in range(0, 120, 30)
        ),
        7: f"{make_random_text(50, 6)} {question}",
        8: f"{make_random_text(900, 7)} {question}",
    }
    columns = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "lang": ["aa", "bb", *["aa"] * 6],
    }
    pq.write_table(
        pa.table(columns | {"n_chars": list(map(len, texts.values()))}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    docs_df = read_table(spark, str(tmp_path), "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = saved(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == ["doc_id", "text", "lang", "n_chars"]
        ids_by_stage.append(
            sorted(index_by_id(docs_df.filter("n_chars = length(text)")))
        )
    assert ids_by_stage == [
        [1, 2, 4, 5, 6, 7, 8],
        [1, 2, 5, 6, 7, 8],
        [1, 2, 5, 7, 8],
        [1, 2, 5, 8],
    ]

    encoded_df = corpus_pipeline.encode(spark, docs_df, str(tmp_path))
    decoded = index_by_id(
        decode_pieces(encoded_df, PieceModel.load(get_tokenizer_path(PIECE_MODEL)))
    )
    expected = {1: texts[1], 2: make_random_text(50, 5, "bb"), 5: texts[5], 8: texts[8]}
    assert {doc_id: row["text"] for doc_id, row in decoded.items()} == expected


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_corpus
):
    docs_df = read_table(spark, odd_corpus, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs_df, odd_corpus).toArrow()
        assert result.column_names == docs_df.columns
        assert all(
            result[name].unique().to_pylist() == ["extra"]
            for name in docs_df.columns[5:]
        )
        ids_by_stage.append(result["doc_id"].sort().to_pylist())
    assert ids_by_stage == [
        [5, 6, 7, 20, 21, 21, 21, None, None],
        *[[*range(8), 20, 21]] * 3,
    ]
    assert (
        len(corpus_pipeline.encode(spark, docs_df, odd_corpus).collect())
        == docs_df.count()
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
