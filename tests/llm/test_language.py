from itertools import pairwise, product

import numpy as np
import pytest

from hotfire.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from hotfire.operators.frames import create_local_df
from tests.llm.samples import (
    SYLLABLES,
    index_by_id,
    make_documents_df,
    make_random_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(200, seed, language), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    rows += [(None, "aa"), ("kalo", None), ("123", "no letters")]
    return train_language_model(
        create_local_df(spark, rows, "text string, lang string")
    )


def test_viterbi_finds_highest_scoring_path():
    scores = np.random.default_rng(1).normal(size=(26, 3))
    offsets = np.array([0, 0, 5, 6, 13, 13, 20, 26])
    labels = viterbi_decode(scores, offsets, 0.8)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[range(start, end), list(path)].sum()
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_identifies_language_of_held_out_texts(spark, model):
    expected = dict(enumerate(list(SYLLABLES) * 25))
    texts = {
        doc_id: make_random_text(6, 100 + doc_id, language).upper()
        for doc_id, language in expected.items()
    }
    result = index_by_id(identify_languages(make_documents_df(spark, texts), model))
    assert model.languages == tuple(SYLLABLES)
    assert {doc_id: row["lang_pred"] for doc_id, row in result.items()} == expected
    assert all(0.9 < row["score"] <= 1 for row in result.values())


def test_segments_multilingual_texts_into_spans(spark, model):
    aa_text = make_random_text(20, 50, "aa")
    bb_text = make_random_text(60, 51, "bb")
    foreign_word = "eauxment"
    texts = {
        1: f"😀 {aa_text}. {bb_text}",
        2: f"{aa_text} {foreign_word} {aa_text}",
        3: f"{aa_text} привет {aa_text}",
    }
    texts[4] = (
        f"{make_random_text(5000, 52, 'aa')} {make_random_text(20_000, 53, 'cc')}"
    )
    result = index_by_id(identify_languages(make_documents_df(spark, texts), model))
    spans = {
        doc_id: [
            (texts[doc_id][s["start"] : s["end"]], s["lang"]) for s in row["spans"]
        ]
        for doc_id, row in result.items()
    }
    assert spans[1] == [(aa_text, "aa"), (bb_text, "bb")]
    assert spans[2] == [(texts[2], "aa")]
    assert spans[3] == [(aa_text, "aa"), ("привет", "dd"), (aa_text, "aa")]
    assert [result[doc_id]["lang_pred"] for doc_id in (1, 2, 3, 4)] == [
        "bb",
        "aa",
        "aa",
        "cc",
    ]
    assert result[1]["score"] == pytest.approx(
        (len(bb_text) - 59) / (len(aa_text) + len(bb_text) - 78)
    )


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    result = index_by_id(
        identify_languages(
            make_documents_df(spark, {1: None, 2: "", 3: "12 !? ́", 4: "中文"}, 8),
            model,
        )
    )
    assert [result[doc_id] for doc_id in (1, 2, 3)] == [
        {"text": text, "lang_pred": "und", "score": 0.0, "spans": []}
        for text in (None, "", "12 !? ́")
    ]
    assert result[4]["lang_pred"] in model.languages and result[4]["score"] == 0


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(
        create_local_df(spark, [("kalo", None)], "text string, lang string")
    )
    row = identify_languages(make_documents_df(spark, {1: "kalo"}), empty_model).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
