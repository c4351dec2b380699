import numpy as np
import pyarrow as pa
import pytest

from hotfire.llm.boosted_classifier import BoostingParams, fit_forest
from hotfire.llm.quality import train_quality_model, score_quality
from hotfire.llm.text_statistics import text_statistics
from hotfire.operators.frames import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_random_text,
)


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(pa.array([None, "Go go go.\n\n12 #\nGo go go.", ""]))
    expected = {
        "n_bytes": 25,
        "n_words": 8,
        "n_lines": 3,
        "mean_word_length": 17 / 8,
        "longest_word": 3,
        "closed_line_share": 2 / 3,
        "stutter_share": 2 / 7,
        "repeated_word_share": 4 / 8,
        "top_word_share": 4 / 8,
        "repeated_pair_share": 2 / 7,
        "repeated_line_share": 1 / 3,
        "digit_share": 2 / 26,
        "symbol_share": 1 / 26,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert all(statistics[name][0] == statistics[name][2] == 0 for name in expected)


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.5)).astype(float)
    forest = fit_forest(
        features[:3000], labels[:3000], BoostingParams(trees=30, depth=3)
    )
    assert (
        (forest.probabilities(features[3000:]) >= 0.5) == labels[3000:]
    ).mean() > 0.98

    def get_leaf_value(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[8 * tree + node - 7]
        goes_left = (
            row[forest.features[7 * tree + node]] <= forest.thresholds[7 * tree + node]
        )
        return get_leaf_value(row, tree, 2 * node + (1 if goes_left else 2))

    margins = np.array(
        [
            forest.base + sum(get_leaf_value(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    np.testing.assert_allclose(
        forest.probabilities(features[:50]), 1 / (1 + np.exp(-margins))
    )


def test_classifies_held_out_clean_and_corrupted_texts(spark):
    # Corrupt every other text to create synthetic low-quality examples.
    transforms = [
        str,
        str.upper,
        str,
        lambda text: text.replace(" ", " | "),
        str,
        lambda text: text[:9] * 40,
    ]
    texts = {
        doc_id: transforms[doc_id % 6](make_random_text(30 + doc_id % 50, doc_id))
        for doc_id in range(600)
    }
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(400)] + [
        (0, 0),
        (2, 1),
        (4, None),
        (None, 1),
        (9999, 0),
    ]
    docs_df = make_documents_df(
        spark, texts | dict(enumerate(EDGE_CASE_TEXTS, start=1000))
    )
    model = train_quality_model(
        docs_df,
        create_local_df(spark, labels, "doc_id long, quality int"),
        max_labelled=300,
    )
    result = index_by_id(score_quality(docs_df, model))
    assert (
        np.mean(
            [
                result[doc_id]["predicted"] == 1 - doc_id % 2
                for doc_id in range(400, 600)
            ]
        )
        > 0.98
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result.values()
    )
    assert result[1000]["score"] == result[1001]["score"]


def test_fit_forest_handles_single_class_and_empty_training_sets():
    features = np.arange(20.0).reshape(10, 2)
    assert (
        fit_forest(features, np.ones(10), BoostingParams()).probabilities(features)
        > 0.9
    ).all()
    assert (
        fit_forest(features[:0], np.ones(0), BoostingParams()).probabilities(features)
        == 0.5
    ).all()
