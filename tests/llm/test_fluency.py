import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from hotfire.llm import fluency
from hotfire.llm.fluency import score_fluency, train_masked_model
from hotfire.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.samples import index_by_id, make_documents_df


def make_phrases(count: int, seed: int) -> list[str]:
    """Generate synthetic words, each predictable from exactly one neighbour, either its left or its right."""
    phrase_ids = random.Random(seed).choices(range(12), k=count)
    return [
        word
        for phrase_id in phrase_ids
        for word in (f"head{phrase_id}", f"tail{phrase_id}")
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, {seed: " ".join(make_phrases(200, seed)) for seed in range(300)}
    )
    return train_masked_model(docs_df, batch_size=128)


@pytest.fixture
def network():
    untrained = WindowNetwork(20, 17, NetworkShape(reach=2, width=3, hidden=4))
    return WindowNetwork(
        20,
        17,
        untrained.shape,
        np.random.default_rng(0).normal(size=len(untrained.weights)),
    )


def test_probabilities_sum_to_one(network):
    windows = np.tile([3, 19, 0, 7], (17, 1))
    assert np.exp(
        network.log_probabilities(windows, np.arange(17)[::-1])
    ).sum() == pytest.approx(1)


def test_large_weights_do_not_overflow(network):
    scaled_network = network.with_weights(100 * network.weights)
    windows = np.tile([3, 19, 0, 7], (17, 1))
    assert np.exp(
        scaled_network.log_probabilities(windows, np.arange(17))
    ).sum() == pytest.approx(1, rel=1e-4)
    assert np.isfinite(scaled_network.gradient(windows, np.arange(17))).all()


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 20, (40, 4))
    tokens = rng.integers(0, 17, 40)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            -WindowNetwork(20, 17, network.shape, weights)
            .log_probabilities(windows, tokens)
            .sum()
        )

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.gradient(windows, tokens), numerical_gradient, atol=1e-5
    )


def test_held_out_text_scores_higher_than_shuffled_text_and_gibberish(spark, model):
    fluent_words = make_phrases(300, 1000)
    shuffled_words = random.Random(0).sample(fluent_words, len(fluent_words))
    texts = {
        1: " ".join(fluent_words),
        2: " ".join(shuffled_words),
        3: "zzqqxxjjkkvvww %%%$$$### " * 50,
        4: None,
        5: " ",
    }
    result = index_by_id(score_fluency(make_documents_df(spark, texts), model))
    scores = [result[doc_id]["score"] for doc_id in texts]
    # A unidirectional model could not score higher than -ln(12) / 2 = -1.24.
    assert 0 > scores[0] > -0.3 > -3 > scores[1] > scores[2]
    assert scores[3:] == [0, 0]
    assert [result[doc_id]["n_tokens"] for doc_id in texts] == [600, 600, 100, 0, 0]
    assert [result[doc_id]["n_words"] for doc_id in texts] == [600, 600, 50, 0, 0]


def test_score_covers_full_text_and_is_independent_of_batch(model):
    texts = [" ".join(make_phrases(count, count)) for count in (1, 30, 20_000)]
    batch_scores = model.score(pa.array(texts)).field("log_likelihood").to_numpy()
    single_scores = [
        model.score(pa.array([text]))[0]["log_likelihood"].as_py()
        for text in [*texts, texts[2] + " tail1"]
    ]
    np.testing.assert_allclose(batch_scores, single_scores[:3], rtol=1e-4, atol=1e-4)
    assert single_scores[3] < single_scores[2] - 1


def test_rare_word_counts_are_preserved_in_large_vocabulary(spark):
    # These synthetic words share the same character bigrams and suffix, so only their counts distinguish them.
    frequent, rare, singleton, unseen = [
        "x" + "x".join(order) + "xing" for order in permutations("abc")
    ][:4]
    common_text = " ".join(f"w{i}" for i in range(9000))
    corpus = [common_text] * 50 + [frequent] * 47 + [rare] * 3 + [singleton]
    count_model = train_masked_model(
        make_documents_df(spark, list(enumerate(corpus))), turns=0
    )
    texts = [
        frequent,
        rare,
        singleton,
        unseen,
        frequent,
        f"{frequent} {rare} {frequent}",
    ]
    result = index_by_id(
        score_fluency(make_documents_df(spark, list(enumerate(texts))), count_model)
    )
    log_likelihoods = [result[doc_id]["log_likelihood"] for doc_id in range(len(texts))]
    assert log_likelihoods[0] - log_likelihoods[1] == pytest.approx(
        np.log(46 / 2), abs=0.1
    )
    assert (
        log_likelihoods[1] - 3 > log_likelihoods[2] == pytest.approx(log_likelihoods[3])
    )
    assert log_likelihoods[4:] == pytest.approx(
        [log_likelihoods[0], 2 * log_likelihoods[0] + log_likelihoods[1]]
    )
    assert len(count_model.predictor.frequent) + count_model.shares.count() == 9002


def test_words_outside_output_vocabulary_are_predicted_from_context(
    spark, no_broadcasts
):
    docs_df = make_documents_df(
        spark, {seed: " ".join(make_phrases(200, seed)) for seed in range(300)}
    )
    fluent_words = make_phrases(300, 1000)
    texts = {
        1: " ".join(fluent_words),
        2: " ".join(random.Random(0).sample(fluent_words, len(fluent_words))),
    }
    result = index_by_id(
        score_fluency(
            make_documents_df(spark, texts),
            train_masked_model(docs_df, 2, batch_size=128),
        )
    )
    assert 0 > result[1]["score"] > -0.3 > -3 > result[2]["score"]


def test_byte_model_class_probability_equals_sum_over_its_tokens():
    transitions = np.zeros((257, 257))
    transitions[np.ix_([256, 97, 98], [97, 98, 256])] = [
        [0.7, 0.3, 0],
        [0.1, 0.2, 0.7],
        [0.15, 0.05, 0.8],
    ]
    expected, prefix_probs = np.zeros(fluency._CLASSES), {b"a": 0.7, b"b": 0.3}
    for _ in range(12):
        hashes = fluency._hash_tokens(
            fluency._tokenize(fluency.Texts.of(pa.array(list(prefix_probs))))
        )
        np.add.at(
            expected,
            hashes % fluency._CLASSES,
            [
                prob * transitions[prefix[-1], 256]
                for prefix, prob in prefix_probs.items()
            ],
        )
        prefix_probs = {
            prefix + bytes([byte]): prob * transitions[prefix[-1], byte]
            for prefix, prob in prefix_probs.items()
            for byte in b"ab"
        }
    np.testing.assert_allclose(
        fluency._byte_model_class_probabilities(transitions), expected, atol=1e-6
    )
