from itertools import combinations

import numpy as np
import pytest

from hotfire.llm import minhash
from hotfire.llm.minhash import CirculantMinHash, group_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SMALL_TASK_CONF,
    index_by_id,
    find_connected_components,
    make_documents_df,
    replace_random_words,
    assign_random_ids,
    make_random_text,
    words,
)
from tests.support import settings


def shingles(text: str | None, shingle_size: int) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        }
        if tokens
        else set()
    )


def assert_duplicate_groups(spark, texts: dict, shingle_size: int) -> dict:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = combinations((doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2)
    components = find_connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in pairs
            if 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ),
    )
    assert index_by_id(
        group_near_duplicates(make_documents_df(spark, texts), shingle_size)
    ) == {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in components.items()
    }
    return components


def make_overlapping_texts() -> dict:
    original = words(200, 1)
    chain_words = words(500, 2)
    passage = make_random_text(100, 3)
    near_threshold = [replace_random_words(original, 1 + i % 7, i) for i in range(70)]
    chain = [" ".join(chain_words[start : start + 103]) for start in range(0, 390, 10)]
    shared_passage_texts = [
        f"{passage} {make_random_text(4 + i % 40, 100 + i)}" for i in range(90)
    ]
    short_texts = [
        "Two words",
        "two  WORDS",
        "words two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a a a",
    ]
    duplicates = [make_random_text(40, 4)] * 50 + [
        make_random_text(30_000, 5),
        make_random_text(29_000, 5),
    ]
    return assign_random_ids(
        [
            *near_threshold,
            *chain,
            *shared_passage_texts,
            *short_texts,
            *duplicates,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


def test_matches_brute_force(spark):
    components = assert_duplicate_groups(spark, make_overlapping_texts(), 4)
    assert 50 < len(set(components.values())) < 150


def test_cross_component_search_finds_all_edges_without_hubs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_HUBS_TRIED", 0)
    with settings(spark, SMALL_TASK_CONF):
        assert_duplicate_groups(spark, make_overlapping_texts(), 5)


@pytest.mark.usefixtures("two_hops")
def test_two_hop_shuffle_preserves_all_edges(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_HUBS_TRIED", 0)
    assert_duplicate_groups(spark, make_overlapping_texts(), 5)


def test_similarity_threshold_is_inclusive(spark):
    a_words, b_words = ([f"{letter}{i}" for i in range(104)] for letter in "ab")
    texts = {
        1: " ".join(a_words),
        2: " ".join(a_words[:84]),
        3: " ".join(b_words),
        4: " ".join(b_words[:83]),
    }
    assert assert_duplicate_groups(spark, texts, 5) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_signatures_estimate_jaccard_similarity():
    hasher = CirculantMinHash()
    hash_sets = np.random.default_rng(0).integers(0, 2**64, (50, 300), np.uint64)
    estimates = [
        (hasher.signature(hashes[:200]) == hasher.signature(hashes[50:])).mean()
        for hashes in hash_sets
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)
    assert hasher.band_rows(0.8, 1e-5) == 6
