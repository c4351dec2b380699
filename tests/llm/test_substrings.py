import random

import pytest

from hotfire.llm.substrings import remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SMALL_TASK_CONF,
    index_by_id,
    make_documents_df,
    assign_random_ids,
    make_random_text,
)
from tests.support import settings


def get_removed_positions(texts: dict, window: int) -> dict[int, set[int]]:
    seen_ngrams, removed_positions = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions[doc_id] = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for i in range(window)
        }
        seen_ngrams.update(ngrams)
    return removed_positions


@pytest.mark.parametrize(
    ("window", "limits"), [(3, {}), (50, {}), (50, SMALL_TASK_CONF)]
)
def test_against_brute_force(spark, window, limits):
    rng = random.Random(2)
    passages = [make_random_text(length, length) for length in (49, 50, 51, 120)] + [
        "la " * 200
    ]
    mixed_texts = [
        "\n".join(
            rng.choice([*passages, make_random_text(30, rng.random())])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts = assign_random_ids(
        [
            *mixed_texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            make_random_text(70_000, 1),
            make_random_text(70_000, 1),
        ]
    )
    with settings(spark, limits):
        result = index_by_id(
            remove_repeated_passages(make_documents_df(spark, texts), window)
        )
    assert result.keys() == texts.keys()
    for doc_id, removed in get_removed_positions(texts, window).items():
        words, row = (texts[doc_id] or "").encode().split(), result[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["text"].encode().split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert [span["start"] for span in row["intervals"]] == sorted(
            pos for pos in removed if pos - 1 not in removed
        )
        assert [span["end"] for span in row["intervals"]] == sorted(
            pos + 1 for pos in removed if pos + 1 not in removed
        )


@pytest.mark.usefixtures("two_hops")
def test_two_hop_shuffle_against_brute_force(spark):
    test_against_brute_force(spark, 50, SMALL_TASK_CONF)


@pytest.mark.usefixtures("no_broadcasts")
def test_preserves_whitespace_and_repeats_within_first_document(spark):
    texts = {1: "a b c a b c", 2: "x\n\ny a\tb  c z\n", 3: "A b c"}
    result = index_by_id(remove_repeated_passages(make_documents_df(spark, texts), 3))
    assert {doc_id: row["text"] for doc_id, row in result.items()} == {
        1: texts[1],
        2: "x\n\ny z\n",
        3: "A b c",
    }
