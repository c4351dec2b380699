"""Data skew tests: with a third of the corpus in one group, results are complete and no step enumerates its pairs."""

import pytest

from hotfire.llm import corpus
from hotfire.llm.lines import remove_similar_lines
from hotfire.llm.minhash import group_near_duplicates
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    make_random_text,
    words,
)

CORPUS_SIZE = 9000
HOT_GROUP_IDS = range(0, CORPUS_SIZE, 3)


@pytest.fixture
def saved_rows(monkeypatch) -> list[int]:
    """Record the row count of every staged intermediate table."""
    row_counts = []
    original_stage_table = corpus.stage_table

    def stage_and_count(df):
        staged_df = original_stage_table(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(corpus, "stage_table", stage_and_count)
    return row_counts


def test_groups_variants_similar_only_to_original_without_pair_explosion(
    spark, saved_rows
):
    original = words(150, -1)
    texts = {
        doc_id: make_random_text(150, CORPUS_SIZE + doc_id)
        for doc_id in range(CORPUS_SIZE)
    }
    texts |= {
        doc_id: replace_random_words(original, 3, doc_id) for doc_id in HOT_GROUP_IDS
    }
    texts[HOT_GROUP_IDS[len(HOT_GROUP_IDS) // 2]] = " ".join(original)
    duplicates_df = (
        group_near_duplicates(make_documents_df(spark, texts))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert sorted(duplicates_df.collect()) == [
        (doc_id, 0) for doc_id in HOT_GROUP_IDS[1:]
    ]
    assert max(saved_rows) < 20 * CORPUS_SIZE


def test_deduplicates_templated_lines_without_pair_explosion(spark, saved_rows):
    footer = "page {} of this site is kept for you by the people who made it"
    texts = {doc_id: make_random_text(20, doc_id) for doc_id in range(CORPUS_SIZE)}
    texts |= {
        doc_id: f"{texts[doc_id]}\n{footer.format(doc_id)}" for doc_id in HOT_GROUP_IDS
    }
    changed_df = remove_similar_lines(make_documents_df(spark, texts)).filter(
        "size(removed_lines) > 0"
    )
    assert sorted(changed_df.select("doc_id", "removed_lines").collect()) == [
        (doc_id, [1]) for doc_id in HOT_GROUP_IDS[1:]
    ]
    assert max(saved_rows) < 20 * CORPUS_SIZE
