import random
import re

import pytest

from hotfire.llm.contamination import find_contamination, remove_contaminated
from hotfire.operators.frames import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    assign_random_ids,
    make_random_text,
)


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1000])
def test_matches_brute_force(spark, shard_bytes):
    rng = random.Random(4)
    items = [
        (length, make_random_text(length, length, "bb"))
        for length in (1, 2, 3, 5, 7, 8, 12, 13, 14, 40, 100)
    ]
    items += [
        (200, items[-2][1]),
        items[3],
        (None, make_random_text(20, 9, "bb")),
        (300, None),
        (301, "?!"),
        (302, "la " * 30),
    ]

    def make_fragment() -> str:
        words = (rng.choice(items)[1] or "").split()
        words = rng.choice(
            [
                words,
                words,
                words[1:],
                words[:13],
                words[:12],
                make_random_text(150, rng.random()).split(),
            ]
        )
        return rng.choice([" ", ", ", "\n", "_"]).join(
            rng.choice([word, word.title()]) for word in words
        )

    texts = [
        " ".join(make_fragment() for _ in range(rng.randint(1, 5))) for _ in range(150)
    ]
    texts = assign_random_ids(
        [*texts, *EDGE_CASE_TEXTS, f"{make_random_text(20_000, 1)} {items[7][1]}"]
    )
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    result = index_by_id(
        find_contamination(
            make_documents_df(spark, texts), benchmark_df, shard_bytes=shard_bytes
        )
    )
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        word_count, hit_positions, matched_ids = brute_force_contamination(
            texts[doc_id], items
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            word_count,
            len(hit_positions),
            matched_ids,
        )
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(hit_positions)
        assert row["contaminated"] == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= word_count
        )
    assert {row["contaminated"] for row in result.values() if row["n_hit"]} == {
        True,
        False,
    }


def test_ngrams_do_not_cross_documents_and_five_percent_threshold_is_inclusive(spark):
    texts = {1: "x one", 2: "two x", 3: "one two" + " x" * 38, 4: "one two" + " x" * 39}
    benchmark_df = create_local_df(
        spark, [(1, "One, two!")], "item_id long, text string"
    )
    result = index_by_id(
        find_contamination(
            make_documents_df(spark, texts, partitions=1).sort("doc_id"), benchmark_df
        )
    )
    assert [result[doc_id]["n_hit"] for doc_id in texts] == [0, 0, 2, 2]
    assert [doc_id for doc_id in texts if result[doc_id]["contaminated"]] == [3]
    assert (
        find_contamination(make_documents_df(spark, texts), benchmark_df.limit(0))
        .filter("n_hit = 0")
        .count()
        == 4
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("one_shard", [True, False])
def test_removal_preserves_clean_rows_and_avoids_shuffle_for_single_shard(
    spark, tmp_path, capsys, one_shard
):
    texts = {
        1: "red fox" + " x" * 38,
        2: "red fox" + " x" * 39,
        3: "Red fox, blue jay" + " x" * 60,
        4: None,
        5: "",
    }
    make_documents_df(spark, texts).selectExpr(
        "'extra' AS hits", "*", "7 AS n_hit"
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_df = make_documents_df(spark, {1: "red fox", 2: "blue jay"}).toDF(
        "item_id", "text"
    )
    clean_df = remove_contaminated(
        docs_df, benchmark_df, shard_bytes=100 if one_shard else 5
    )
    clean_df.explain()
    assert ("Exchange" not in capsys.readouterr().out) == one_shard
    assert sorted(map(tuple, clean_df.collect())) == [
        ("extra", doc_id, texts[doc_id], 7) for doc_id in (2, 4, 5)
    ]
