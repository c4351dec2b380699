import random
from fractions import Fraction

import pytest

from hotfire.llm.lines import remove_similar_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SMALL_TASK_CONF,
    index_by_id,
    make_documents_df,
    replace_random_words,
    assign_random_ids,
    words,
)
from tests.support import settings


def brute_force_line_dedup(texts: dict, threshold: float) -> dict[int, dict]:
    (numerator, denominator), seen_token_sets, result = (
        Fraction(str(threshold)).as_integer_ratio(),
        set(),
        {},
    )
    for doc_id in sorted(texts):
        lines, removed_lines = (texts[doc_id] or "").split("\n"), []
        for line_idx, line in enumerate(lines):
            if tokens := frozenset(line.encode().lower().split()):
                if any(
                    (numerator + denominator) * len(tokens & other)
                    >= numerator * (len(tokens) + len(other))
                    for other in seen_token_sets
                ):
                    removed_lines.append(line_idx)
                seen_token_sets.add(tokens)
        deduped_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed_lines
        )
        result[doc_id] = {
            "text": texts[doc_id] and deduped_text,
            "removed_lines": removed_lines,
        }
    return result


@pytest.mark.parametrize(
    ("threshold", "limits"), [(0.8, {}), (0.8, SMALL_TASK_CONF), (0.55, {}), (1.0, {})]
)
def test_against_all_pairs(spark, threshold, limits):
    rng = random.Random(3)
    small_vocab = [f"w{i}" for i in range(22)]
    template = words(30, 1)
    long_line_words = [f"l{i}" for i in range(1500)]
    lines = [
        " ".join(rng.choices(small_vocab, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    lines += [replace_random_words(template, i % 7, i) for i in range(500)]
    lines += [
        replace_random_words(long_line_words[: rng.choice([185, 200, 1500])], i * 4, i)
        for i in range(45)
    ]
    lines += ["All rights reserved.", "all  RIGHTS reserved.\r", "", " "] * 100
    rng.shuffle(lines)
    texts = assign_random_ids(
        [
            *("\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)),
            *EDGE_CASE_TEXTS * 2,
        ]
    )
    with settings(spark, limits):
        assert index_by_id(
            remove_similar_lines(make_documents_df(spark, texts), threshold)
        ) == brute_force_line_dedup(texts, threshold)


@pytest.mark.usefixtures("two_hops")
def test_two_hop_shuffle_against_all_pairs(spark):
    test_against_all_pairs(spark, 0.8, {})


@pytest.mark.usefixtures("no_broadcasts")
def test_deduplicates_against_previously_removed_lines(spark):
    texts = {1: "a b c d\nx", 2: "a b c d e\n\nx", 3: "keep\nf e d c b a\na b c"}
    result = index_by_id(remove_similar_lines(make_documents_df(spark, texts)))
    assert [result[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "a b c d\nx",
        "",
        "keep\na b c",
    ]


def test_filtering_result_does_not_evaluate_udf_twice(spark, capsys):
    remove_similar_lines(make_documents_df(spark, {1: "a", 2: "a"})).filter(
        "text != ''"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_finds_single_match_among_many_false_positive_candidates(spark):
    """These long lines saturate their bitmaps, so all pairs just below the threshold become candidates."""
    rng = random.Random(5)
    vocab = [f"t{i}" for i in range(2600)]
    lines = [rng.sample(vocab, 2200) for _ in range(50)]
    lines += [line[:1960] + sorted(set(vocab) - set(line))[:240] for line in lines[30:]]
    texts = dict(enumerate(map(" ".join, lines)))
    result = index_by_id(remove_similar_lines(make_documents_df(spark, texts)))
    assert result == brute_force_line_dedup(texts, 0.8)
    assert sorted(
        doc_id for doc_id, row in result.items() if row["removed_lines"]
    ) == list(range(50, 70))
