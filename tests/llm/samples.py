"""Sample texts and tables for the corpus tests. All words and languages are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from hotfire.operators.frames import create_local_df
from hotfire.session import MAX_GROUP_ROWS

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "po", "sa"],
    "bb": ["sch", "ung", "ei", "ver", "tz", "ö", "ach", "st"],
    "cc": ["eau", "qu", "é", "oi", "ment", "ç", "eux", "ll"],
    "dd": ["при", "вет", "мир", "до", "ра", "ст", "ов", "ж"],
}
# Null, empty, whitespace only, no letters, special characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "12 345 !?",
    "a\x00b   😀 ÄÖ é́ 中文",
    "x" * 70_000,
]
# Spark config that splits even small inputs into many Arrow batches, and their buckets into many chunks.
SMALL_TASK_CONF = {
    MAX_GROUP_ROWS: 16,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
}


def words(n_words: int, seed: int, language: str = "aa") -> list[str]:
    """Generate random words of one to five syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]


def make_random_text(n_words: int, seed: int, language: str = "aa") -> str:
    """Generate a single line of random words."""
    return " ".join(words(n_words, seed, language))


def replace_random_words(
    original_words: list[str], n_replacements: int, seed: int
) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones and return the joined text."""
    rng = random.Random(seed)
    result = list(original_words)
    for i in rng.sample(range(len(result)), n_replacements):
        result[i] = f"new{rng.randrange(10**9)}"
    return " ".join(result)


def assign_random_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Key the texts by shuffled ids, including negative and very large values."""
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts))][: len(texts)]
    random.Random(0).shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def make_documents_df(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with the given number of partitions."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def index_by_id(df: DataFrame, key_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ``key_column``, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key_column] for row in rows}) == len(rows)
    return {row.pop(key_column): row for row in rows}


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, found by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
