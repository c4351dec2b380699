from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hotfire.llm import blocks
from tests.llm.samples import EDGE_CASE_TEXTS, make_random_text

# Names that collide with the operators' output and intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "spans",
        "lang_pred",
        "held_out",
        "predicted",
        "ids",
        "n_tokens",
        "n_words",
        "kept",
        "component_id",
    ),
    *(
        "removed_lines",
        "bucket",
        "count",
        "chosen",
        "line_no",
        "start",
        "quality",
        "a.b",
        "with space",
    ),
)


def _write_corpus(folder: Path, row_limit: int | None) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(300_000, 0),
        *[make_random_text(80, 1)] * 3,
        "zz " + make_random_text(80, 2),
        *[make_random_text(80, 3)] * 2,
        None,
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), 20, 21, 21, 21, None, None, None]
    documents = {
        "doc_id": doc_ids,
        "text": texts,
        "lang": [None if i % 3 == 0 else "aa" for i in range(len(doc_ids))],
        "source": pa.nulls(len(doc_ids), pa.string()),
        "n_chars": pa.nulls(len(doc_ids), pa.int64()),
        **dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(doc_ids)),
    }
    tables = {
        "documents": documents,
        "labels": {
            "doc_id": [0, 1, 20, 20, 21, None],
            "quality": [0, None, 1, 1, 1, 0],
            "label": ["extra"] * 6,
        },
        "benchmark": {
            "item_id": [1, 1, None, 2],
            "text": [make_random_text(20, 9), make_random_text(20, 9), "", None],
            "size": [0] * 4,
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns).slice(0, row_limit), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def two_hops(monkeypatch):
    """Force the two-stage shuffle that routes records to their buckets for very large corpora."""
    monkeypatch.setattr(blocks, "MAX_DIRECT_BUCKETS", 0)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus with nulls in every column, duplicate rows and ids, a very long text and name collisions."""
    return _write_corpus(tmp_path_factory.mktemp("odd-corpus"), None)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Write a corpus whose tables are all empty."""
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), 0)
