"""Dataset fixtures for the corpus query tests."""

from pathlib import Path

import pytest

from tests.compare import query_duckdb_records
from tests.llm.samples import EDGE_CASE_ROWS, make_document_rows
from tests.odd_tables import append_rows
from wakeline.llm.corpus import DOCUMENTS, LABELS


@pytest.fixture(scope="session")
def corpus_dirs(spark, data_root, tmp_path_factory) -> dict[str, Path]:
    """Return the `sample`, `odd` (edge-case rows and labels) and `empty` corpus directories."""
    edge_case_dir = tmp_path_factory.mktemp("odd corpus")
    empty_dir = tmp_path_factory.mktemp("empty corpus")
    for part in range(2):
        append_rows(
            edge_case_dir, DOCUMENTS, make_document_rows(EDGE_CASE_ROWS)[part::2]
        )
    append_rows(
        edge_case_dir,
        LABELS,
        [(0, 1, 0), (0, 0, 0), (3, None, None), (None, 1, 1), (20, 7, 0), (99, 1, 1)],
    )
    append_rows(empty_dir, DOCUMENTS, [])
    append_rows(empty_dir, LABELS, [])
    return {"sample": data_root / "sf0.01", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, corpus_dirs) -> Path:
    return corpus_dirs[request.param]


@pytest.fixture
def texts(corpus_dir) -> list[tuple]:
    """Return the `(doc_id, text)` pairs in `corpus_dir`, with null texts as empty strings."""
    doc_records = query_duckdb_records(
        "SELECT doc_id, coalesce(text, '') FROM documents", corpus_dir
    )
    return [tuple(row.values()) for row in doc_records]
