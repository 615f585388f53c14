"""Tests for the corpus pipeline. All toxic terms and PII are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.llm.test_packing import assert_valid_packing
from tests.odd_tables import append_rows
from wakeline.llm.corpus import DOCUMENTS, LABELS
from wakeline.session import materialize_to_parquet


def run_stages(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            docs := materialize_to_parquet(stage(spark, docs, str(data_dir)))
        )
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(80 + doc_id, doc_id) for doc_id in range(150)}
    toxic_texts = {
        doc_id: f"{generate_text(60, doc_id)} grubnik snarfle"
        for doc_id in range(200, 240)
    }
    duplicate_texts = {
        300: clean_texts[100],
        301: replace_random_words(clean_texts[100], 1, 1),
    }
    pii_texts = {400: f"{generate_text(40, 400)} jo@mail.example 10.1.2.3"}
    append_rows(
        tmp_path,
        DOCUMENTS,
        make_document_rows(
            list((clean_texts | toxic_texts | duplicate_texts | pii_texts).items())
        ),
    )
    append_rows(
        tmp_path,
        LABELS,
        [(doc_id, 1, int(doc_id in toxic_texts)) for doc_id in range(50, 230)],
    )

    docs = DOCUMENTS.read(spark, str(tmp_path))
    non_toxic_df, deduplicated_df, redacted_df, mixed_df, packed_df = run_stages(
        spark, docs, tmp_path
    )
    assert (
        dict(rows(non_toxic_df, "doc_id", "text"))
        == clean_texts | duplicate_texts | pii_texts
    )
    assert dict(rows(deduplicated_df, "doc_id", "text")) == clean_texts | pii_texts
    expected_texts = clean_texts | {400: f"{generate_text(40, 400)} [EMAIL] [IP]"}
    expected_rows = [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert rows(redacted_df, "doc_id", "text", "n_chars") == expected_rows
    sampled_rows = rows(mixed_df, "doc_id", "text")
    assert set(sampled_rows) < set(expected_texts.items()) and set(
        Counter(sampled_rows).values()
    ) == {1, 2}
    assert_valid_packing(packed_df, sampled_rows)
    assert_valid_packing(corpus_pipeline.run(spark, str(tmp_path)), sampled_rows)


@pytest.mark.parametrize("given", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_preserve_input_columns(spark, corpus_dirs, given):
    conflicting_cols = "row score hits n_words spans epoch path node domain ids start length offset".split()
    docs = make_documents_df(spark, given).selectExpr(
        "*", *[f"'own' AS {name}" for name in conflicting_cols]
    )
    *intermediate_dfs, packed_df = run_stages(spark, docs, corpus_dirs["odd"])
    for stage_df in intermediate_dfs:
        assert stage_df.dtypes == docs.dtypes
        assert set(rows(stage_df, *conflicting_cols)) == {
            ("own",) * len(conflicting_cols) for _ in given
        }
    assert intermediate_dfs[0].count() == len(given)
    assert_valid_packing(packed_df, rows(intermediate_dfs[-1], "doc_id", "text"))
