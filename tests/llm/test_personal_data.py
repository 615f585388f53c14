"""Tests for PII detection and redaction. All names, numbers, addresses and passwords are fake."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import documents, make_document_rows
from tests.odd_tables import append_rows
from tests.samples import executed_plan, make_df
from wakeline.llm.corpus import DOCUMENTS
from wakeline.llm.label_model import estimate_reliabilities, compute_posteriors
from wakeline.llm.personal_data import SpanClassifier, redact_spans
from wakeline.llm.queries import personal_data_report


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text: str) -> list[tuple]:
    # Pre-filter because the naive regexes take quadratic time on long runs with no match.
    may_match = {"email": "@" in text, "ip": "." in text}
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text if may_match.get(kind, True) else "")
        if is_valid(match[0])
    ]


def assert_contains_validated_spans(report_df, texts) -> None:
    expected, spans_by_digest = Counter(), {}
    for doc_id, text in texts:
        spans = [":".join(map(str, span)) for span in find_validated_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        spans_by_digest[
            digest := hashlib.sha256(",".join(spans).encode()).hexdigest()
        ] = spans
        expected[(doc_id, *counts, digest)] += 1
    actual = rows(report_df)
    assert Counter(row[:6] for row in actual) == expected
    assert all(
        set(spans_by_digest[digest]) <= set(spans.split(","))
        for *_, digest, spans in actual
    )


def test_report_contains_validated_spans_without_python_udfs_or_hash_shuffles(
    spark, corpus_dir, texts
):
    report_df = personal_data_report(spark, str(corpus_dir))
    assert_contains_validated_spans(report_df, texts)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", executed_plan(report_df)
    )


def test_handles_adjacent_overlapping_and_very_long_matches(spark, tmp_path):
    fragments = [
        *"@@..-_+( 🔧é\n0",
        "a",
        "b.c",
        "255",
        "256",
        "1.2.",
        "+1 ",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(5)
    input_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    input_texts += ["a@b.c_d@e.f", "0001.02.3.0255"]
    input_texts += ["1 " * 50_000, "a@" + "b." * 50_000, "x@y.z " * 20_000]
    append_rows(tmp_path, DOCUMENTS, make_document_rows(list(enumerate(input_texts))))
    assert_contains_validated_spans(
        personal_data_report(spark, str(tmp_path)), enumerate(input_texts)
    )


def test_span_classifier_detects_pii_without_false_positives(spark):
    expected = {
        "Dear Zorba Quilp, 🔧 Maria Vexley wrote.": "Dear [NAME], 🔧 [NAME] wrote.",
        "Call (415) 555-0132 or mail jo@mail.example.": "Call [LOCAL_PHONE] or mail [EMAIL].",
        "SSN 219-09-9999, born on 1980-02-03": "SSN [SSN], born on [BIRTH_DATE]",
        "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
        "They live at 12 Marrow Lane.": "They live at [ADDRESS].",
        "password=hunter2222 colour=crimson": "password=[PASSWORD] colour=crimson",
        "tel +1 (415) 555-0132": "tel [PHONE]",
    }
    non_pii_texts = [
        "Released on 2020-02-03 as order 415-555-0132.",
        "The Great Plains lie beyond James River.",
        "Invoice 4111111111111112 and 3.14 or 1999.",
    ]
    expected |= {text: text for text in non_pii_texts}
    docs = documents(spark, list(enumerate(expected))).selectExpr(
        "*", "1 AS spans", "2 AS kind"
    )
    spans_df = SpanClassifier.train(docs).find(docs)
    redacted_df = spans_df.withColumn(
        "safe", redact_spans(F.col("text"), F.col("spans"))
    )
    assert dict(rows(redacted_df, "text", "safe")) == expected


def test_redaction_merges_overlapping_spans(spark):
    def make_spans(*ranges):
        return [{"kind": "x", "start": start, "end": end} for start, end in ranges]

    input_rows = [
        (1, "\ufeff🔧cdefg\ufeffij", make_spans((4, 7), (2, 5), (3, 4), (9, 10))),
        (2, "abcd", make_spans((0, 2), (2, 4))),
        (3, None, make_spans()),
    ]
    schema = (
        "n int, text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    redacted_df = make_df(spark, input_rows, schema).withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"))
    )
    assert rows(redacted_df, "n", "text") == [
        (1, "\ufeff🔧[X]\ufeffi[X]"),
        (2, "[X][X]"),
        (3, None),
    ]


def test_label_model_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(2)
    true_reliabilities = np.array([0.95, 0.9, 0.75, 0.6, 0.6, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    is_correct, has_vote = rng.random((2, 20_000, 6)) < [
        [true_reliabilities],
        [[0.8] * 6],
    ]
    votes = labels * np.where(is_correct, 1, -1) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, counts, np.full(6, 0.7))
    assert estimated == pytest.approx(true_reliabilities, abs=0.13)
    assert min(estimated[:2]) > estimated[2] > max(estimated[3:])
    weighted_vote_score = np.sign(compute_posteriors(votes, estimated) - 0.5) @ labels
    assert weighted_vote_score > np.sign(votes.sum(axis=1)) @ labels
