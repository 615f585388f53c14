"""Tests for the quality rules, using reference counts and handwritten examples."""

import random
import re
from collections import Counter

from tests.compare import records, rows
from tests.llm.samples import documents, make_document_rows, generate_text
from tests.odd_tables import append_rows
from wakeline.llm.corpus import DOCUMENTS, LABELS
from wakeline.llm.line_rules import QualityRules
from wakeline.llm.queries import quality_rule_report

WORD = r"[^\x20\x09-\x0D]+"


def assert_matches_reference_counts(report_df, texts) -> None:
    expected = Counter()
    for doc_id, text in texts:
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
        failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
        expected[
            (
                doc_id,
                *counts,
                len(lines) - len(set(lines)),
                len(repeated_positions),
                failed,
            )
        ] += 1
    actual = rows(report_df)
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row[6] and row[7] for row in actual)


def test_metrics_match_reference_counts(spark, corpus_dir, texts):
    assert_matches_reference_counts(quality_rule_report(spark, str(corpus_dir)), texts)


def test_metrics_handle_repetition_and_unusual_whitespace(spark, tmp_path):
    fragments, rng = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "é#\x0b",
        "\r\n",
        "\u00a0",
        "\x1c🔧 ",
    ], random.Random(9)
    input_rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(300)
    ]
    append_rows(tmp_path, DOCUMENTS, make_document_rows(input_rows))
    assert_matches_reference_counts(
        quality_rule_report(spark, str(tmp_path)), input_rows
    )


def test_removes_low_quality_lines_and_rejects_on_excessive_text_loss(spark):
    violations = {
        "Home | News | Sport | Weather": "navigation",
        "» Skip to content": "navigation",
        "This site uses cookies.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
    }
    long_text = generate_text(200, 1) + '\nThey said: "It costs $5!"\n霧棚灯。'
    short_text = generate_text(22, 2)
    input_rows = [
        (1, "\n\n".join([*violations, long_text, "霧棚灯。"])),
        (2, "\n".join([short_text, *violations])),
    ]
    docs = documents(spark, input_rows).selectExpr(
        "*", "1 AS clean_text", "2 AS N_WORDS", "3 AS line"
    )
    accepted_doc, rejected_doc = sorted(
        records(QualityRules().clean(docs)), key=lambda row: row["doc_id"]
    )
    assert {
        line["line"]: line["fault"] for line in accepted_doc["removed_lines"]
    } == violations
    assert (
        accepted_doc["clean_text"],
        accepted_doc["rejected"],
        accepted_doc["line"],
    ) == (long_text, None, 3)
    assert (rejected_doc["clean_text"], rejected_doc["rejected"]) == (
        short_text,
        "lost_text",
    )


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = quality_rule_report(spark, data_dir).join(
        LABELS.read(spark, data_dir), "doc_id"
    )
    grouped_by_quality = (
        labelled_df.filter("n_words >= 20")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
    )
    pass_rates = dict(rows(grouped_by_quality.avg("kept")))
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
