"""Tests for license notice detection and SPDX license expression evaluation."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.samples import documents, make_document_rows
from tests.odd_tables import append_rows
from wakeline.llm.corpus import DOCUMENTS
from wakeline.llm.license_expressions import MalformedExpression, evaluate
from wakeline.llm.licenses import COMMON_NOTICES, scan_licenses
from wakeline.llm.queries import license_report


def assert_matches_reference_search(report_df, texts) -> None:
    expected = Counter()
    for doc_id, text in texts:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in COMMON_NOTICES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected[
            doc_id, len(words), len(matches), min(starts), max(starts), labels
        ] += 1
    actual = rows(report_df)
    assert Counter(row[:6] for row in actual) == expected
    for *_, common_labels, labels, score in actual:
        assert (
            set(common_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_report_matches_reference_search(spark, corpus_dir, texts):
    assert_matches_reference_search(license_report(spark, str(corpus_dir)), texts)


def test_detects_notices_among_punctuation_and_near_matches(spark, tmp_path):
    words = "CC by MIT license Apache licenses émit mİt 4 SPDX identifier OR".split()
    words += ["GNU General\nPublic", "license"]
    separators = [" ", " ", " ", "-", "\n", "_", "\u00a0", " (", ": ", ""]
    rng = random.Random(3)
    input_rows = [
        (
            doc_id,
            "".join(rng.choice(words) + rng.choice(separators) for _ in range(doc_id)),
        )
        for doc_id in range(300)
    ]
    append_rows(tmp_path, DOCUMENTS, make_document_rows(input_rows))
    assert_matches_reference_search(license_report(spark, str(tmp_path)), input_rows)


def test_spdx_tags_override_notices_and_most_restrictive_match_applies(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.8),
        "© é\n/* SPDX-License-Identifier: GPL-3.0-or-later OR MIT */": (
            ["gpl", "mit"],
            0.2,
        ),
        "All rights reserved.\nSPDX-License-Identifier: ISC": (
            ["isc", "proprietary"],
            0.2,
        ),
        "(SPDX-License-Identifier: MIT) spdx-license-identifier: MPL-2.0": (
            ["mit", "mpl"],
            0.4,
        ),
        "SPDX-License-Identifier: (MIT AND\nApache-2.0)": (["other"], 0.8),
        "SPDX-License-Identifier": (["other"], 0.8),
        "Submit licenses.": ([], 0.0),
    }
    docs = documents(spark, list(enumerate(expected)))
    conflicting_cols_df = docs.selectExpr("*", "1 AS findings", "2 AS Licenses")
    actual = rows(
        scan_licenses(conflicting_cols_df), "doc_id", "licenses", "restriction"
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("CC0-1.0 OR MIT AND GPL-2.0", 0.0),
        ("(CC0-1.0 or MIT) and GPLv2", 0.6),
        ("MIT AND GPL-2.0+ WITH Classpath-exception-2.0", 0.4),
        ("LicenseRef-own", 0.8),
        ("MIT. The rest is prose OR not", 0.2),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, 0.2, id="deep"),
    ],
)
def test_operator_precedence_and_license_exceptions(expression, restriction):
    assert evaluate(expression)[0] == restriction


@pytest.mark.parametrize(
    "text", ["", "OR MIT", "MIT AND", "()", "(MIT", "(MIT OR ISC) WITH x"]
)
def test_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        evaluate(text)


def joined(parts: tuple) -> tuple[str, float]:
    (left, left_score), is_or, (right, right_score) = parts
    if is_or:
        return f"{left} OR {right}", min(left_score, right_score)
    left, right = (
        f"({operand})" if " OR " in operand else operand for operand in (left, right)
    )
    return f"{left} AND {right}", max(left_score, right_score)


LICENSE_LEAVES = st.sampled_from(
    [("CC0-1.0", 0.0), ("MIT", 0.2), ("MPL-2.0", 0.4), ("GPL-3.0", 0.6)]
)


@given(
    st.recursive(
        LICENSE_LEAVES,
        lambda subtrees: st.tuples(subtrees, st.booleans(), subtrees).map(joined),
    )
)
def test_generated_expressions_evaluate_to_expected_score(case):
    assert evaluate(case[0])[0] == case[1]
