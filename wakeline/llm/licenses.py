"""Detect document licenses from license notices and SPDX identifier tags."""

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm import license_expressions as expressions
from wakeline.llm.corpus import map_text_batches, sanitized_text, with_struct_fields
from wakeline.llm.phrases import Match, PhraseMatcher, count_words, normalize_words

# Standard names of the four most common licenses, mapped to their families.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# All license names and notice phrases to match, as normalized words.
NOTICES = {
    **COMMON_NOTICES,
    "all rights reserved": "proprietary",
    "alle rechte vorbehalten": "proprietary",
    "todos los derechos reservados": "proprietary",
    "tous droits réservés": "proprietary",
    "apache licence": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "business source license": "busl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "released into the public domain": "public-domain",
    "server side public license": "sspl",
}
TAG = "spdx license identifier"

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_TAG_SEPARATOR = re.compile(r"""["':= \t]*""")
_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "licenses": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each document for license declarations and add the results as columns.

    - `n_words`: Word count. Words are split on ASCII whitespace and punctuation, so a notice may
      span lines.
    - `findings`: For each notice and SPDX tag, the index of its first `word`, the matched `phrase`,
      its `licenses` and their `restriction`. A malformed tag is reported as `other`.
    - `licenses`: All detected license families, sorted.
    - `restriction`: From 0 (no findings, or public domain) to 1 (all rights reserved). Tags are
      exact, so they take precedence over notices. Within each kind, the highest score is used.

    Empty or null text has no words and no findings. Each row is scanned in full and independently,
    so duplicate rows are preserved and empty input gives empty output. Existing columns with these
    four names are overwritten; all others pass through unchanged, including nulls.
    """
    families = {normalize_words(phrase): family for phrase, family in notices.items()}
    matcher = PhraseMatcher({phrase: phrase for phrase in [*families, TAG]})

    def scan_text(text: str) -> tuple[int, list]:
        words = normalize_words(text)
        matches = list(matcher.find(words))
        findings = [
            (start, phrase, [families[phrase]], _get_restriction(families[phrase]))
            for start, _, phrase in matches
            if phrase != TAG
        ]
        findings += _parse_spdx_tags(
            text, [match for match in matches if match.value == TAG]
        )
        return count_words(words), sorted(findings)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan_text, texts.to_pylist()), _SCAN_RESULT_TYPE)

    tags = F.filter("findings", lambda finding: finding["phrase"] == TAG)
    return with_struct_fields(
        docs, map_text_batches(sanitized_text(), scan_batch, _SCAN_RESULT_TYPE)
    ).withColumns(
        {
            "licenses": distinct_license_families(F.col("findings")),
            "restriction": F.coalesce(
                F.array_max(tags["restriction"]),
                F.array_max("findings.restriction"),
                F.lit(0.0),
            ),
        }
    )


def distinct_license_families(findings: Column) -> Column:
    """Return the sorted, distinct license families in an array of findings."""
    return F.sort_array(F.array_distinct(F.flatten(findings["licenses"])))


def _get_restriction(family: str) -> float:
    return expressions.RESTRICTIONS.get(family, expressions.LIMITED)


def _parse_spdx_tags(text: str, tags: list[Match]) -> Iterator[tuple]:
    """Evaluate the expression after each tag, using the raw text to preserve parentheses."""
    words, n_consumed = _WORD.finditer(text), 0
    for tag in tags:
        last_word = next(islice(words, tag.end - n_consumed - 1, None))
        n_consumed = tag.end
        try:
            start = _TAG_SEPARATOR.match(text, last_word.end()).end()
            restriction, families = expressions.evaluate(text, start)
        except expressions.MalformedExpression:
            restriction, families = expressions.LIMITED, {expressions.OTHER}
        yield tag.start, TAG, sorted(families), restriction
