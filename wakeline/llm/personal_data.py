"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one.
Vote patterns are counted across the corpus, expectation-maximization estimates each labeler's
reliability from those counts, and the resulting probabilistic labels train the final logistic
classifier. Texts and spans are never shuffled: only the counts, at most 1,024 per kind, are
collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import let, sanitized_text
from wakeline.llm.label_model import estimate_reliabilities, compute_posteriors
from wakeline.llm.span_labelers import PII_KINDS, LABELERS, Candidate, PiiKind
from wakeline.llm.training import fit_logistic, sigmoid_column

_CONTEXT_CHARS = 48
# Binary span features for the classifier: the labeler votes, then features no labeler covers.
_SIGNALS: Sequence[Callable[[Candidate], Column]] = (
    *(labeler.applies for labeler in LABELERS),
    lambda span: F.length(span.value) >= 12,
    lambda span: span.value.rlike("[ .-]"),
    lambda span: span.before.rlike(r"[=:]\W*$"),
)
_VALID_FORM_MASK = 1 << [labeler.name for labeler in LABELERS].index("valid_form")
_UTF32_BOM = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SpanClassifier:
    """Classifies candidate spans as PII or not.

    Attributes:
        reliabilities: The estimated accuracy of each labeler in `LABELERS`, keyed by PII kind.
        weights: The bias followed by one weight per signal, keyed by PII kind.
    """

    kinds: Sequence[PiiKind]
    reliabilities: Mapping[str, Sequence[float]]
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def train(
        cls, docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
    ) -> "SpanClassifier":
        """Train on all candidate spans in `docs`. Kinds with no candidates keep their priors."""
        candidates = docs.select(F.inline(_find_candidates(sanitized_text(), kinds)))
        patterns = sorted(candidates.groupBy("kind", "signals").count().collect())
        reliabilities, weights = {}, {}
        for kind in kinds:
            pattern_counts = [
                (signals, count)
                for name, signals, count in patterns
                if name == kind.name
            ]
            reliabilities[kind.name], weights[kind.name] = _fit_span_model(
                pattern_counts
            )
        return cls(kinds, reliabilities, weights)

    def find(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a `spans` column of detected PII, in `kinds` order and then by start offset.

        Each span has a `kind`, zero-based `start` and exclusive `end` offsets in code points, and
        the classifier's `score`. Spans marked `certain` by format validation are kept regardless of
        score. Spans of different kinds may overlap. Empty or null text yields no spans.

        Each row's full text is searched independently, so duplicate rows are preserved and empty
        input gives empty output. An existing `spans` column is overwritten; all other columns pass
        through unchanged, including nulls.
        """
        weights = F.create_map(
            *[F.lit(part) for entry in self.weights.items() for part in entry]
        )
        certain_kinds = [kind.name for kind in self.kinds if kind.certain]

        def score_span(span: Column) -> Column:
            signals = F.shiftleft(span["signals"], 1) + 1
            kind_weights = weights[span["kind"]]
            terms = F.transform(
                kind_weights, lambda weight, i: weight * F.getbit(signals, i)
            )
            is_valid = span["signals"].bitwiseAND(_VALID_FORM_MASK) != 0
            return F.struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")],
                sigmoid_column(
                    F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
                ).alias("score"),
                (is_valid & span["kind"].isin(certain_kinds)).alias("certain"),
            )

        spans = F.transform(_find_candidates(sanitized_text(), self.kinds), score_span)
        accepted = F.filter(
            spans, lambda span: span["certain"] | (span["score"] >= threshold)
        )
        return docs.withColumn("spans", accepted)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null text and text with no
    spans are returned unchanged.
    """

    def build_redacted_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = utf32.substr(4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            gap = slice_text(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(gap, placeholder))

        suffix = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), suffix
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        # UTF-32 is fixed-width (4 bytes per code point), so slicing needs no scan from the start.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        return let(
            utf32,
            lambda utf32: let(
                max_ends,
                lambda max_ends: build_redacted_text(utf32, sorted_spans, max_ends),
            ),
        )

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(sortable_spans), redact_sorted_spans)
    ).otherwise(text)


def _find_candidates(text: Column, kinds: Sequence[PiiKind]) -> Column:
    """Return all candidate spans as structs of `kind`, `start`, `end` and a `signals` bitmask."""

    def find_all_kinds(text: Column) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(*[_find_candidates_of_kind(text, kind) for kind in kinds])
            )
        )

    return let(text, find_all_kinds)


def _find_candidates_of_kind(text: Column, kind: PiiKind) -> Column:
    """Return the candidate spans for one PII kind.

    Spark does not return offsets for all regex matches, so they are derived from the cumulative
    lengths of the matches and the gaps between them.
    """

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            before = F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS)
            after = F.substring(gaps[i + 1], 1, _CONTEXT_CHARS)
            signals = let(
                before,
                lambda prefix: _encode_signals(
                    Candidate(kind, values[i], prefix, after)
                ),
            )
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                signals.alias("signals"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(_prefix_scan(segment_lengths, add), build_candidate)

    def locate_matches(values: Column) -> Column:
        gaps = F.split(text, kind.pattern)
        return F.when(
            F.size(values) > 0, let(gaps, lambda gaps: build_candidates(values, gaps))
        )

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    return F.when(text.rlike(kind.needs), let(matches, locate_matches))


def _encode_signals(span: Candidate) -> Column:
    return sum(
        F.when(signal(span), 1 << bit).otherwise(0)
        for bit, signal in enumerate(_SIGNALS)
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima with a Hillis-Steele scan, doubling the stride each step.

    `values` must be a non-empty array of non-negative integers.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), stride), acc), 1, F.size(acc)
        )
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        )

    return let(values, scan)


def _fit_span_model(
    pattern_counts: list[tuple[int, int]],
) -> tuple[list[float], list[float]]:
    """Fit one kind's labeler reliabilities and classifier weights from (bitmask, count) pairs."""
    bitmasks, counts = np.array(pattern_counts, np.int64).reshape(-1, 2).T
    signals = bitmasks[:, None] >> np.arange(len(_SIGNALS)) & 1
    polarities = np.array([labeler.vote for labeler in LABELERS])
    votes = signals[:, : len(LABELERS)] * polarities
    prior_reliabilities = np.array([labeler.trust for labeler in LABELERS])
    reliabilities = estimate_reliabilities(votes, counts, prior_reliabilities)
    # Spans with no positive vote are labelled negative.
    labels = compute_posteriors(votes, reliabilities) * (votes > 0).any(axis=1)

    # Without evidence from the corpus, the classifier falls back to the label model's vote weights.
    prior = np.zeros(1 + len(_SIGNALS))
    prior[0] = -0.5
    prior[1 : 1 + len(LABELERS)] = polarities * np.log(
        reliabilities / (1 - reliabilities)
    )
    features = np.column_stack([np.ones(len(counts)), signals])
    return (
        reliabilities.tolist(),
        fit_logistic(features, labels, counts, prior, pull=0.1).tolist(),
    )
