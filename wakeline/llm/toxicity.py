"""Score toxicity with a weighted lexicon that is robust to obfuscated spellings.

Each text is normalized and matched against all terms in one pass. The weights of the hits outside
allowlisted phrases are summed and divided by the square root of the text's length. A logistic curve
maps that density to a score. Terms, weights and curve can be learned from labelled examples.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import (
    map_text_batches,
    stored,
    sanitized_text,
    with_struct_fields,
)
from wakeline.llm.phrases import PhraseMatcher, count_words, normalize_words
from wakeline.llm.training import fit_logistic, sigmoid_column

# Default lexicon of common insults and threats, weighted by how strongly each indicates toxicity.
SEED_TERMS = {
    **dict.fromkeys(
        ["asshole", "dumbass", "fuck you", "kill yourself", "piece of shit"], 0.9
    ),
    **dict.fromkeys(
        ["bastard", "bitch", "go to hell", "idiot", "imbecile", "moron"], 0.7
    ),
    **dict.fromkeys(
        ["arschloch", "connard", "gilipollas", "idiota", "imbécil", "salaud"], 0.7
    ),
    **dict.fromkeys(
        ["dumb", "hate you", "jerk", "loser", "scum", "shut up", "stupid"], 0.5
    ),
}
# Allowlist of benign phrases that contain a toxic term.
ALLOWED_PHRASES = (
    "bastard sword",
    "clean and jerk",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser bracket",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
# Cyrillic and Greek homoglyphs of Latin letters. Upper and lower case may map to different letters.
HOMOGLYPHS = {
    **dict(
        zip("АВЕКМНОРСТУХЅІЈаекорсухѕіјԁһ", "abekmhopctyxsijaekopcyxsijdh", strict=True)
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "abezhikmnoptyxaeikvoptux", strict=True)),
    **dict(zip("ıɑɡ", "iag", strict=True)),
}
# Leetspeak digits and symbols mapped to letters. A 1 may also be an l; see `_spelling_variants`.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")

_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-İĲ-ɏ]")
_LEET_RUN = re.compile(r"[0-9@$!]+")
# Maximum candidate terms per example, and the number of EM iterations. More iterations would
# also down-weight rare insults that always co-occur with common ones.
_CAUSES_PER_EXAMPLE, _BLAME_ROUNDS = 32, 10
_HIT_TYPE = pa.struct(
    {"term": pa.string(), "weight": pa.float64(), "count": pa.int64()}
)
_MATCHES_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE)})


def fold(text: str) -> str:
    """Normalize text to lowercase words, replacing homoglyphs and decoding leetspeak.

    Accented letters are preserved because they distinguish words. Invisible characters and
    leftover combining accents are removed.
    """
    text = _UNUSUAL_CHAR.sub(
        _normalize_character, unicodedata.normalize("NFKC", text)
    ).casefold()
    return normalize_words(_LEET_RUN.sub(_decode_leetspeak, text))


def _normalize_character(found: re.Match) -> str:
    character = found[0]
    category = unicodedata.category(found[0])
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    return HOMOGLYPHS.get(character, character) if category[0] in "LMN" else " "


def _decode_leetspeak(found: re.Match) -> str:
    """Decode leetspeak in words only. At a word boundary, skip "!" and long symbol runs."""
    run, text = found[0], found.string
    before = text[found.start() - 1 : found.start()]
    after = text[found.end() : found.end() + 1]
    if not (before.isalpha() and after.isalpha()):
        run = run.replace("!", " ")
        if (
            not (before.isalpha() or after.isalpha())
            or len(run.strip(" 0123456789")) > 2
        ):
            return run
    return run.translate(LEET_SUBSTITUTIONS)


def _spelling_variants(phrase: str) -> Iterator[str]:
    """Yield the normalized phrase and its variants with any of the first four l's typed as 1."""
    first, *rest = fold(phrase).split("l", 4)
    for letters in product("li", repeat=len(rest)):
        yield first + "".join(letter + part for letter, part in zip(letters, rest))


@dataclass(frozen=True)
class ToxicityLexicon:
    """Weighted terms, allowlisted phrases, and the logistic curve that maps density to a score.

    Attributes:
        padding_words: Smoothing added to each word count, so one hit in a short text is not extreme.
        intercept, slope: The log odds of toxicity at density 0, and per unit of its square root.
    """

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    padding_words: int = 100
    intercept: float = -6.0
    slope: float = 30.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, the `hits` (`term`, `weight`, `count`), their `density` and the `score`.

        Repeated hits of a term are weighted sublinearly. An empty or null text has density 0 and
        scores the same as any text without hits. The score depends only on the full text, so
        identical texts tie, duplicate rows are preserved and empty input gives empty output.
        Input columns with these four names are overwritten; all others pass through, nulls included.
        """
        # A value of None marks an allowlisted phrase.
        entries = [
            *((term, (term, float(weight))) for term, weight in self.terms.items())
        ]
        entries += [(phrase, None) for phrase in self.exceptions]
        variants = {
            form: value
            for phrase, value in entries
            for form in _spelling_variants(phrase)
        }
        matcher = PhraseMatcher(
            variants | {fold(phrase): value for phrase, value in entries}
        )

        def match_text(text: str) -> tuple[int, list]:
            words = fold(text)
            matches = list(matcher.find(words))
            allowed = {
                pos
                for start, end, term in matches
                if not term
                for pos in range(start, end)
            }
            hits = Counter(
                term
                for start, end, term in matches
                if not allowed.issuperset(range(start, end))
            )
            return count_words(words), [
                (*term, count) for term, count in sorted(hits.items())
            ]

        def match_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(match_text, texts.to_pylist()), _MATCHES_TYPE)

        weight = F.aggregate(
            "hits",
            F.lit(0.0),
            lambda total, hit: total + hit["weight"] * F.sqrt(hit["count"]),
        )
        return (
            with_struct_fields(
                docs, map_text_batches(sanitized_text(), match_batch, _MATCHES_TYPE)
            )
            .withColumn(
                "density", weight / F.sqrt(F.col("n_words") + self.padding_words)
            )
            .withColumn(
                "score", sigmoid_column(self.intercept + self.slope * F.sqrt("density"))
            )
        )

    def learn(self, examples: DataFrame, max_terms: int = 50_000) -> "ToxicityLexicon":
        """Learn toxic terms and fit the logistic curve from `sample_labelled_examples` output.

        A learned term that is already in the lexicon is reweighted. With no examples, the
        returned lexicon is unchanged.
        """
        learned = replace(
            self, terms={**self.terms, **_learn_terms(examples, max_terms)}
        )
        bins = learned.score(examples).groupBy(
            F.round(F.sqrt("density"), 3).alias("level")
        )
        bin_stats = bins.agg(F.avg("label"), F.count("*")).toArrow().sort_by("level")
        level, toxic_rate, count = (column.to_numpy() for column in bin_stats.columns)
        # Fit the slope in units of 10 so that both coefficients are regularized about equally.
        features = np.column_stack([np.ones(len(level)), 10 * level])
        prior = np.array([self.intercept, self.slope / 10])
        intercept, scaled_slope = fit_logistic(
            features, toxic_rate, count, prior, pull=1.0
        ).tolist()
        return replace(learned, intercept=intercept, slope=10 * scaled_slope)


def _learn_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Find the words that occur mostly in toxic examples and estimate their weights."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(fold, texts.to_pylist()), pa.string())

    words = F.array_distinct(
        F.split(map_text_batches(F.col("text"), normalize_batch, pa.string()), " ")
    )
    tokenized = examples.select(
        F.xxhash64("text").alias("example"), "label", words.alias("words")
    )
    occurrences = tokenized.select(
        "example", "label", F.explode_outer("words").alias("term")
    )
    candidate_terms = stored(
        occurrences.groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("examples"))
        .filter("term != '' AND toxic >= 2 AND 2 * toxic > examples")
        .withColumn("evidence", F.expr("2 * toxic - examples"))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    evidence_window = Window.partitionBy("example").orderBy(F.desc("evidence"), "term")
    example_terms = (
        occurrences.filter("label = 1")
        .join(F.broadcast(candidate_terms), "term")
        .withColumn("rank", F.row_number().over(evidence_window))
        .filter(F.col("rank") <= _CAUSES_PER_EXAMPLE)
    )
    return _fit_noisy_or(example_terms.select("example", "term", "examples").toArrow())


def _fit_noisy_or(example_terms: pa.Table) -> dict[str, float]:
    """Estimate the probability that each term alone makes a text toxic, using a noisy-OR model.

    Expectation-maximization (EM) splits responsibility for each toxic example among its terms.
    A benign word that merely occurs in many near-duplicates of a toxic text is explained away by
    terms that also account for other examples. A term's weight is the square root of its
    probability, so that rare terms still contribute.
    """
    example_terms = example_terms.sort_by(
        [("term", "ascending"), ("example", "ascending")]
    )
    terms, examples = (
        example_terms[name].combine_chunks().dictionary_encode()
        for name in ("term", "example")
    )
    term_idx = terms.indices.to_numpy()
    example_idx = examples.indices.to_numpy()
    # Smooth each term's count by adding 10%, plus one non-toxic pseudo-example.
    trials = np.zeros(len(terms.dictionary))
    trials[term_idx] = 1.1 * example_terms["examples"].to_numpy() + 1
    term_probs = np.full(len(trials), 0.5)
    for _ in range(_BLAME_ROUNDS):
        toxic_probs = 1 - 0.999 * np.exp(
            np.bincount(example_idx, np.log1p(-term_probs)[term_idx])
        )
        term_probs = (
            term_probs * np.bincount(term_idx, 1 / toxic_probs[example_idx]) / trials
        )
    learned = zip(terms.dictionary.to_pylist(), term_probs.tolist())
    return {name: round(prob**0.5, 4) for name, prob in learned if prob >= 0.05}
