"""Filter low-quality lines, and reject documents that are repetitive or lose too much text."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import (
    flatten_bytes,
    let,
    map_text_batches,
    sanitized_text,
    with_struct_fields,
)
from wakeline.llm.words import HASH_MULTIPLIER, Hashes, ngram_hashes, word_hashes

WHITESPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

# Common labels of navigation menus and page controls.
MENU_ITEMS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Common boilerplate phrases on web pages.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_SEPARATOR = "[|»›•·]"
_REPEATED_MARKS = "[!?][!?]++"
_SYMBOL = f"[{re.escape(SYMBOLS)}]"

_WORD_COUNTS_TYPE = pa.struct(
    dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_repeat_words"], pa.int64())
)
# A byte counts as a word character unless it is whitespace or a UTF-8 continuation byte.
_IS_WORD_CHAR_START = np.array(
    [chr(byte) not in WHITESPACE and byte >> 6 != 2 for byte in range(256)]
)
_IS_SYMBOL = np.array([chr(byte) in SYMBOLS for byte in range(256)])


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents.

    A line is removed, and labeled with the first rule that it violates:

    - `navigation`: It is a menu item, or has a high separator-to-word ratio.
    - `boilerplate`: It is short and contains a boilerplate phrase.
    - `punctuation`: It has no sentence terminator, or too many symbols or "!!" runs per word.

    Blank lines and duplicates of an earlier line are also dropped. They carry no additional
    information, so they do not count as lost text.
    """

    max_separators_per_word: float = 0.2
    max_symbols_per_word: float = 0.5
    max_repeated_marks_per_word: float = 0.3
    max_boilerplate_words: int = 30
    max_lost_share: float = 0.4
    min_words: int = 20
    max_repeat_percent: int = 30

    def line_fault(self, line: Column, n_words: Column) -> Column:
        """Return the first rule violated by a line of `n_words` words, or null if it passes."""

        def exceeds_ratio(pattern: str, limit: float) -> Column:
            return F.regexp_count(line, F.lit(pattern)) > F.greatest(
                n_words * limit, F.lit(1)
            )

        is_short = n_words <= self.max_boilerplate_words
        is_menu_item = is_short & line.rlike(
            rf"(?i)^\W*+(?:{'|'.join(MENU_ITEMS)})\W*+$"
        )
        is_boilerplate = is_short & line.rlike(rf"(?i)\b(?:{'|'.join(BOILERPLATE)})\b")
        is_menu = exceeds_ratio(_SEPARATOR, self.max_separators_per_word)
        return (
            F.when(is_menu_item | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END)
                | exceeds_ratio(_SYMBOL, self.max_symbols_per_word)
                | exceeds_ratio(_REPEATED_MARKS, self.max_repeated_marks_per_word),
                "punctuation",
            )
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Add `clean_text`, quality metrics, and a `rejected` reason (null if accepted).

        Words are split on ASCII whitespace. The metrics describe the full input text: `n_words`,
        `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` (words covered by repeated
        8-grams), `removed_lines` with their `fault`, and `lost_share` (characters in removed lines
        as a fraction of the characters in all distinct lines).

        Rejection reasons are checked in order: `too_short`, `repetitive`, `lost_text`. Empty or
        null text has metrics of 0 and is too short. A metric exactly at its threshold passes. Each
        row is evaluated in full and independently, so duplicate rows are preserved and empty input
        gives empty output. Existing columns with the added names are overwritten; all others pass
        through unchanged, including nulls.
        """
        counts = map_text_batches(sanitized_text(), _count_words, _WORD_COUNTS_TYPE)
        lines = F.filter(
            F.split(sanitized_text(), "\n"), lambda line: line.rlike(r"\S")
        )
        metrics_df = with_struct_fields(
            with_struct_fields(docs, counts), let(lines, self._judged_lines)
        )
        n_words = F.col("n_words")
        n_repeat_words = F.col("n_repeat_words")
        return metrics_df.withColumn(
            "rejected",
            F.when(n_words < self.min_words, "too_short")
            .when(
                100 * n_repeat_words > self.max_repeat_percent * n_words, "repetitive"
            )
            .when(F.col("lost_share") > self.max_lost_share, "lost_text"),
        )

    def _judged_lines(self, lines: Column) -> Column:
        def check_line(line: Column) -> Column:
            n_words = F.regexp_count(line, F.lit(r"\S+"))
            fault = let(n_words, lambda count: self.line_fault(line, count))
            return F.struct(line.alias("line"), fault.alias("fault"))

        def summarize(distinct: Column) -> Column:
            removed = F.filter(distinct, lambda line: line["fault"].isNotNull())
            valid = F.filter(distinct, lambda line: line["fault"].isNull())
            removed_chars, total_chars = (
                F.length(F.array_join(group["line"], ""))
                for group in (removed, distinct)
            )
            return F.struct(
                (F.size(lines) - F.size(distinct)).cast("bigint").alias("n_dup_lines"),
                removed.alias("removed_lines"),
                F.zeroifnull(F.try_divide(removed_chars, total_chars)).alias(
                    "lost_share"
                ),
                F.array_join(valid["line"], "\n").alias("clean_text"),
            )

        return let(F.transform(F.array_distinct(lines), check_line), summarize)


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    char_counts, symbol_counts = (
        np.diff(np.searchsorted(np.flatnonzero(byte_lookup[data]), offsets))
        for byte_lookup in (_IS_WORD_CHAR_START, _IS_SYMBOL)
    )
    words = word_hashes(texts)
    metrics = [words.counts, char_counts, symbol_counts, _count_repeated_words(words)]
    return pa.StructArray.from_arrays(metrics, fields=list(_WORD_COUNTS_TYPE))


def _count_repeated_words(words: Hashes) -> np.ndarray:
    ngrams = ngram_hashes(words, REPEAT_WINDOW_WORDS)
    doc_indices = ngrams.owners()
    doc_ngram_keys = pa.array(
        ngrams.values + doc_indices.astype(np.uint64) * HASH_MULTIPLIER
    )
    ngram_ids = doc_ngram_keys.dictionary_encode().indices.to_numpy()
    repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    word_offsets = repeated + (words.starts() - ngrams.starts())[doc_indices[repeated]]
    # To avoid double counting, each n-gram excludes the words covered by the next repeated n-gram.
    n_covered = np.minimum(
        np.diff(word_offsets, append=len(words.values)), REPEAT_WINDOW_WORDS
    )
    return np.bincount(doc_indices[repeated], n_covered, len(words.counts)).astype(
        np.int64
    )
