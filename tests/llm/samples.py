"""Small test corpora. All texts, names and numbers are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.samples import make_df
from wakeline.llm.corpus import DOCUMENTS
from wakeline.llm.tokens import DEFAULT_VOCABULARY

_SYLLABLES = "ba de ki lo mu ra se ti vo zé ñu ßa".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words, with up to three sentences per line."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        parts.append(
            word
            + (".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "two  words\r\n",
    "\x00 \ufeff\u00a0\u2003 \x85 é\u0301 🔧 霧棚灯。 İ ß",
    "it's <|endoftext|> we'll,, 10.50 ,x\n\n\n y \u3000 é. à è ×, ",
    "7" * 30_000,
    "a" * 30_000,
    generate_text(40_000, 1),
]
# Covers null IDs, a duplicate ID with different texts, a duplicate row, and min/max bigint IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(50, 2)),
    (None, None),
    (20, generate_text(50, 3)),
    (20, generate_text(50, 4)),
    (21, generate_text(50, 5)),
    (21, generate_text(50, 5)),
    (-(2**63), generate_text(50, 6)),
    (2**63 - 1, generate_text(50, 6)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` pairs."""
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def make_document_rows(rows: list[tuple]) -> list[tuple]:
    """Extend `(doc_id, text)` pairs to the full `DOCUMENTS` schema, including some null values."""
    languages = ("en", "de", None)
    sources = ("src0", "src19", "src10", None)
    text_lengths = [len(text or "") for _, text in rows]
    return [
        (*row, languages[n % 3], sources[n % 4], n or None)
        for row, n in zip(rows, text_lengths)
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Return the output of `make_document_rows` as a DataFrame."""
    return make_df(spark, make_document_rows(rows), DOCUMENTS.schema).repartition(3)


def vocabulary_file(name: str = DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(name)))


def reference_token_ids(text: str | None) -> list[int]:
    """Encode a document directly with the tokenizer and append the end-of-text token ID."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
