"""Test that the word-by-word encoder produces the same token IDs as the reference tokenizer."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, tokenizer, vocabulary_file
from wakeline.llm.tokens import DEFAULT_VOCABULARY, ID_TYPE, Encoder

TEXT_FRAGMENTS = [
    *" \t\r\n,.'!0aZéèà×…。霧🔧\x00\x1c\x85\xa0\u2003\u2028\u3000",
    "'s",
    "ll",
    "<|endoftext|>",
]


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(vocabulary_file(name).read_text(encoding="utf-8"), memory_bytes=2000)


def assert_same_ids(texts: list[str], name: str = DEFAULT_VOCABULARY) -> None:
    encoded = (
        forgetful_encoder(name).encode(pa.array(["cut off", *texts])[1:]).to_pylist()
    )
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(texts):
    assert_same_ids(texts)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_both_tokenizers_on_edge_cases(name):
    assert_same_ids([text or "" for text in EDGE_CASE_TEXTS], name)
