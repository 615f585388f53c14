"""Match multiple phrases in a single pass over a text, using an Aho-Corasick automaton."""

from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

import ahocorasick

# Translation table: keep alphanumeric and non-ASCII bytes, lowercase A-Z, map the rest to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Match(NamedTuple):
    """A matched phrase's zero-based word offsets (end exclusive) and its associated value."""

    start: int
    end: int
    value: Any


def normalize_words(text: str) -> str:
    """Lowercase A-Z, split on non-alphanumeric ASCII, and join the words with single spaces."""
    normalized = text.encode().translate(_WORD_BYTES)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized.strip().decode()


def count_words(normalized_text: str) -> int:
    """Count the words in a string returned by `normalize_words`."""
    return normalized_text.count(" ") + bool(normalized_text)


class PhraseMatcher:
    """Matches phrases on word boundaries. Preprocess phrases and texts with `normalize_words`."""

    def __init__(self, phrases: Mapping[str, Any]):
        self._automaton = ahocorasick.Automaton()
        for phrase, value in phrases.items():
            if phrase:
                self._automaton.add_word(f" {phrase} ", (count_words(phrase), value))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> Iterator[Match]:
        """Yield all matches, including overlapping ones, ordered by end offset."""
        if not len(self._automaton):
            return
        padded = f" {normalized_text} "
        scan_offset = 1
        end_word = 0
        for end_index, (length, value) in self._automaton.iter(padded):
            end_word += padded.count(" ", scan_offset, end_index + 1)
            scan_offset = end_index + 1
            yield Match(end_word - length, end_word, value)
