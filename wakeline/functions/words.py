"""Tokenization by Unicode word boundaries (UAX #29), like a search service's default tokenizer.

Unlike `text.tokens`, this treats `product's`, `product.name` and `10.50` as single tokens, splits
Chinese and Hiragana into individual characters and keeps emoji. The rules are implemented as one
regular expression, so they run inside the JVM. All quantifiers are possessive, which avoids
backtracking and supports words of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column

# UAX #29 word break classes, expressed with the character properties that Java supports.
_EXTEND = r"[[\p{M}\p{Cf}\x{FF9E}\x{FF9F}\x{1F3FB}-\x{1F3FF}]&&[^\x{200B}]]"
_KATAKANA = r"[\p{IsKatakana}\x{3031}-\x{3035}\x{309B}\x{309C}\x{30A0}\x{30FC}\x{FF70}]"
_SINGLE_CHAR_WORD = r"[\p{IsIdeographic}\p{IsHiragana}]"
_UNSPACED_LETTER = r"[[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}]&&\p{L}]"
_LETTER = rf"[\p{{IsAlphabetic}}&&[^{_EXTEND}{_KATAKANA}{_SINGLE_CHAR_WORD}{_UNSPACED_LETTER}]]"
_HEBREW = r"[\p{IsHebrew}&&\p{L}]"
_DIGIT = r"[\p{Nd}\x{066B}]"
_CONNECTOR = r"[\p{Pc}\x{202F}]"
# Apostrophes and full stops join letters or digits; colons and middle dots join only letters;
# commas and semicolons join only digits.
_MID_EITHER = r"'.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}"
_COLONS = r":\x{00B7}\x{0387}\x{055F}\x{05F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}"
_COMMAS = r",;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2044}"
_WIDE_COMMAS = r"\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}"
_MID_LETTER = f"[{_MID_EITHER}{_COLONS}]"
_MID_DIGIT = f"[{_MID_EITHER}{_COMMAS}{_WIDE_COMMAS}]"
_PICTOGRAPH = (
    r"[\x{2600}-\x{27BF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1FAFF}]"
)
_ZERO_WIDTH_JOINER = r"\x{200D}"
_REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"

_MARKS = f"{_EXTEND}*+"


def _with_mid_punctuation(char_class: str, punctuation: str) -> str:
    """Build a regex for a character, plus punctuation if followed by the same character class."""
    return f"{char_class}{_MARKS}(?:{punctuation}{_MARKS}(?={char_class}))?+"


_HEBREW_QUOTED = f"""{_HEBREW}{_MARKS}(?:"{_MARKS}(?={_HEBREW})|'{_MARKS})"""
_ALPHANUMERIC = f"{_HEBREW_QUOTED}|{_with_mid_punctuation(_LETTER, _MID_LETTER)}|{_with_mid_punctuation(_DIGIT, _MID_DIGIT)}"
_RUN = f"(?:(?:{_ALPHANUMERIC})++|(?:{_KATAKANA}{_MARKS})++)"
_CONNECTORS = f"(?:{_CONNECTOR}{_MARKS})++"

WORD_PATTERN = "|".join(
    [
        f"(?:(?<!{_CONNECTOR}){_CONNECTORS})?+{_RUN}(?:{_CONNECTORS}{_RUN}?+)*+",
        f"{_SINGLE_CHAR_WORD}{_MARKS}",
        f"(?:{_UNSPACED_LETTER}{_MARKS})++",
        f"{_PICTOGRAPH}{_MARKS}(?:(?<={_ZERO_WIDTH_JOINER}){_PICTOGRAPH}{_MARKS})*+",
        f"{_REGIONAL_INDICATOR}{{2}}",
    ]
)


def standard_words(text: ColumnOrName) -> Column:
    """Split text into lowercase words, in order. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def word_type(word: ColumnOrName) -> Column:
    """Return a word's token type, so that searches can exclude types such as numbers or emoji."""
    word = as_column(word)
    return (
        F.when(word.rlike(_LETTER), "alphanumeric")
        .when(word.rlike(_KATAKANA), "katakana")
        .when(word.rlike(_DIGIT), "number")
        .when(word.rlike(r"\p{IsHiragana}"), "hiragana")
        .when(word.rlike(_SINGLE_CHAR_WORD), "ideograph")
        .when(word.rlike(_UNSPACED_LETTER), "southeast_asian")
        .otherwise("emoji")
    )
