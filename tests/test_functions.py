"""Test column functions against Python's arithmetic, number formatting and Unicode tables."""

import math
import random
import struct
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
import regex

from tests.compare import rows
from tests.samples import make_df
from wakeline.functions import times
from wakeline.functions.sizes import number_text, utf16_length
from wakeline.functions.text import tokens
from wakeline.functions.words import standard_words, word_type
from wakeline.plans.inputs import read_live_documents
from wakeline.plans.search.queries import standard_word_tokens


def applied(spark, column_fn, values, data_type):
    input_df = make_df(spark, list(enumerate(values)), f"place int, input {data_type}")
    return [
        output
        for _, output in rows(input_df.select("place", column_fn("input").alias("out")))
    ]


def test_timestamps_are_truncated_toward_epoch_and_formatted_in_utc(spark):
    expected = {
        1704067200123999: "2024-01-01T00:00:00.123Z",
        1710037800000000: "2024-03-10T02:30:00.000Z",
        -1500: "1969-12-31T23:59:59.999Z",
        -2750: "1969-12-31T23:59:59.998Z",
        -999: "1970-01-01T00:00:00.000Z",
        253402300799999999: "9999-12-31T23:59:59.999Z",
        -62135596800000000: "0001-01-01T00:00:00.000Z",
        None: None,
    }

    def format_timestamp(micros):
        return times.iso_timestamp(times.truncate_to_millis(micros))

    assert applied(spark, format_timestamp, expected, "long") == list(expected.values())


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    timestamps = [datetime(2024, 3, 10, 2, 30), epoch - microsecond, datetime.max]
    expected = [(ts - epoch) // microsecond for ts in timestamps]
    assert (
        applied(spark, times.wall_clock_micros, timestamps, "timestamp_ntz") == expected
    )


def format_shortest_double(number: float) -> str:
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent)}"


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(5)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    short_decimals = [
        float(f"{rng.randrange(10**5)}e{rng.randrange(-30, 30)}") for _ in range(3000)
    ]
    numbers = [
        21.0,
        5e-4,
        1.25e7,
        2e23,
        1e23,
        -0.0,
        *filter(math.isfinite, random_doubles),
        *short_decimals,
    ]
    texts = applied(spark, number_text, numbers, "double")
    assert texts[:6] == ["21.0", "5.0E-4", "1.25E7", "2.0E23", "1.0E23", "-0.0"]
    assert list(map(float, texts)) == numbers
    assert list(map(len, texts)) == [
        len(format_shortest_double(number)) for number in numbers
    ]


def test_utf16_length_counts_emoji_as_two_code_units(spark):
    assert applied(spark, utf16_length, ["", "é霧", "a🔧", None], "string") == [
        0,
        2,
        3,
        None,
    ]


def test_tokens_are_lower_cased_runs_of_word_characters(spark):
    texts = ["By-Product's 10.50", "Número_1 ٣", " ", None]
    expected = [["by", "product", "s", "10", "50"], ["número_1", "٣"], [], []]
    assert applied(spark, tokens, texts, "string") == expected


@pytest.mark.parametrize(
    ("text", "words"),
    [
        (
            "Product's product.name by-product 'quoted'",
            "product's product.name by product quoted",
        ),
        ("10.50 1,000.5 3. v2.1 a.1 7'", "10.50 1,000.5 3 v2.1 a 1 7"),
        ("_a_1_ ___ ケトル_a ケトルa", "_a_1_ ケトル_a ケトル a"),
        ("霧棚 ひら コーヒー 한국어 ภาษาไทย", "霧 棚 ひ ら コーヒー 한국어 ภาษาไทย"),
        ('צה"ל ג\' a"b', "צה\"ל ג' a b"),
        ("fix🔧it 👩\N{ZWJ}🔧 🇵🇹", "fix 🔧 it 👩\N{ZWJ}🔧 🇵🇹"),
        (None, ""),
    ],
)
def test_standard_words(spark, text, words):
    assert applied(spark, standard_words, [text], "string") == [words.split()]


def test_standard_words_does_not_split_long_tokens(spark):
    texts = ["a1'" * 3 + "x" * 200_000, "a." * 100_000 + "a", "_" * 200_000]
    lengths = [
        list(map(len, words))
        for words in applied(spark, standard_words, texts, "string")
    ]
    assert lengths == [[2, 2, 2, 200_000], [200_001], []]


def test_word_types(spark):
    expected = {"a1": "alphanumeric", "1.5": "number", "霧": "ideograph", "🔧": "emoji"}
    assert applied(spark, word_type, expected, "string") == list(expected.values())


def reference_word_split(text: str) -> list[str]:
    """Tokenize text by applying UAX #29 rules and Word_Break classes at each character boundary."""
    names = "ALetter Numeric Katakana ExtendNumLet MidLetter MidNum MidNumLet Single_Quote".split()
    units = regex.findall(r"(?s).[\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}]*", text.lower())
    classes = [
        next((n for n in names if regex.match(rf"\p{{WB={n}}}", u)), "") for u in units
    ]
    classes += ["", ""]

    def joins_neighbors(i: int) -> bool:
        mid_class = {"ALetter": "MidLetter", "Numeric": "MidNum"}.get(classes[i - 1])
        is_infix = classes[i] in (mid_class, "MidNumLet", "Single_Quote")
        return bool(mid_class) and is_infix and classes[i - 1] == classes[i + 1]

    segments = []
    for i, unit in enumerate(units):
        adjacent_classes = {classes[i - 1], classes[i]}
        base_classes = adjacent_classes - {"ExtendNumLet"}
        if base_classes <= {"ALetter", "Numeric"} or base_classes == {"Katakana"}:
            segments[-1] += unit
        elif joins_neighbors(i) or joins_neighbors(i - 1):
            segments[-1] += unit
        else:
            segments.append(unit)
    return [
        segment
        for segment in segments
        if regex.search(r"[\p{L}\p{Nd}\p{ExtPict}]", segment)
    ]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_standard_word_tokens_follow_unicode_word_boundaries(spark, data_dirs, tables):
    data_dir = str(data_dirs[tables])
    expected = [
        (id, position, word)
        for id, text in rows(read_live_documents(spark, data_dir), "id", "description")
        for position, word in enumerate(reference_word_split(text or ""))
    ]
    assert (
        rows(standard_word_tokens(spark, data_dir), "id", "position", "term")
        == expected
    )
