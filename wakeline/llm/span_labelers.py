"""PII type definitions and the weak-supervision labeling functions that vote on candidate spans.

The patterns use possessive quantifiers and only match from the start of a character run, so they
take linear time and use no stack, regardless of the length of the run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine Charles
    Christopher Daniel David Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane
    Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía
    Manuel Maria María Marie Mary Matthew Michael Michel Monika Nathalie Nicolas Olivia Patricia
    Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang
""".split()
# Suffixes of place and organization names.
NON_PERSONS = """
    Airport Avenue Bank Bridge College Commons Company Foundation Hall Hospital Inc Institute Island
    License Ltd Museum Park River Road School Street University
""".split()
STREET_TYPES = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo".split()
# Issuer prefixes of the major card networks.
CARD_ISSUERS = ("34", "35", "37", "4", "5[1-5]", "6011", "65")
# The calling codes of populous countries, and countries whose banks use IBANs.
CALLING_CODES = ("1", "33", "34", "39", "44", "49", "52", "55", "61", "81", "86", "91")
IBAN_COUNTRIES = "AT BE CH DE DK ES FR GB IE IT NL NO PL PT SE".split()
# Context words indicating that the following number or name is not PII.
NON_PII_CUES = (
    "build invoice isbn order release section serial sku tracking version".split()
)

_PHONE_CUES = ("call", "cell", "fax", "mobile", "phone", "tel", "telefon", "telephone")
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"


def regex_alternation(options: Sequence[str]) -> str:
    """Build a non-capturing regex group that matches any of the options."""
    return f"(?:{'|'.join(options)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""
    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """A PII type and the detection rules that the labelers use for it.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidate spans.
        needs: Cheap prefilter regex that matches every text containing a candidate.
        is_valid: Optional strict validation of the format and check digits.
        certain: Whether a valid candidate counts as PII regardless of the vote.
        listed, exempt: Gazetteer patterns giving positive and negative evidence, respectively.
        cues: Context words that typically precede this PII type.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    is_valid: Callable[[Column], Column] | None = None
    certain: bool = False
    listed: str | None = None
    exempt: str | None = None
    cues: Sequence[str] = ()


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=lambda value: F.lit(True),
        certain=True,
        listed=rf"(?i)@{regex_alternation(MAIL_PROVIDERS)}\.",
        exempt="(?i)^(?:info|no-?reply|support)@",
        cues=("contact", "email", "mail", "write"),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.rlike(f"^{_OCTET}$")
        ),
        certain=True,
        exempt=r"^(?:0|127)\.",
        cues=("address", "client", "host", "ip", "login"),
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        is_valid=lambda value: F.length(_extract_digits(value)).between(13, 19)
        & F.call_function("luhn_check", _extract_digits(value)),
        certain=True,
        listed=f"^(?=(?:[0-9][ -]?){{15,16}}$){regex_alternation(CARD_ISSUERS)}",
        exempt="^.{0,12}$",
        cues=("amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=r"\+",
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        certain=True,
        listed=rf"^\+{regex_alternation(CALLING_CODES)}.{{8}}",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "address",
        rf"\b[0-9]{{1,5}}+ (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{regex_alternation(STREET_TYPES)}\b",
        listed=f"{regex_alternation(STREET_TYPES)}$",
        cues=("address", "deliver", "live", "lives", "resides", "ship"),
    ),
    PiiKind(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues=("birth", "birthday", "born", "dob", "geboren", "nacimiento", "naissance"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_valid=_is_iban,
        listed=f"^{regex_alternation(IBAN_COUNTRIES)}",
        cues=("account", "iban", "konto", "transfer"),
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        is_valid=lambda value: value.rlike(r"^\(?[2-9]..[^0-9]+[2-9]..[.-]"),
        exempt=r"^\(?8(?:00|66|77|88)",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}[\p{L}'-]*+(?! \p{Lu}\p{Ll})",
        needs=" ",
        listed=rf"^({regex_alternation(GIVEN_NAMES)}) (?!\1$)",
        exempt=f" {regex_alternation(NON_PERSONS)}$",
        cues=(
            "dear",
            "dr",
            "frau",
            "herr",
            "mme",
            "mr",
            "mrs",
            "name",
            "patient",
            "signed",
        ),
    ),
    PiiKind(
        "password",
        r"""(?<=[=:] ?["']?)[^\s"'=:]{6,}+""",
        needs="[=:]",
        exempt=r"(?i)^(?:changeme|example|redacted|\*+|x+|<.*>|\$\{.*\})$",
        cues=(r"(?:passphrase|passwd|password|passwort|pwd)(?=\W*$)",),
    ),
    PiiKind(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues=("social security", "ssn"),
    ),
)


class Candidate(NamedTuple):
    """A span matching a PII type's pattern, with its surrounding context."""

    kind: PiiKind
    value: Column
    before: Column
    after: Column


class Labeler(NamedTuple):
    """A labeling function that casts `vote` (1 or -1) or abstains. `trust` is its assumed accuracy."""

    name: str
    vote: int
    trust: float
    applies: Callable[[Candidate], Column]


def _matches(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern) if pattern else F.lit(False)


def _is_valid_form(span: Candidate) -> Column:
    return (
        span.kind.is_valid(span.value)
        if span.kind.is_valid
        else F.lit(None).cast("boolean")
    )


def _is_inside_word(span: Candidate) -> Column:
    return span.before.rlike(r"\w\z") | span.after.rlike(r"^\w")


def _has_preceding_cue(span: Candidate, cues: Sequence[str]) -> Column:
    """Check whether a cue precedes the span with at most two words in between."""
    return span.before.rlike(
        rf"(?i)(?<![a-z]){regex_alternation(cues)}(?:\W+\w+){{0,2}}\W+$"
    )


LABELERS = (
    Labeler("valid_form", 1, 0.9, _is_valid_form),
    Labeler("invalid_form", -1, 0.9, lambda span: ~_is_valid_form(span)),
    Labeler("inside_word", -1, 0.9, _is_inside_word),
    Labeler("listed", 1, 0.75, lambda span: _matches(span.value, span.kind.listed)),
    Labeler("exempt", -1, 0.9, lambda span: _matches(span.value, span.kind.exempt)),
    Labeler(
        "announced", 1, 0.85, lambda span: _has_preceding_cue(span, span.kind.cues)
    ),
    Labeler(
        "announced_as_other",
        -1,
        0.92,
        lambda span: _has_preceding_cue(span, NON_PII_CUES),
    ),
)
