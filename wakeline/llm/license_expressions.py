"""Evaluate licence expressions such as `MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)`.

An expression's value is how far it restricts reuse, from 0 to 1. Under OR the user picks the freer
side, under AND both sides bind, and an exception after WITH eases a copyleft licence.
"""

import re
from collections.abc import Iterator

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED = 0.8
CLOSED = 1.0
OTHER = "other"

# Restriction score for each license family, keyed by SPDX identifier prefix.
RESTRICTIONS = {
    **dict.fromkeys(
        ["0bsd", "cc0", "public-domain", "unlicense", "wtfpl"], PUBLIC_DOMAIN
    ),
    **dict.fromkeys(
        ["apache", "bsd", "bsl", "cc-by", "isc", "mit", "psf", "zlib"], PERMISSIVE
    ),
    **dict.fromkeys(["artistic", "cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
    **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"], COPYLEFT),
    **dict.fromkeys(["busl", "cc-by-nc", "cc-by-nd", "sspl", OTHER], LIMITED),
    "proprietary": CLOSED,
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*)")
_FAMILIES_LONGEST_FIRST = sorted(RESTRICTIONS, key=len, reverse=True)
_FAMILY = re.compile(f"({'|'.join(_FAMILIES_LONGEST_FIRST)})(?:v[0-9]|(?![a-z]))")


class MalformedExpression(ValueError):
    """Raised when the tokens do not form a valid license expression."""


def get_license_family(identifier: str) -> str:
    """Return the family of a lowercase license identifier, or `OTHER` if unrecognized."""
    match = _FAMILY.match(identifier)
    return match[1] if match else OTHER


def tokens(text: str, start: int = 0) -> Iterator[str]:
    """Yield lowercase tokens from `start`, stopping at the end of the line or at trailing prose."""
    after_operand, depth = False, 0
    while match := _TOKEN.match(text, start):
        token, start = match[1].lower(), match.end()
        depth += (token == "(") - (token == ")")
        if depth < 0 or after_operand and token not in (*_PRECEDENCE, ")"):
            return
        after_operand = token not in (*_PRECEDENCE, "(")
        yield token


def to_postfix(infix: Iterator[str]) -> list[str]:
    """Convert infix tokens to postfix notation using the shunting-yard algorithm."""
    output, operators, expects_operand = [], [], True
    for token in infix:
        if expects_operand == (token in (*_PRECEDENCE, ")")):
            raise MalformedExpression(f"Unexpected {token}")
        expects_operand = token in (*_PRECEDENCE, "(")
        if token == "(":
            operators.append(token)
        elif token == ")" or token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], -1) >= _PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
            elif not operators or operators.pop() != "(":
                raise MalformedExpression("A bracket was never opened")
        else:
            output.append(token)
    if expects_operand or "(" in operators:
        raise MalformedExpression("The expression is incomplete")
    return output + operators[::-1]


def evaluate(text: str, start: int = 0) -> tuple[float, set[str]]:
    """Return the restriction score and license families of the expression at `start`."""
    # Identifiers stay unresolved on the stack until an operator marks them as license or exception.
    stack: list[str | float] = []
    families = set()

    def resolve(operand: str | float) -> float:
        if isinstance(operand, float):
            return operand
        families.add(get_license_family(operand))
        return RESTRICTIONS[get_license_family(operand)]

    for token in to_postfix(tokens(text, start)):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append((min if token == "or" else max)(resolve(left), resolve(right)))
        elif isinstance(left, str) and isinstance(right, str):
            has_copyleft_exception = resolve(left) == COPYLEFT and re.search(
                "exception|note", right
            )
            stack.append(WEAK_COPYLEFT if has_copyleft_exception else resolve(left))
        else:
            raise MalformedExpression("WITH joins one licence and one exception")
    return resolve(stack.pop()), families
