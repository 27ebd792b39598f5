"""Evaluate SPDX license expressions such as `(MIT OR GPL-2.0-only) AND Apache-2.0 WITH LLVM-exception`."""

import re
from typing import NamedTuple

# How strongly each license family restricts reuse, from 0 (public domain) to 1 (no permission).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "zlib": 0.1,
    "bsl": 0.1,
    "apache": 0.2,
    "cc-by": 0.3,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "reserved": 1.0,
    "unknown": 1.0,
}
# A WITH exception relaxes copyleft, capping a known license's restriction score at this value.
_WITH_EXCEPTION_SCORE = RESTRICTION_SCORES["lgpl"]

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*+([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class LicenseTerms(NamedTuple):
    """An expression's license `families`, `restriction` score and `end` offset in the text."""

    families: set[str]
    restriction: float
    end: int


def get_license_family(identifier: str) -> str:
    """Return the longest known family prefix of a lowercase identifier, e.g. `cc-by-nc` for `cc-by-nc-sa-4.0`."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (prefix for prefix in prefixes if prefix in RESTRICTION_SCORES), "unknown"
    )


def evaluate_expression(text: str, start: int = 0) -> LicenseTerms | None:
    """Evaluate the expression that begins at `start`, or return None if it is malformed.

    OR takes the score of its least restrictive operand, and AND that of its most restrictive.
    Parsing stops at the end of the line, or where a complete expression is followed by other text.
    """
    parsed = _to_postfix(text, start)
    if parsed is None:
        return None
    postfix, end = parsed
    families, scores = set(), []
    for token in postfix:
        if token == "with":
            scores[-1] = (
                scores[-1]
                if scores[-1] == RESTRICTION_SCORES["unknown"]
                else min(scores[-1], _WITH_EXCEPTION_SCORE)
            )
        elif token in _PRECEDENCE:
            scores.append((min if token == "or" else max)(scores.pop(), scores.pop()))
        else:
            families.add(family := get_license_family(token))
            scores.append(RESTRICTION_SCORES[family])
    return LicenseTerms(families, scores.pop(), end)


def _to_postfix(text: str, position: int) -> tuple[list[str], int] | None:
    """Convert to postfix with the shunting-yard algorithm. Exception names are dropped, making WITH unary."""
    output, operator_stack, depth = [], [], 0
    expects_operand, after_license = True, False
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].lower()
        if expects_operand:
            expects_exception = operator_stack[-1:] == ["with"]
            if (
                token == ")"
                or token in _PRECEDENCE
                or (token == "(" and expects_exception)
            ):
                return None
            if token == "(":
                operator_stack.append(token)
                depth += 1
            else:
                output.append(operator_stack.pop() if expects_exception else token)
                expects_operand = False
                after_license = not expects_exception
        elif token in _PRECEDENCE:
            if token == "with" and not after_license:
                return None
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth, after_license = depth - 1, False
        else:
            break
        position = match.end()
    return (
        None if expects_operand or depth else (output + operator_stack[::-1], position)
    )
