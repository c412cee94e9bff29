"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds don't affect the matches. They avoid rescanning a long run of letters or digits from every character.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Mention(NamedTuple):
    """A PII match with its span (in code points, end exclusive) and normalized value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield PII matches ordered by kind, then by position.

    Matches of the same kind don't overlap. Matches that fail validation are dropped.
    """
    if "@" in text:
        yield from (
            Mention("email", *match.span(), match[0].lower())
            for match in _EMAIL.finditer(text)
        )
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Mention("ip", *match.span(), ".".join(octets))
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Mention("card", *match.span(), digits)
    for match in _PHONE.finditer(text):
        if 8 <= len(digits := _extract_digits(match[0])) <= 15:
            yield Mention("phone", *match.span(), digits)


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
