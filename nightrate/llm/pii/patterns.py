"""Regex patterns and validators for the four base PII kinds: email, IP address, card and phone."""

from __future__ import annotations

import re
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns consume runs that cannot start a match, leaving the capture group unset.
# This gives the same leftmost matches as trying every start, but in linear time on long runs.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_RE = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS_RE = re.compile(r"[^0-9]+")
_OCTET_RE = re.compile(r"0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])")
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A labelled range of code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that validate, sorted by start, then `BASE_KINDS`."""
    matches = {
        "email": (
            match
            for match in _EMAIL_RE.finditer(text if "@" in text else "")
            if match[1]
        ),
        "ip": (
            match for match in _IP_RE.finditer(text) if match[1] and is_ipv4(match[0])
        ),
        "card": (
            match
            for match in _CARD_RE.finditer(text)
            if is_card_number(extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE_RE.finditer(text)
            if 10 <= len(extract_digits(match[0])) <= 15
        ),
    }
    spans = [
        Span(kind, *match.span()) for kind in BASE_KINDS for match in matches[kind]
    ]
    return sorted(spans, key=lambda span: span.start)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return _NON_DIGITS_RE.sub("", text)


def is_ipv4(text: str) -> bool:
    """Return whether `text` is four dot-separated octets, each at most 255."""
    parts = text.split(".")
    return len(parts) == 4 and all(map(_OCTET_RE.fullmatch, parts))


def is_card_number(digits: str) -> bool:
    """Return whether `digits` is 14 to 19 digits long and passes the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))
        % 10
        == 0
    )


def is_iban(text: str) -> bool:
    """Return whether `text` is an IBAN with valid check digits."""
    iban = text.replace(" ", "")
    return (
        bool(re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", iban))
        and iban_remainder(iban) == 1
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder of an IBAN written without spaces."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
