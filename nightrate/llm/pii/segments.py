"""Candidate segment generation and segment-level feature extraction for a line of text.

A segment is a candidate if it is short enough to be one entity, and either contains an anchor
(a digit, an @, a long uppercase run, a spelt-out "dot") or closely follows a cue such as "Dr" or
"password". Plain prose therefore has no candidates and costs only one `TRIGGER_PATTERN` search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from nightrate.llm.pii.patterns import extract_digits, is_card_number, is_iban, is_ipv4

MAX_TOKENS = 20
MAX_WORDS = 8

# Context words that signal what follows. After the first three categories, no anchor is required.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame señor señora sra",
    "name": "name dear signed regards sincerely nombre",
    "secret": "password passwd pwd passphrase secret token apikey key bearer passwort",
    "phone": "phone tel telephone mobile cell call fax telefon teléfono téléphone",
    "birth": "born dob birth birthday birthdate geboren",
    "ssn": "ssn social security",
    "payment": "card visa mastercard amex iban account konto",
    "host": "ip host server client",
    "item": "version release order invoice isbn doi commit sha sha1 md5 checksum page item id",
}
# Words that are part of an entity's format, keyed by their shape symbol.
SHAPE_WORDS = {
    "T": "at",
    "O": "dot",
    "N": "january february march april may june july august september october november december",
    "S": "street st avenue ave road rd lane drive boulevard blvd way court place square",
}
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_",
    "xoxb-",
    "eyJ",
)

_TRIGGER_CUES = ("title", "name", "secret")
_WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}
_WORD_TO_SHAPE = {
    word: symbol for symbol, words in SHAPE_WORDS.items() for word in words.split()
}
_CUE_WINDOW = 4

# Matches every line that has a candidate. Compatible with both Python's and Arrow's regex engines.
TRIGGER_PATTERN = (
    "[0-9@]|[A-Z]{16}|(?:^|[^A-Za-z])(?i:dot|%s)(?:[^A-Za-z]|$)"
    % "|".join(word for cue in _TRIGGER_CUES for word in CUES[cue].split())
)

_TOKEN_RE = re.compile(r"[^\W_]+|\S")
_ANCHOR_RE = re.compile(r"[0-9@]|[A-Z]{16}|^(?i:dot)$")
_COARSE_SHAPE_TABLE = str.maketrans("123456789aAUIxXhH", "999999999wwwwwwww")
_REPEATS_RE = re.compile(r"(..?)\1+")


class Segment(NamedTuple):
    """A token range from `first` (inclusive) to `stop` (exclusive), with its features."""

    first: int
    stop: int
    features: tuple[str, ...]


class TokenizedLine:
    """A line of text split into alphanumeric runs and single non-whitespace symbols."""

    def __init__(self, text: str) -> None:
        self.text = text
        matches = list(_TOKEN_RE.finditer(text))
        self.starts = [match.start() for match in matches]
        self.ends = [match.end() for match in matches]
        token_info = [_classify_token(match[0]) for match in matches]
        self._symbols = [symbol for symbol, _, _ in token_info]
        self._cues = [cue for _, cue, _ in token_info]
        self._anchors = [
            idx for idx, (_, _, is_anchor) in enumerate(token_info) if is_anchor
        ]
        space_flags = [start > end for start, end in zip(self.starts, [-1, *self.ends])]
        # Each token's shape symbol, prefixed with a space if whitespace precedes the token.
        self._marks = [
            " " * has_space + symbol
            for has_space, symbol in zip(space_flags, self._symbols)
        ]
        self._word_no = list(accumulate(space_flags))

    def segments(self) -> Iterator[Segment]:
        """Yield all candidate segments, ordered by first token."""
        n_tokens = len(self._symbols)
        # Map each possible first token to the earliest token a candidate may end on.
        min_last_by_first = {}
        for anchor in reversed(self._anchors):
            min_last_by_first.update(
                dict.fromkeys(range(max(0, anchor - MAX_TOKENS), anchor + 1), anchor)
            )
        for idx, cue in enumerate(self._cues):
            if cue in _TRIGGER_CUES:
                window = range(idx + 1, min(idx + 1 + _CUE_WINDOW, n_tokens))
                min_last_by_first.update(zip(window, window))

        for first, min_last in sorted(min_last_by_first.items()):
            # Only a spelt-out email address has whole words before its first anchor.
            n_leading_words = self._word_no[min_last] - self._word_no[first]
            if n_leading_words > (3 if self._symbols[min_last] in "O@" else 1):
                continue
            if not (self._symbols[first].isalnum() or self._symbols[first] in "+("):
                continue
            left_context = self._opening(first)
            for last in range(min_last, min(first + MAX_TOKENS, n_tokens)):
                if self._word_no[last] - self._word_no[first] >= MAX_WORDS:
                    break
                if self._symbols[last].isalnum() or self._marks[last] in ("=", "!"):
                    yield Segment(
                        first, last + 1, self._features(first, last + 1, *left_context)
                    )

    def _opening(self, first: int) -> tuple[str, str, str]:
        """Return a token's left context: (nearest cue, shape since the cue, preceding shape)."""
        coarse_left = "".join(self._marks[max(0, first - 2) : first + 1])[
            :-1
        ].translate(_COARSE_SHAPE_TABLE)[-2:]
        for idx in range(first - 1, max(-1, first - 1 - _CUE_WINDOW), -1):
            if cue := self._cues[idx]:
                return cue, "".join(self._marks[idx + 1 : first + 1])[:-1], coarse_left
        return "", "", coarse_left

    def _features(
        self, first: int, stop: int, cue: str, gap_shape: str, coarse_left: str
    ) -> tuple[str, ...]:
        text = self.text[self.starts[first] : self.ends[stop - 1]]
        shape = "".join(self._marks[first:stop]).lstrip()
        short_shape, symbols, n_words = _summarise_shape(shape)
        right_shape = "".join(self._marks[stop : stop + 2])[:2]
        coarse_right = right_shape.translate(_COARSE_SHAPE_TABLE)
        digits = extract_digits(text)
        validator = _match_validator(text, digits, symbols)
        return (
            "bias",
            f"shape {shape}",
            f"outline {short_shape}",
            f"symbols {symbols}",
            f"ends {shape[0]}{shape[-1]} {n_words}",
            f"digits {min(len(digits), 20)} {symbols}",
            f"check {validator}",
            f"check, outline {validator} {short_shape}",
            f"before {coarse_left}",
            f"after {coarse_right}",
            f"around {coarse_left[-1:]}{coarse_right[:1]} {n_words}",
            f"last, after {shape[-1]}{right_shape}",
            f"cue {cue}",
            f"cue, way {cue}{gap_shape}",
            f"cue, outline {cue} {short_shape}",
            f"cue, shape {cue}{gap_shape}|{shape}",
        )


@lru_cache(maxsize=65_536)
def _classify_token(token: str) -> tuple[str, str | None, bool]:
    """Return a token's shape symbol, its cue category (if any), and whether it is an anchor."""
    return (
        _shape_symbol(token),
        _WORD_TO_CUE.get(token.lower()),
        bool(_ANCHOR_RE.search(token)),
    )


def _shape_symbol(token: str) -> str:
    length = len(token)
    if not token.isalnum():
        return token if token.isascii() else "~"
    if token.isdigit():
        return (
            str(length)
            if length <= 5
            else "6" if length <= 8 else "7" if length <= 12 else "8"
        )
    if token.isalpha() and not re.search("[A-Z]{16}", token):
        case = (
            "a"
            if not token[0].isupper()
            else "I" if length == 1 else "AU"[token.isupper()]
        )
        return _WORD_TO_SHAPE.get(token.lower(), case)
    return ("hH" if re.fullmatch("[0-9a-f]+|[0-9A-F]+", token) else "xX")[length >= 16]


@lru_cache(maxsize=65_536)
def _summarise_shape(shape: str) -> tuple[str, str, int]:
    """Return the short shape (no lengths, case or repeats), its distinct symbols and word count."""
    coarse = shape.translate(_COARSE_SHAPE_TABLE)
    return (
        _REPEATS_RE.sub(r"\1+", coarse),
        "".join(sorted(set(coarse))),
        shape.count(" ") + 1,
    )


def _match_validator(text: str, digits: str, symbols: str) -> str:
    """Return the name of the validator that the whole text passes, or an empty string."""
    if not symbols.strip(" -.9"):
        return "ipv4" if is_ipv4(text) else "luhn" if is_card_number(digits) else ""
    if len(digits) >= 10 and is_iban(text):
        return "iban"
    is_key = len(text) >= 20 and " " not in text and text.startswith(KEY_PREFIXES)
    return "key" if is_key else ""
