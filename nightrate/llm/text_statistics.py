"""Per-document word, line and character counts used by the quality rules."""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from nightrate.llm.runtime import map_texts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_BLANK, _SYMBOL, _CAPITAL, _OTHER_LETTER, _OTHER = range(5)


class TextCounts(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace, and characters are code points."""

    n_words: int
    word_chars: int
    n_symbols: int
    # Non-blank lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by any n-gram of `REPEAT_WINDOW` words that occurs more than once.
    n_repeat_words: int
    # Non-blank lines.
    n_lines: int
    n_distinct_words: int
    n_letters: int
    n_capitals: int


def text_counts(text: Column) -> Column:
    """Return a struct column of `TextCounts`. All counts are 0 for null or empty text."""
    return map_texts(
        count_text, ", ".join(f"{name} long" for name in TextCounts._fields), text
    )


def count_text(text: bytes) -> TextCounts:
    """Compute the counts for one text, in time and memory proportional to its length."""
    # Encode each word as the index of its first occurrence.
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(map(word_to_id.setdefault, text.split(), count()), np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    class_counts = np.bincount(
        _character_classes().take(code_points, mode="clip"), minlength=5
    ).tolist()
    return TextCounts(
        n_words=len(word_ids),
        word_chars=len(code_points) - class_counts[_BLANK],
        n_symbols=class_counts[_SYMBOL],
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeat_words(word_ids),
        n_lines=len(lines),
        n_distinct_words=len(word_to_id),
        n_letters=class_counts[_CAPITAL] + class_counts[_OTHER_LETTER],
        n_capitals=class_counts[_CAPITAL],
    )


def _count_repeat_words(word_ids: np.ndarray) -> int:
    """Count words in repeated n-grams, compared exactly as integers whose digits are word ids."""
    base = len(word_ids)
    n_ngrams = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    ngrams, bound = word_ids[:n_ngrams], base
    for shift in range(1, REPEAT_WINDOW):
        if bound * base >= 2**63:
            ngrams = np.unique(ngrams, return_inverse=True)[1]
            bound = base
        ngrams = ngrams * base + word_ids[shift : shift + n_ngrams]
        bound = bound * base
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(ngrams, repeated))
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Build a class lookup up to U+20000, a CJK ideograph that represents all higher code points."""

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        # Vowel signs and accents are Unicode marks, but count as letters since they are part of words.
        return (
            _CAPITAL
            if category == "Lu"
            else _OTHER_LETTER if category[0] in "LM" else _OTHER
        )

    classes = np.array(
        [classify(chr(code_point)) for code_point in range(0x20001)], np.uint8
    )
    classes[list(b" \t\n\x0b\x0c\r")] = _BLANK
    classes[list(SYMBOLS.encode())] = _SYMBOL
    return classes
