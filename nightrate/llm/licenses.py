"""License notice detection using ordered signature rules.

Texts are tokenized into words, so matching ignores case, punctuation, comment markers and line
breaks. A keyword prefilter runs a rule's regex only if the text contains one of its keywords, so
most documents need no regex matching. When detections overlap, the higher priority takes
precedence, and a detection contained in another of equal or higher priority is suppressed. For
example, "CC BY-NC 4.0" is not also reported as CC BY.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.runtime import map_texts

MAX_PRIORITY = 100

# Word characters are digits, ASCII letters (lowercased) and all non-ASCII bytes.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_DETECTION_SCHEMA = (
    "label: string, start: long, end: long, priority: int, is_base: boolean"
)


class LicenseRule(NamedTuple):
    """A license signature whose `pattern` matches whole words separated by single spaces."""

    label: str
    priority: int
    # Every match must contain at least one of these words.
    keywords: tuple[str, ...]
    pattern: str
    # Base rule matches are always reported; they neither suppress others nor are suppressed.
    is_base: bool = False


class Detection(NamedTuple):
    """A rule match spanning word offsets `start` (inclusive) to `end` (exclusive)."""

    label: str
    start: int
    end: int
    priority: int
    is_base: bool


BASE_RULES = (
    LicenseRule("cc-by", 40, ("cc",), "cc by", is_base=True),
    LicenseRule("gpl", 40, ("license",), "general public license", is_base=True),
    LicenseRule("reserved", 40, ("reserved",), "all rights reserved", is_base=True),
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `detections` in position order, their sorted distinct `labels` and a `score`.

    The score is the highest detected priority divided by `MAX_PRIORITY`. Null or empty text has
    no words, no detections and a score of 0. Rows are processed independently without a shuffle.
    """
    scanner = LicenseScanner(default_rules() if rules is None else rules)
    scan_schema = f"n_words long, found array<struct<{_DETECTION_SCHEMA}>>"
    scanned_df = docs.withColumn(
        "detections", map_texts(scanner.scan, scan_schema, docs[text_col])
    )
    detections = F.col("detections.found")
    return scanned_df.withColumns(
        {
            "n_words": F.col("detections.n_words"),
            "detections": detections,
            "labels": F.array_sort(F.array_distinct(detections["label"])),
            "score": F.coalesce(F.array_max(detections["priority"]), F.lit(0))
            / MAX_PRIORITY,
        }
    )


def default_rules() -> list[LicenseRule]:
    """Return the base rules followed by the rules in `license_rules.txt`."""
    rules_file = resources.files(__package__) / "license_rules.txt"
    return [*BASE_RULES, *parse_rules(rules_file.read_text(encoding="utf-8"))]


def parse_rules(rules_text: str) -> list[LicenseRule]:
    """Parse rules in the format described in the header of `license_rules.txt`."""
    macros: dict[str, str] = {}
    rules = []
    for line in map(str.strip, rules_text.splitlines()):
        if not line or line.startswith("#"):
            continue
        if macro_match := re.fullmatch(r"(<\w+>) += (.+)", line):
            macros[macro_match[1]] = f"(?:{macro_match[2]})"
            continue
        label, priority, keywords, pattern = line.split(maxsplit=3)
        pattern = re.sub(r"<\w+>", lambda match: macros[match[0]], pattern)
        rules.append(
            LicenseRule(label, int(priority), tuple(keywords.split(",")), pattern)
        )
    return rules


class LicenseScanner:
    """Applies an ordered list of rules to one text at a time."""

    def __init__(self, rules: Iterable[LicenseRule]) -> None:
        self._rules = list(rules)
        self._gates: dict[bytes, list[int]] = defaultdict(list)
        self._patterns = []
        for rule_index, rule in enumerate(self._rules):
            if not 0 < rule.priority <= MAX_PRIORITY:
                raise ValueError(
                    f"{rule.label}: a priority must be from 1 to {MAX_PRIORITY}"
                )
            self._patterns.append(re.compile(f" (?:{rule.pattern})(?= )".encode()))
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(rule_index)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and the unsuppressed detections, sorted by position."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        matched_keywords = self._keywords.intersection(words)
        if not matched_keywords:
            return len(words), []
        normalised_text = b" %b " % b" ".join(words)
        detections = []
        for rule_index in sorted(
            {index for keyword in matched_keywords for index in self._gates[keyword]}
        ):
            rule = self._rules[rule_index]
            start = 0
            previous_offset = 0
            for match in self._patterns[rule_index].finditer(normalised_text):
                start += normalised_text.count(b" ", previous_offset, match.start())
                previous_offset = match.start()
                end = start + match[0].count(b" ")
                detections.append(
                    Detection(rule.label, start, end, rule.priority, rule.is_base)
                )
        base_detections = [detection for detection in detections if detection.is_base]
        retained = suppress_overlaps(
            detection for detection in detections if not detection.is_base
        )
        return len(words), sorted(
            base_detections + retained, key=lambda detection: detection.start
        )


def suppress_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Resolve overlapping detections by priority.

    A detection is dropped if it overlaps a retained detection of higher priority, or is contained
    in one of equal priority. If two have the same span and priority, the first is kept.
    """
    retained = []
    retained_by_position: dict[int, list[Detection]] = defaultdict(list)
    for detection in sorted(detections, key=lambda d: (-d.priority, d.start - d.end)):
        span = range(detection.start, detection.end)
        if not any(
            other.priority > detection.priority
            or (other.start <= detection.start and detection.end <= other.end)
            for position in span
            for other in retained_by_position[position]
        ):
            retained.append(detection)
            for position in span:
                retained_by_position[position].append(detection)
    return retained
