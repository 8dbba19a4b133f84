"""Detect and redact PII in a text column.

Regex matches are always kept. The span model adds what they do not cover: secrets, names,
addresses, account and identity numbers, birth dates, and variants of the four base kinds that the
patterns miss. Rows are processed independently with no shuffle, so duplicate rows get the same
result and empty input returns an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.pii.crf import SpanModel
from nightrate.llm.pii.examples import generate_annotated_lines
from nightrate.llm.pii.patterns import BASE_KINDS, Span, find_base_spans
from nightrate.llm.pii.segments import TRIGGER_PATTERN
from nightrate.llm.runtime import ddl_to_arrow_type, map_text_slices

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, is_base: boolean>>"
)
_TRIGGER_RE = re.compile(TRIGGER_PATTERN)
_LINE_RE = re.compile(r"[^\n]+")
_KIND_ORDER = {kind: idx for idx, kind in enumerate(BASE_KINDS)}


class Finding(NamedTuple):
    """A detected PII span. `is_base` is true if it came from a regex rather than the model."""

    kind: str
    start: int
    end: int
    is_base: bool


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `spans`, each full text's `Finding`s sorted by start (empty for null or empty text)."""
    model, arrow_type = model or default_model(), ddl_to_arrow_type(_FINDINGS_SCHEMA)

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [detect_pii_spans(text, model) for text in _prefilter_texts(texts)],
            arrow_type,
        )

    return docs.withColumn(
        "spans", map_text_slices(detect_batch, _FINDINGS_SCHEMA, docs[text_col])
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with its kind, e.g. `[EMAIL]`. Nulls and other texts are unchanged."""
    redact_fn = partial(_redact_batch, model=model or default_model())
    redacted = map_text_slices(redact_fn, "string", docs[text_col])
    return docs.withColumn(text_col, F.coalesce(redacted, docs[text_col]))


def fit_span_model(
    annotated_df: DataFrame,
    max_rows: int = 10_000,
    max_chars: int = 10_000,
    text_col: str = "text",
    spans_col: str = "spans",
) -> SpanModel:
    """Fit a model on texts annotated with spans (`kind`, `start`, `end`); null spans mean no PII.

    The training sample is bounded: at most `max_rows` distinct rows, sampled by hash from those
    whose text has at most `max_chars` characters.
    """
    examples_df = annotated_df.select(
        F.col(text_col).alias("text"), F.col(spans_col).alias("spans")
    )
    eligible_df = examples_df.filter(F.length("text") <= max_chars).distinct()
    lines = []
    for text, spans in (
        eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    ):
        for line in _LINE_RE.finditer(text):
            start, end = line.span()
            line_spans = [
                span for span in spans or () if span.start < end and span.end > start
            ]
            lines.append(
                (
                    line[0],
                    [Span(s.kind, s.start - start, s.end - start) for s in line_spans],
                )
            )
    return SpanModel.fit(lines)


@cache
def default_model() -> SpanModel:
    """Return a model fitted on 3,000 synthetic lines. Fitting is deterministic and takes seconds."""
    return SpanModel.fit(generate_annotated_lines(3000))


def detect_pii_spans(text: str, model: SpanModel) -> list[Finding]:
    """Return regex spans and any model spans not contained in one, sorted by start, then kind."""
    findings = [Finding(*span, True) for span in find_base_spans(text)]
    for line in _LINE_RE.finditer(text):
        if _TRIGGER_RE.search(line[0]):
            findings += [
                Finding(kind, line.start() + start, line.start() + end, False)
                for kind, start, end in model.find(line[0])
            ]
    deduplicated, max_end = [], 0
    for finding in sorted(findings, key=lambda f: f.start):
        if finding.is_base or finding.end > max_end:
            deduplicated.append(finding)
            max_end = max(max_end, finding.end)
    return sorted(
        deduplicated, key=lambda f: (f.start, _KIND_ORDER.get(f.kind, len(BASE_KINDS)))
    )


def redact(text: str, spans: Iterable[Finding]) -> str:
    """Redact `spans`, which must be sorted by start. Overlaps merge under the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _prefilter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text, or an empty string if it does not match `TRIGGER_PATTERN`."""
    candidates = pc.if_else(pc.match_substring_regex(texts, TRIGGER_PATTERN), texts, "")
    return (
        text.decode(errors="replace")
        for text in candidates.cast(pa.binary()).to_pylist()
    )


def _redact_batch(texts: pa.Array, model: SpanModel) -> pa.Array:
    """Redact a batch, returning null for unchanged texts to avoid sending them back to the JVM."""
    detections = (
        (text, detect_pii_spans(text, model)) for text in _prefilter_texts(texts)
    )
    return pa.array(
        [redact(text, spans) if spans else None for text, spans in detections],
        pa.string(),
    )
