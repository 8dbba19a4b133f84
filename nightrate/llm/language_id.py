"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's training sample. Fewer
phrases mean the sample predicts the text better. Phrase counts are weighted by the bits needed to
encode a phrase, so languages with small samples are not penalised.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.joins import top_n_per_key
from nightrate.llm.runtime import map_text_slices
from nightrate.llm.suffix_automaton import TextBlocks, SuffixAutomaton
from nightrate.operators.groups import broadcast_if_small
from nightrate.storage.scratch import materialize_with_stats

UNDETERMINED = "und"

type LanguageModel = dict[str, SuffixAutomaton]

_AUTOMATON_SCHEMA = (
    "lang string, sample_size int, sources binary, symbols binary, targets binary"
)


@dataclass(frozen=True)
class SampleSettings:
    """Size limits for the labelled samples used to build the automata."""

    # Approximate number of distinct documents per language; passages are sampled throughout them.
    documents_per_language: int = 500
    passage_bytes: int = 256
    bytes_per_language: int = 64 * 1024
    # Budget shared by all languages. An automaton uses at most 27 bytes per sample byte.
    total_bytes: int = 8 * 1024 * 1024


def fit_language_model(
    labelled_df: DataFrame,
    settings: SampleSettings = SampleSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Build one suffix automaton per language on the executors, using hash-based sampling.

    Rows with a null language or no letters are ignored, and duplicate texts count once. The model
    does not depend on row order, and is empty if there are no usable rows.
    """
    texts = (
        labelled_df.select(
            F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text"))
    )
    text_counts = materialize_with_stats(
        texts.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n_texts")),
        value_bytes=F.sum(F.octet_length("lang") + 8),
    )
    n_languages = max(1, text_counts.n_rows)
    n_passages = min(settings.bytes_per_language, settings.total_bytes // n_languages)
    n_passages //= settings.passage_bytes
    if not n_passages:
        raise ValueError(
            f"the sample's bounds are too tight for {n_languages} languages"
        )

    passages_expr = map_text_slices(
        partial(_split_passages, size=settings.passage_bytes),
        "array<binary>",
        F.col("text"),
    )
    counts_df = broadcast_if_small(
        text_counts.rows, text_counts.n_rows, text_counts.figures["value_bytes"] or 0
    )
    passages = (
        texts.join(counts_df, "lang")
        .filter(F.pmod("draw", "n_texts") < settings.documents_per_language)
        .select("lang", "text")
        .distinct()
        .select("lang", passages_expr.alias("passages"))
        .select("lang", F.explode("passages").alias("passage"))
        .distinct()
    )
    sample_df = top_n_per_key(
        passages, "lang", [F.xxhash64("passage"), "passage"], n_passages
    )
    automaton_rows = (
        sample_df.groupBy("lang")
        .applyInArrow(_build_automaton, _AUTOMATON_SCHEMA)
        .collect()
    )
    text_counts.discard()
    return {
        row.lang: SuffixAutomaton(
            row.sample_size,
            np.frombuffer(row.sources, np.int32),
            np.frombuffer(row.symbols, np.uint8),
            np.frombuffer(row.targets, np.int32),
        )
        for row in sorted(automaton_rows, key=lambda row: row.lang)
    }


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and the cross-entropy in `bits_per_byte`.

    Each text is classified as a whole. For scoring, each extra phrase a language needs halves its
    odds; ties go to the language that sorts first. If the text is null or has no letters, or the
    model is empty, the prediction is `und` with a score of 0 and null entropy.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_cols = ("lang_pred", "score", "bits_per_byte")
    prediction = map_text_slices(
        lambda texts: pa.StructArray.from_arrays(
            _identify_batch(texts, broadcast_model.value), output_cols
        ),
        "lang_pred string, score double, bits_per_byte double",
        docs[text_col],
    )
    predictions_df = docs.withColumn("lang_pred", prediction)
    return predictions_df.withColumns(
        {name: F.col("lang_pred")[name] for name in output_cols}
    )


def normalise(texts: pa.Array) -> list[bytes]:
    """Reduce each text to lowercase runs of Unicode letters and marks, joined by single spaces."""
    normalised_texts = []
    for text in texts.cast(pa.binary()).to_pylist():
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        folded_text = (
            _case_folding_table()
            .take(code_points)
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        normalised_texts.append(b" ".join(folded_text.split()))
    return normalised_texts


def _identify_batch(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    if not model:
        nulls = pa.nulls(len(texts), pa.float64())
        return [pa.repeat(UNDETERMINED, len(texts)), nulls.fill_null(0.0), nulls]
    normalised_texts = normalise(texts)
    text_lengths = np.array([len(text) for text in normalised_texts])
    blocks = TextBlocks.of(normalised_texts)
    n_phrases = np.column_stack(
        [automaton.count_phrases(blocks) for automaton in model.values()]
    )
    # A phrase is encoded as either an offset into the sample or one of 256 literal bytes.
    bits_per_phrase = np.log2(
        [automaton.sample_size + 256 for automaton in model.values()]
    )
    total_bits = n_phrases * bits_per_phrase
    min_bits = total_bits.min(axis=1)
    odds = np.exp2((min_bits[:, None] - total_bits) / bits_per_phrase.mean())

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    languages = pa.array([*model, UNDETERMINED])
    return [
        languages.take(np.where(has_letter, total_bits.argmin(axis=1), len(model))),
        pa.array(has_letter / odds.sum(axis=1)),
        pa.array(min_bits / np.maximum(text_lengths, 1), mask=~has_letter),
    ]


def _split_passages(texts: pa.Array, size: int) -> pa.Array:
    passages = [
        [text[start : start + size] for start in range(0, len(text), size)]
        for text in normalise(texts)
    ]
    return pa.array(passages, pa.list_(pa.binary()))


def _build_automaton(passages: pa.Table) -> pa.Table:
    # Normalised text never contains a newline, so phrases cannot match across passage boundaries.
    automaton = SuffixAutomaton.of(b"\n".join(sorted(passages["passage"].to_pylist())))
    edge_fields = ("sources", "symbols", "targets")
    edges = {name: [getattr(automaton, name).tobytes()] for name in edge_fields}
    sample_size = pa.array([automaton.sample_size], pa.int32())
    return pa.table({"lang": passages["lang"][:1], "sample_size": sample_size, **edges})


@lru_cache(maxsize=1)
def _case_folding_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    table = np.full(0x110000, ord(" "), "<u4")
    # Higher Unicode planes contain no letters.
    letters_and_marks = [
        cp for cp in range(0x40000) if unicodedata.category(chr(cp))[0] in "LM"
    ]
    table[letters_and_marks] = [ord(chr(cp).lower()[0]) for cp in letters_and_marks]
    return table
