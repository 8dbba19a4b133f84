"""Quality filtering with two fixed thresholds and outlier detection per language and source.

Text statistics vary between sources, so only the two fixed thresholds are set by hand. Each
document's counts are transformed into a feature vector, and a robust mean and covariance are
estimated per group. A document is rejected if its Mahalanobis distance is too large.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.mcd import (
    McdSettings,
    chi_squared_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from nightrate.llm.text_statistics import TextCounts, text_counts
from nightrate.storage.scratch import materialize, materialize_with_stats

# Each statistic's SQL expression and scale, which is the minimum spread assumed for any group.
# Log ratios and square roots of proportions are approximately normal in ordinary prose.
STATISTICS = {
    "word_length": ("ln(counts.word_chars / counts.n_words)", 0.06),
    "line_length": ("ln(counts.n_words / counts.n_lines)", 0.8),
    "variety": ("ln(1 + counts.n_distinct_words) / ln(1 + counts.n_words)", 0.03),
    "symbols": ("sqrt(counts.n_symbols / counts.word_chars)", 0.03),
    "non_letters": ("sqrt(1 - counts.n_letters / counts.word_chars)", 0.07),
    "capitals": ("sqrt(counts.n_capitals / counts.word_chars)", 0.05),
    "repeated_lines": ("sqrt(counts.n_dup_lines / counts.n_lines)", 0.12),
    "repeated_words": ("sqrt(counts.n_repeat_words / counts.n_words)", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # The fraction of normally distributed data that would be rejected.
    outlier_tail: float = 1e-5
    # Proportions are noisy in short texts, so variance is scaled by 1 + noise_words / n_words.
    noise_words: int = 50
    estimation: McdSettings = McdSettings()


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("*",),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return the `keep` columns, `TextCounts` fields, `base_failed`, squared `distance` and `kept`.

    Estimates are fitted on all documents that pass the fixed thresholds. Feature vectors are
    deduplicated first, so heavily duplicated documents cannot dominate the fit. Duplicate rows get
    the same result. A null language or source is treated as a regular group value. A source with
    too few documents falls back to its language's estimate; if the language also has too few,
    `distance` is null and only the fixed thresholds apply. Null and empty texts fail those
    thresholds. Empty input returns an empty result.
    """
    evaluated = _evaluate_quality_rules(
        docs, rules, keep, text_col, lang_col, source_col
    )
    row = F.col("row")
    for name in TextCounts._fields:
        row = row.withField(name, F.col("counts")[name])
    for name in ("base_failed", "distance", "kept"):
        row = row.withField(name, F.col(name))
    return evaluated.select(row.alias("row")).select("row.*")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with their columns unchanged."""
    evaluated = _evaluate_quality_rules(
        docs, rules, ["*"], text_col, lang_col, source_col
    )
    return evaluated.filter("kept").select("row.*")


def _evaluate_quality_rules(
    docs: DataFrame,
    rules: QualityRules,
    keep: Sequence[str],
    text_col: str,
    lang_col: str,
    source_col: str,
) -> DataFrame:
    """Return each input row as a `row` struct, with its counts and rule results.

    Rows are materialized with their counts to avoid recomputing them or joining results back by id.
    """
    docs_with_counts = materialize(
        docs.select(
            F.struct(*keep).alias("row"),
            _group_key(lang_col, source_col).alias("source_group"),
            _group_key(lang_col).alias("language_group"),
            text_counts(docs[text_col]).alias("counts"),
        )
    )
    n_words = F.col("counts.n_words")
    too_repetitive = (
        100 * F.col("counts.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    statistics = F.array(
        *(F.expr(formula) / scale for formula, scale in STATISTICS.values())
    )
    df = docs_with_counts.withColumns(
        {
            "base_failed": base_failed,
            "vector": F.when(~base_failed & (n_words > 0), statistics),
        }
    )

    levels = ("source_group", "language_group")
    vectors = materialize_with_stats(
        df.filter(F.col("vector").isNotNull())
        .select(F.explode(F.array(*levels)).alias("group"), "vector")
        .distinct()
    )
    estimates = fit_mcd(vectors.rows, len(STATISTICS), rules.estimation)
    vectors.discard()

    for level in levels:
        keyed_df = df.withColumnRenamed(level, "group")
        df = with_mahalanobis_distance(
            keyed_df, estimates, len(STATISTICS), rules.estimation
        )
        df = df.drop("group").withColumnRenamed("distance", f"{level}_distance")
    raw_distance = F.coalesce(*(f"{level}_distance" for level in levels))
    distance = raw_distance / (1 + rules.noise_words / F.greatest(n_words, F.lit(1)))
    is_outlier = F.col("distance") > chi_squared_quantile(
        1 - rules.outlier_tail, len(STATISTICS)
    )
    return df.withColumn("distance", distance).withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    )


def _group_key(*columns: str) -> Column:
    """Hash columns into a fixed-width key. Null flags are included because xxhash64 skips nulls."""
    return F.xxhash64(*columns, *(F.col(column).isNull() for column in columns))
