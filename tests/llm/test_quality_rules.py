"""Tests for quality rules: exact text statistics, robust MCD estimates and per-group outlier detection."""

import re
from collections import Counter

import numpy as np
import pytest

from nightrate.llm.mcd import (
    McdSettings,
    chi_squared_quantile,
    fast_mcd,
    fit_mcd,
    with_mahalanobis_distance,
)
from nightrate.llm.quality_rules import judge_quality
from nightrate.llm.queries import quality_verdicts
from nightrate.llm.text_statistics import TextCounts, count_text
from tests.llm.corpus import (
    index_by_id,
    make_docs_df,
    make_document,
    generate_text,
    read_rows,
    read_texts,
)
from tests.support.compare import to_dicts
from tests.support.tables import make_df


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def make_vectors_with_outliers(n_rows, seed):
    """Generate correlated normal vectors with mean (5, -5), shifting the first 20% to be outliers."""
    rng = np.random.default_rng(seed)
    vectors = rng.multivariate_normal([5, -5], [[4, 3], [3, 4]], n_rows)
    vectors[: n_rows // 5] += [12, -12]
    return vectors


def test_counts_match_reference_and_fixed_thresholds_are_enforced(spark, mixed_corpus):
    rows = index_by_id(quality_verdicts(spark, mixed_corpus))
    assert rows.keys() == read_texts(mixed_corpus).keys()
    for doc_id, text in read_texts(mixed_corpus).items():
        assert rows[doc_id].items() >= reference_counts(text).items()
        assert rows[doc_id]["kept"] in {False, not rows[doc_id]["base_failed"]}


def test_counts_match_hand_computed_values():
    text = "Aé a a a a a a\n \n \n#1\r\n#1\n#1"
    assert count_text(text.encode()) == TextCounts(10, 14, 3, 1, 6, 4, 3, 8, 1)


def test_rejects_low_quality_and_keeps_clean_docs_on_medium_dataset(spark, medium_data):
    rows = index_by_id(quality_verdicts(spark, medium_data))
    labeled_rows = [
        (row["quality"], rows[row["doc_id"]])
        for row in read_rows(medium_data, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_outlier_detection_is_per_group_and_robust_to_duplicates(spark):
    def generate_uppercase_text(seed):
        return generate_text(seed).upper()

    rows = [make_document(n, generate_text(n), source=None) for n in range(60)]
    rows += [
        make_document(n, generate_uppercase_text(n), source="telegrams")
        for n in range(100, 160)
    ]
    rows += [make_document(n, generate_text(n), source="news") for n in range(200, 400)]
    rows += [
        make_document(n, generate_uppercase_text(0), source=None)
        for n in range(1000, 1200)
    ]
    rows += [
        make_document(500, generate_text(500), source="telegrams"),
        make_document(501, generate_uppercase_text(501), source="tiny"),
        make_document(502, generate_text(502), source="tiny"),
        make_document(503, generate_uppercase_text(503), lang=None),
    ]
    results = index_by_id(judge_quality(make_docs_df(spark, rows), keep=["doc_id"]))
    rejected_ids = {doc_id for doc_id, row in results.items() if not row["kept"]}
    assert rejected_ids == {500, 501, *range(1000, 1200)}
    assert [doc_id for doc_id, row in results.items() if row["distance"] is None] == [
        503
    ]


@pytest.mark.parametrize("max_broadcast_groups", [0, 10])
def test_distributed_mcd_matches_in_memory_estimate(spark, max_broadcast_groups):
    settings = McdSettings(
        ridge=1e-6, start_sample=40, max_broadcast_groups=max_broadcast_groups
    )
    groups = {
        1: make_vectors_with_outliers(4000, 1),
        2: 3 * make_vectors_with_outliers(3000, 2),
        3: make_vectors_with_outliers(49, 3),
    }
    rows = [
        (group, vector)
        for group, vectors in groups.items()
        for vector in vectors.tolist()
    ]
    vectors_df = make_df(spark, "group long, vector array<double>", rows)
    estimates = fit_mcd(vectors_df, 2, settings)
    estimates_by_group = {row["group"]: row for row in to_dicts(estimates.rows)}
    assert estimates_by_group.keys() == {1, 2}
    for group, row in estimates_by_group.items():
        expected = fast_mcd(groups[group], settings)
        assert row["log_det"] == pytest.approx(expected.log_det, abs=0.02)
        assert row["center"] == pytest.approx(expected.center, rel=0.03)

    for row in to_dicts(with_mahalanobis_distance(vectors_df, estimates, 2, settings))[
        ::50
    ]:
        if estimate := estimates_by_group.get(row["group"]):
            deviation = np.subtract(row["vector"], estimate["center"])
            whitened = np.reshape(estimate["whitening"], (2, 2)) @ deviation
            assert row["distance"] == pytest.approx(whitened @ whitened)
        else:
            assert row["distance"] is None


def test_mcd_is_robust_to_outliers():
    vectors = make_vectors_with_outliers(3000, 4)
    center, whitening, _ = fast_mcd(vectors, McdSettings(ridge=1e-6))
    assert center == pytest.approx([5, -5], abs=0.2)
    distances = np.square((vectors - center) @ whitening.T).sum(axis=1)
    is_outlier = distances > chi_squared_quantile(0.999, 2)
    assert is_outlier[:600].all() and is_outlier[600:].mean() < 0.005


def test_mcd_recovers_covariance_of_clean_normal_data():
    _, whitening, _ = fast_mcd(
        make_vectors_with_outliers(10_000, 5)[2000:], McdSettings(ridge=1e-6)
    )
    assert np.linalg.inv(whitening.T @ whitening).ravel() == pytest.approx(
        [4, 3, 3, 4], rel=0.1
    )


@pytest.mark.parametrize(
    ("share", "n_dims", "tabled"),
    [(0.95, 1, 3.841), (0.975, 8, 17.535), (0.5, 2, 1.386)],
)
def test_chi_squared_quantiles_match_tabulated_values(share, n_dims, tabled):
    assert chi_squared_quantile(share, n_dims) == pytest.approx(tabled, abs=0.001)
