"""Document quality classifier using ordinal regression on hashed text features.

Grades are ordinal, so a single weight vector scores each text and thresholds split the score range
into grades. Each document gets an expected grade for ranking and the probability of reaching a
target grade for filtering.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.ordinal import OrdinalModel, SparseRows
from nightrate.llm.runtime import sizes_to_offsets, map_text_slices
from nightrate.storage.scratch import materialize_with_stats

_LETTERS = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_PUNCTUATION = string.punctuation.encode()
_WORD_TRANSLATION_TABLE = bytes.maketrans(
    _LETTERS[0] + _PUNCTUATION, _LETTERS[1] + b" " * len(_PUNCTUATION)
)
# A token's shape drops lowercase letters and maps uppercase letters to "A" and digits to "D".
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    _LETTERS[0] + string.digits.encode(), b"A" * 26 + b"D" * 10
)
_LOWERCASE_BYTES = _LETTERS[1] + bytes(range(128, 256))
# The leading features are not hashed: length, duplicate bigram ratio and duplicate line ratio.
_N_DENSE_FEATURES = 3


@dataclass(frozen=True)
class ClassifierSettings:
    """Model hyperparameters and training sample limits."""

    n_features: int = 2**17
    penalty: float = 1e-4
    n_fits: int = 4
    # Rated documents are sampled by id hash, up to `max_training_rows`. The sample is truncated
    # further if it exceeds `max_training_values` feature values, which bounds training memory.
    max_training_rows: int = 10_000
    max_training_values: int = 4_000_000

    def __post_init__(self) -> None:
        if not _N_DENSE_FEATURES < self.n_features <= self.max_training_values:
            raise ValueError(
                f"n_features must be from {_N_DENSE_FEATURES + 1} to max_training_values"
            )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> OrdinalModel | None:
    """Fit the model on the full text of a bounded sample of rated documents.

    Grades are integers, and higher is better. Ratings with a null id, a null grade or no matching
    document are ignored. Duplicate ratings count once, and conflicting ratings each count. A model
    trained on a single grade always predicts that grade. Returns None if no rating is usable.
    """
    labels = ratings.select(
        F.col(id_col).alias("id"), F.col(grade_col).cast("long").alias("grade")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sampled_labels = (
        labels.dropna()
        .distinct()
        .join(texts.select("id").distinct(), "id", "left_semi")
        .withColumn("draw", F.xxhash64("id", "grade"))
        .orderBy("draw")
        .limit(settings.max_training_rows)
    )
    features = map_text_slices(
        partial(_featurize_batch, n_features=settings.n_features),
        "columns array<int>, values array<float>",
        F.col("text"),
    )
    sample = materialize_with_stats(
        texts.join(F.broadcast(sampled_labels), "id")
        .select(
            F.xxhash64("draw", "text").alias("draw"),
            "grade",
            features.alias("features"),
        )
        .dropDuplicates(["draw"])
        .select("draw", "grade", "features.*")
    )
    table = _truncate_sample(sample.rows, settings) if sample.n_rows else None
    sample.discard()
    if table is None:
        return None
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    feature_matrix = SparseRows(
        sizes_to_offsets(columns.value_lengths().to_numpy()),
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    grades = table["grade"].to_numpy()
    return OrdinalModel.fit(
        feature_matrix, grades, settings.n_features, settings.penalty, settings.n_fits
    )


def score_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept` columns.

    A document is kept if its tail probability is at least `min_probability`. Null text is scored
    as an empty string. If `model` is None, both scores are null and every document is kept.
    Scoring needs no shuffle, and the model sent to the executors has a fixed size.
    """
    if model is None:
        null_score = F.lit(None).cast("double")
        scores = F.struct(null_score.alias("expected"), null_score.alias("tail"))
    else:
        score_batch = partial(_score_batch, model=model, min_grade=min_grade)
        scores = map_text_slices(
            score_batch, "expected double, tail double", docs[text_col]
        )
    score_struct = F.col("expected_grade")
    return docs.withColumn("expected_grade", scores).withColumns(
        {
            "expected_grade": score_struct["expected"],
            "tail_probability": score_struct["tail"],
            "kept": F.coalesce(score_struct["tail"] >= min_probability, F.lit(True)),
        }
    )


def extract_hashed_features(texts: pa.Array, n_features: int) -> SparseRows:
    """Return three dense features, then square-root frequencies of hashed words and token shapes."""
    per_text_features = [
        _features(text, n_features) for text in texts.cast(pa.binary()).to_pylist()
    ]
    columns, values = zip(*per_text_features)
    return SparseRows(
        sizes_to_offsets(np.array([len(row_columns) for row_columns in columns])),
        np.concatenate(columns),
        np.concatenate(values, dtype=np.float32),
    )


def _features(text: bytes, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    words = text.translate(_WORD_TRANSLATION_TABLE).split()
    terms = words + text.translate(_SHAPE_TRANSLATION_TABLE, _LOWERCASE_BYTES).split()
    hashes = np.fromiter(map(crc32, terms), np.int64, len(terms))
    columns, counts = np.unique(
        hashes % (n_features - _N_DENSE_FEATURES) + _N_DENSE_FEATURES,
        return_counts=True,
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    dense_features = (
        math.log1p(len(words)) / 10,
        1 - (len(set(pairwise(words))) + 1) / max(len(words), 1),
        1 - len(set(lines)) / len(lines) if lines else 0,
    )
    term_freqs = counts / max(len(terms), 1)
    return np.concatenate((range(_N_DENSE_FEATURES), columns)), np.concatenate(
        (dense_features, np.sqrt(term_freqs))
    )


def _featurize_batch(texts: pa.Array, n_features: int) -> pa.Array:
    offsets, *flat_arrays = extract_hashed_features(texts, n_features)
    columns, values = (
        pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
    )
    return pa.StructArray.from_arrays(
        [columns.cast(pa.list_(pa.int32())), values], ["columns", "values"]
    )


def _truncate_sample(sample: DataFrame, settings: ClassifierSettings) -> pa.Table:
    """Collect rows in sampling hash (`draw`) order, up to the row and feature value limits."""
    ordered_sizes = sample.select("draw", F.size("columns")).orderBy("draw")
    hashes, sizes = zip(*ordered_sizes.limit(settings.max_training_rows).collect())
    n_rows = np.searchsorted(
        np.cumsum(sizes), settings.max_training_values, side="right"
    )
    return sample.filter(F.col("draw") <= hashes[n_rows - 1]).toArrow().sort_by("draw")


def _score_batch(texts: pa.Array, model: OrdinalModel, min_grade: int) -> pa.Array:
    tail_probs = model.at_least(extract_hashed_features(texts, len(model.weights)))
    grade_index = np.searchsorted(model.grades, min_grade)
    tail = (
        tail_probs[:, grade_index]
        if grade_index < len(model.grades)
        else np.zeros(len(texts))
    )
    return pa.StructArray.from_arrays(
        [model.expected_grade(tail_probs), tail], ["expected", "tail"]
    )
