"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the fixed-size subset of a group's vectors with the
smallest covariance determinant, which makes it robust to outliers. Fitting follows FAST-MCD
(Rousseeuw and Van Driessen, 1999): multiple initial estimates are evaluated on a subsample, and the
best is refined with concentration steps (C-steps) on all vectors until the determinant stops
decreasing. Each C-step is a single scan that aggregates partial sums, so no group is ever collected
in full and the estimates remain in a DataFrame.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.joins import compute_salt, salted_left_join
from nightrate.llm.runtime import ddl_to_arrow_type, ship_package
from nightrate.storage.scratch import MaterializedResult, materialize_with_stats

_ESTIMATE_SCHEMA = (
    "group long, center array<double>, whitening array<double>, log_det double"
)
# Squared distances are binned on a log scale to find each group's support cutoff.
_BINS_PER_DOUBLING = 32


@dataclass(frozen=True)
class McdSettings:
    """Configuration for MCD estimation."""

    # Fraction of each group used for the estimate; the rest may be outliers.
    support: float = 0.75
    # Regularisation added to every variance, because a feature may be constant across the support.
    ridge: float = 1.0
    # Groups with fewer vectors than this get no estimate.
    min_group_size: int = 50
    n_starts: int = 20
    start_sample: int = 1500
    # C-steps stop once no group's log determinant decreases by more than this.
    tolerance: float = 0.01
    # Use a broadcast join for up to this many groups, and a salted join otherwise.
    max_broadcast_groups: int = 20_000

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1:
            raise ValueError("support must be at least 0.5 and below 1")
        if min(self.ridge, self.tolerance, self.min_group_size, self.start_sample) <= 0:
            raise ValueError(
                "ridge, tolerance, min_group_size and start_sample must be positive"
            )


class McdEstimate(NamedTuple):
    """An MCD fit. The lower triangular `whitening` decorrelates and standardises deviations."""

    center: np.ndarray
    whitening: np.ndarray
    log_det: float


def fit_mcd(
    vectors: DataFrame, n_dims: int, settings: McdSettings = McdSettings()
) -> MaterializedResult:
    """Fit `center`, `whitening` and `log_det` for each `group` from its `vector` values.

    The input is scanned several times, so it should be materialized. `group` must be a long, and
    `vector` an array of `n_dims` finite doubles.
    """
    ship_package(vectors.sparkSession)
    estimates = _fit_initial_estimates(vectors, n_dims, settings)
    max_gain = math.inf
    while estimates.n_rows and max_gain > settings.tolerance:
        candidate_df = _run_concentration_step(vectors, estimates, n_dims, settings)
        current_df = estimates.rows.select(
            *candidate_df.columns, F.col("log_det").alias("before")
        )
        best_estimate = F.min(F.struct("log_det", "center", "whitening"))
        updated_df = (
            candidate_df.unionByName(current_df, allowMissingColumns=True)
            .groupBy("group")
            .agg(
                best_estimate.alias("best"),
                (F.max("before") - F.min("log_det")).alias("gain"),
            )
        )
        previous_estimates = estimates
        estimates = materialize_with_stats(updated_df.select("group", "best.*", "gain"))
        previous_estimates.discard()
        max_gain = estimates.rows.agg(F.max("gain")).first()[0]
    return estimates


def with_mahalanobis_distance(
    df: DataFrame,
    estimates: MaterializedResult,
    n_dims: int,
    settings: McdSettings = McdSettings(),
) -> DataFrame:
    """Add each `vector`'s squared Mahalanobis `distance`; null if its `group` has no estimate."""
    estimates_df = estimates.rows.select("group", "center", "whitening")
    deviations = [f"(vector[{j}] - center[{j}])" for j in range(n_dims)]
    whitened = [
        " + ".join(
            f"whitening[{i * n_dims + j}] * {deviations[j]}" for j in range(i + 1)
        )
        for i in range(n_dims)
    ]
    distance = F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))
    joined_df = _join_by_group(df, estimates_df, estimates.n_rows, settings)
    return joined_df.select(*df.columns, distance.alias("distance"))


@cache
def chi_squared_quantile(share: float, n_dims: int) -> float:
    """Return the chi-squared quantile at probability `share` with `n_dims` degrees of freedom."""
    low, high = 0.0, 4.0 * n_dims + 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, n_dims) < share
            else (low, middle)
        )
    return high


def fast_mcd(sample: np.ndarray, settings: McdSettings) -> McdEstimate:
    """Run FAST-MCD on an in-memory sample. The result does not depend on row order."""
    sample = sample[np.lexsort(sample.T)]
    n_rows, n_dims = sample.shape
    n_support = math.ceil(settings.support * n_rows)

    def fit_subset(subset: np.ndarray) -> McdEstimate:
        return _estimate_from_moments(
            subset.mean(axis=0), subset.T @ subset / len(subset), settings
        )

    def run_c_step(estimate: McdEstimate) -> McdEstimate:
        distances = np.square((sample - estimate.center) @ estimate.whitening.T).sum(
            axis=1
        )
        return fit_subset(sample[np.argsort(distances, kind="stable")[:n_support]])

    def run_until_converged(estimate: McdEstimate) -> McdEstimate:
        while (next_estimate := run_c_step(estimate)).log_det < estimate.log_det - 1e-9:
            estimate = next_estimate
        return estimate

    subset_indices = np.random.default_rng(0).integers(
        n_rows, size=(settings.n_starts, n_dims + 1)
    )
    initial_estimates = [
        McdEstimate(np.median(sample, axis=0), np.eye(n_dims), 0.0),
        *map(fit_subset, sample[subset_indices]),
    ]
    top_candidates = sorted(
        (run_c_step(run_c_step(initial)) for initial in initial_estimates),
        key=lambda e: e.log_det,
    )[:3]
    return min(map(run_until_converged, top_candidates), key=lambda e: e.log_det)


def _fit_initial_estimates(
    vectors: DataFrame, n_dims: int, settings: McdSettings
) -> MaterializedResult:
    """Fit each group's initial estimate on about `start_sample` vectors, or all if it has fewer."""
    group_sizes = materialize_with_stats(
        vectors.groupBy("group")
        .count()
        .filter(F.col("count") >= settings.min_group_size)
    )
    hash_bucket = F.pmod(F.xxhash64("vector", F.lit("start")), F.col("count"))
    joined_df = _join_by_group(vectors, group_sizes.rows, group_sizes.n_rows, settings)
    sample_df = joined_df.filter(hash_bucket < settings.start_sample)
    schema = pa.schema(ddl_to_arrow_type(_ESTIMATE_SCHEMA))

    def fit_group(group_rows: pa.Table) -> pa.Table:
        return _estimate_to_row(
            group_rows,
            fast_mcd(_to_matrix(group_rows["vector"], n_dims), settings),
            schema,
        )

    initial_estimates = materialize_with_stats(
        sample_df.groupBy("group").applyInArrow(fit_group, _ESTIMATE_SCHEMA)
    )
    group_sizes.discard()
    return initial_estimates


def _run_concentration_step(
    vectors: DataFrame,
    estimates: MaterializedResult,
    n_dims: int,
    settings: McdSettings,
) -> DataFrame:
    """Run one C-step on all vectors: refit on the support fraction nearest the current estimate."""
    tril_indices = np.tril_indices(n_dims)
    moment_terms = [
        "1D",
        *(f"vector[{i}]" for i in range(n_dims)),
        *(f"vector[{i}] * vector[{j}]" for i, j in zip(*tril_indices)),
    ]
    sums = F.expr(f"array({', '.join(f'sum({term})' for term in moment_terms)})")
    bin_index: Column = F.floor(F.log2(F.col("distance") + 1e-3) * _BINS_PER_DOUBLING)
    binned_df = (
        with_mahalanobis_distance(vectors, estimates, n_dims, settings)
        .groupBy("group", bin_index.alias("bin"))
        .agg(sums.alias("sums"), F.count("distance").alias("n_measured"))
        .filter("n_measured > 0")
    )
    schema = pa.schema(ddl_to_arrow_type(_ESTIMATE_SCHEMA))

    def fit_from_bins(bins: pa.Table) -> pa.Table:
        bin_sums = _to_matrix(bins.sort_by("bin")["sums"], len(moment_terms))
        bin_counts = bin_sums[:, 0]
        n_support = math.ceil(settings.support * bin_counts.sum())
        # The bin containing the support cutoff gets a fractional weight.
        weights = np.clip(
            (n_support - (np.cumsum(bin_counts) - bin_counts)) / bin_counts, 0, 1
        )
        means = weights @ bin_sums / n_support
        second_moments = np.zeros((n_dims, n_dims))
        second_moments[tril_indices] = second_moments.T[tril_indices] = means[
            1 + n_dims :
        ]
        return _estimate_to_row(
            bins,
            _estimate_from_moments(means[1 : 1 + n_dims], second_moments, settings),
            schema,
        )

    return binned_df.groupBy("group").applyInArrow(fit_from_bins, _ESTIMATE_SCHEMA)


def _estimate_from_moments(
    center: np.ndarray, second_moments: np.ndarray, settings: McdSettings
) -> McdEstimate:
    n_dims = len(center)
    covariance = _consistency_factor(settings.support, n_dims) * (
        second_moments - np.outer(center, center)
    )
    cholesky_factor = np.linalg.cholesky(covariance + settings.ridge * np.eye(n_dims))
    return McdEstimate(
        center,
        np.linalg.inv(cholesky_factor),
        2 * float(np.log(cholesky_factor.diagonal()).sum()),
    )


@cache
def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the covariance correction for a Gaussian trimmed to its central `support` fraction."""
    return support / _chi_squared_cdf(chi_squared_quantile(support, n_dims), n_dims + 2)


def _chi_squared_cdf(value: float, n_dims: int) -> float:
    shape, half_value = n_dims / 2, value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    for k in count(1):
        term *= half_value / (shape + k)
        if total + term == total:
            return total
        total += term


def _join_by_group(
    df: DataFrame, lookup_df: DataFrame, n_groups: int, settings: McdSettings
) -> DataFrame:
    if n_groups <= settings.max_broadcast_groups:
        return df.join(F.broadcast(lookup_df), "group", "left")
    return salted_left_join(df, lookup_df, "group", compute_salt(*df.columns))


def _to_matrix(list_array: pa.ChunkedArray, n_cols: int) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(-1, n_cols)


def _estimate_to_row(
    group_rows: pa.Table, estimate: McdEstimate, schema: pa.Schema
) -> pa.Table:
    values = [estimate.center], [estimate.whitening.ravel()], [estimate.log_det]
    return pa.table([group_rows["group"][:1], *values], schema)
