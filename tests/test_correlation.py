"""Tests that correlations match a reference on edge cases and don't explode rows per column pair."""

import math
import random
import re
import statistics
from itertools import combinations

import pytest

from nightrate.operators.correlation import compute_correlations
from tests.support.tables import make_df


def table(spark, columns):
    ddl = ", ".join(f"{name} double" for name in columns)
    return make_df(spark, ddl, zip(*columns.values(), strict=True))


def collect_correlations(spark, columns):
    return {
        row[:2]: row[2:]
        for row in compute_correlations(table(spark, columns), [*columns]).collect()
    }


def reference_correlations(left, right):
    pairs = zip(left, right, strict=True)
    finite_pairs = [
        pair for pair in pairs if all(x is not None and math.isfinite(x) for x in pair)
    ]
    a = [x for x, _ in finite_pairs]
    b = [y for _, y in finite_pairs]
    if len(set(a)) < 2 or len(set(b)) < 2:
        return len(finite_pairs), None, None
    return (
        len(finite_pairs),
        statistics.correlation(a, b),
        statistics.correlation(a, b, method="ranked"),
    )


def test_matches_reference_with_nulls_ties_duplicates_and_constants(spark, either_size):
    rng = random.Random(1)
    with_missing = [
        rng.choice([None, math.nan, -math.inf, -0.0, 0.0, 2.5, 7.0]) for _ in range(60)
    ]
    base_columns = {
        "gappy": with_missing,
        "plain": [rng.random() for _ in with_missing],
        "tied": [rng.choice([None, 1.0, 2.0, 3.0]) for _ in with_missing],
        "constant": [0.1 for _ in with_missing],
        "constant_beside_gappy": [1e100 if x is None else 0.1 for x in with_missing],
        "lonely": [1.0, *[None] * 59],
        "absent": [None for _ in with_missing],
    }
    columns = {name: values + values[40:] for name, values in base_columns.items()}
    assert collect_correlations(spark, columns) == {
        (a, b): pytest.approx(reference_correlations(columns[a], columns[b]), abs=1e-12)
        for a, b in combinations(columns, 2)
    }


@pytest.mark.parametrize("values", [[], [1.0]])
def test_correlation_is_null_with_fewer_than_two_rows(spark, values):
    assert collect_correlations(spark, {"a": values, "b": values}) == {
        ("a", "b"): (len(values), None, None)
    }


def test_correlation_is_numerically_stable_with_large_offset(spark):
    near_zero = [n / 20_000 for n in range(20_000)]
    columns = {"near": near_zero, "far": [1e12 + x for x in near_zero]}
    assert collect_correlations(spark, columns) == {
        ("near", "far"): pytest.approx((20_000, 1, 1), abs=1e-6)
    }


def test_returns_only_spearman_when_squares_overflow(spark):
    columns = {"plain": [1.0, 2.0, 3.0], "huge": [1.0, 2.0, 1e160]}
    assert collect_correlations(spark, columns) == {
        ("plain", "huge"): pytest.approx((3, None, 1))
    }


def test_aggregates_before_exploding_column_pairs(spark, capsys):
    columns = {"a": [1.0, 2.0], "b": [2.0, 1.0], "c": [3.0, 5.0]}
    compute_correlations(table(spark, columns), [*columns]).explain()
    plan_nodes = re.findall(r"- (Generate|HashAggregate)\b", capsys.readouterr().out)
    assert plan_nodes == ["Generate", "HashAggregate", "HashAggregate"]
