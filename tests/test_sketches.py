"""Tests that approximate profiles stay within their error bounds relative to exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from nightrate.jobs.profiling.queries import (
    approx_distinct_profile,
    approx_quartiles,
    approx_top_terms,
)
from nightrate.schema import MEASURE_COLUMNS
from tests.support.compare import to_dicts, to_sorted_tuples
from tests.support.tables import delivery, write_tables


@pytest.fixture(scope="module")
def deliveries():
    """Return rows whose value and term cardinality is too high for any sketch to be exact."""
    rng = random.Random(3)
    return [
        delivery(
            i,
            week=i % 3,
            name=rng.choice([None, "", f"The w{int(rng.paretovariate(0.3))} rare{i}"]),
            host_id=rng.choice([1, i, None]),
            host_name=None,
            price=rng.choice([None, math.nan, math.inf, 100.0, rng.expovariate(0.01)]),
            latitude=rng.gauss(40.7, 0.1),
            availability_365=None,
        )
        for i in range(90_000)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, deliveries):
    base_dir = tmp_path_factory.mktemp("history")
    return write_tables(
        base_dir, listing_drops=deliveries, stop_words=[{"word": "the"}]
    )


def test_quartiles_are_within_rank_error(spark, data_dir, deliveries):
    result = {
        row.pop("column_name"): row
        for row in to_dicts(approx_quartiles(spark, data_dir))
    }
    assert tuple(result) == MEASURE_COLUMNS
    assert list(result.pop("availability_365").values()) == [
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    for column, stats in result.items():
        non_null = (row[column] for row in deliveries if row[column] is not None)
        values = sorted(filter(math.isfinite, non_null))
        assert stats["n_values"] == len(values)
        assert (stats["min_value"], stats["max_value"]) == (values[0], values[-1])
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert (
                bisect_left(values, stats[name]) <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                bisect_right(values, stats[name])
                >= (quantile - 0.001) * len(values) - 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir, deliveries):
    result = to_dicts(approx_distinct_profile(spark, data_dir))
    assert len(result) == 4 * 6
    for stats in result:
        rows = (
            row
            for row in deliveries
            if stats["period"] in ("all", str(row["drop_date"]))
        )
        values = [
            value for row in rows if (value := row[stats["column_name"]]) is not None
        ]
        assert stats["n_present"] == len(values)
        assert stats["n_distinct"] == pytest.approx(len(set(values)), rel=0.05)


def test_top_terms_include_all_frequent_terms(spark, data_dir, deliveries):
    exact = Counter(
        term for row in deliveries for term in (row["name"] or "").split()[1:]
    )
    approx = dict(to_sorted_tuples(approx_top_terms(spark, data_dir)))
    assert len(approx) == 50
    assert all(
        abs(count - exact[term]) <= exact.total() / 2000
        for term, count in approx.items()
    )
    max_omitted_count = max(
        count for term, count in exact.items() if term not in approx
    )
    assert (
        max_omitted_count <= min(exact[term] for term in approx) + exact.total() / 1000
    )


def test_top_terms_returns_requested_count_for_uniform_frequencies(spark, tmp_path):
    titles = [" ".join(f"w{row}_{word}" for word in range(1000)) for row in range(40)]
    data_dir = write_tables(
        tmp_path, listing_drops=[delivery(1, name=name) for name in titles]
    )
    assert [
        count for _, count in to_sorted_tuples(approx_top_terms(spark, data_dir))
    ] == [1] * 50


def test_profiles_handle_empty_input(spark, empty_data):
    assert {
        row["n_values"] for row in to_dicts(approx_quartiles(spark, empty_data))
    } == {0}
    distinct_df = approx_distinct_profile(spark, empty_data).drop("column_name")
    assert to_sorted_tuples(distinct_df) == [("all", 0, 0)] * 6
    assert approx_top_terms(spark, empty_data).isEmpty()
