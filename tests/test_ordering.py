"""Tests for running aggregates, as-of joins and exact quantiles over skewed groups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightrate.operators.ordering import (
    join_max_as_of,
    with_row_index,
    with_running_aggregates,
)
from nightrate.operators.quantiles import exact_quantiles
from tests.support.tables import make_df

GROUPS = ["hot"] * 6 + [None, "a", "b"]


def test_running_aggregates_match_python_reference(spark, either_size):
    rng = random.Random(1)
    rows = [(rng.choice(GROUPS), step, rng.randrange(-5, 50)) for step in range(500)]
    value_col = F.col("value")
    result = with_running_aggregates(
        make_df(spark, "name string, step int, value int", rng.sample(rows, len(rows))),
        ["name"],
        ["step"],
        sums={"so_far": value_col},
        maxima={"highest": value_col},
        totals={"total": value_col},
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        group_rows = [
            (step, value) for name, step, value in rows if name == row["name"]
        ]
        window_values = [value for step, value in group_rows if step <= row["step"]]
        assert (row["so_far"], row["highest"]) == (
            sum(window_values),
            max(window_values),
        )
        assert row["total"] == sum(value for _, value in group_rows)


def test_row_index_is_contiguous_across_custom_slices(spark):
    df = spark.range(-300, 300, 3).withColumn("name", F.lit(None).cast("string"))
    indexed_df = with_row_index(df, ["name"], ["id"], "position", F.shiftright("id", 4))
    assert [row["position"] for row in indexed_df.orderBy("id").collect()] == list(
        range(200)
    )


def test_as_of_join_returns_max_at_or_before_request_time(spark, either_size):
    requests = [(1, "a", 5), (2, "a", 10), (3, "a", 25), (4, "b", 99)]
    versions = [("a", 10, 7), ("a", 20, 3), ("a", 30, 9)]
    joined_df = join_max_as_of(
        make_df(spark, "request int, name string, time int", requests),
        make_df(spark, "name string, time int, version int", versions),
        ["name"],
        "time",
        "version",
        "request",
    )
    assert dict(joined_df.select("request", "version").collect()) == {
        1: None,
        2: 7,
        3: 7,
        4: None,
    }


def test_exact_quantiles_match_numpy(spark, either_size):
    rng = random.Random(2)
    values = [None, 0.0, 0.0, 0.0, *(rng.gauss(0, 9) for _ in range(40))]
    rows = [(rng.choice(GROUPS), rng.choice(values)) for _ in range(400)]
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 2.0), ("no values", None)]
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    df = make_df(spark, "name string, x double", rows)
    result = exact_quantiles(df, ["name"], F.col("x"), probabilities).collect()

    assert {row["name"] for row in result} == {*GROUPS, "single", "pair"}
    for name, n_values, *quantiles in result:
        group_values = [
            value for group, value in rows if group == name and value is not None
        ]
        assert n_values == len(group_values)
        assert quantiles == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )
