"""Tests that each data quality check fails only on the violations it targets."""

import math

import pytest

from nightrate.operators.checks import (
    all_passed,
    build_check_report,
    compute_check_metrics,
)
from nightrate.settings import CheckThresholds, CleaningRules
from tests.support.tables import listing, make_listings_df

RULES, LIMITS = CleaningRules(), CheckThresholds()
VALID_LISTINGS = [listing(listing_id) for listing_id in range(100)]


def get_failed_checks(df, baseline_df):
    report = build_check_report(
        compute_check_metrics(df, baseline_df, RULES, LIMITS), LIMITS
    )
    rows = report.collect()
    failed = {row["check_name"]: row["observed"] for row in rows if not row["passed"]}
    assert len(rows) == 6
    assert all_passed(report) == (not failed)
    return failed


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([*VALID_LISTINGS, listing(100, latitude=41.2, price=350.0)], {}),
        (VALID_LISTINGS[:50], {}),
        (VALID_LISTINGS + VALID_LISTINGS[:50], {}),
        (VALID_LISTINGS[:49], {"row_count": 0.49}),
        (
            [
                *VALID_LISTINGS,
                listing(100, longitude=None),
                listing(101, latitude=41.3),
            ],
            {"boundaries": 2},
        ),
        ([*VALID_LISTINGS, listing(100, price=math.nan)], {"price_range": 1}),
        ([*VALID_LISTINGS, listing(100, neighbourhood_group=None)], {"group_names": 1}),
        (
            [*VALID_LISTINGS, listing(100, neighbourhood_group="queens")],
            {"group_names": 1, "group_drift": math.inf},
        ),
        (
            [row for row in VALID_LISTINGS if row["neighbourhood_group"] != "Bronx"],
            {"group_names": 1, "group_drift": pytest.approx(math.log2(5 / 4))},
        ),
    ],
)
def test_reports_only_violated_checks(spark, rows, expected):
    assert (
        get_failed_checks(
            make_listings_df(spark, rows), make_listings_df(spark, VALID_LISTINGS)
        )
        == expected
    )


def test_reordered_columns_fail_column_names_check(spark):
    valid_df = make_listings_df(spark, VALID_LISTINGS)
    reordered_df = valid_df.select("name", "id", *valid_df.columns[2:])
    assert get_failed_checks(reordered_df, valid_df) == {"column_names": 2}


def test_missing_column_fails_only_dependent_checks(spark):
    valid_df = make_listings_df(spark, VALID_LISTINGS)
    assert get_failed_checks(valid_df.drop("price"), valid_df) == {
        "column_names": 7,
        "price_range": 100,
    }


def test_missing_baseline_or_thresholds_raise(spark):
    with pytest.raises(ValueError, match="baseline"):
        compute_check_metrics(
            make_listings_df(spark, VALID_LISTINGS), None, RULES, LIMITS
        )
    with pytest.raises(ValueError, match="drift limit"):
        CheckThresholds(kl_threshold=None)
    with pytest.raises(ValueError, match="price limits"):
        CleaningRules(max_price=None)
