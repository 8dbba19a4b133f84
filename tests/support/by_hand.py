"""Pure Python reference implementations for verifying the Spark jobs."""

import math
from collections import Counter
from statistics import fmean, pvariance


def is_clean(row: dict, min_price: float = 10) -> bool:
    bounds = {
        "price": (min_price, 350),
        "longitude": (-74.25, -73.5),
        "latitude": (40.5, 41),
    }
    return all(
        row[c] is not None and low <= row[c] <= high
        for c, (low, high) in bounds.items()
    )


def expected_holdout_size(n_rows: int) -> int:
    return math.ceil(n_rows / 5)


def expected_quotas(sizes: Counter, sample_size: int) -> Counter:
    """Allocate stratum quotas by largest remainder, breaking ties by name with nulls first."""
    shares = {
        name: divmod(size * sample_size, sizes.total()) for name, size in sizes.items()
    }
    quotas = Counter({name: floor for name, (floor, _) in shares.items()})
    ranked_strata = sorted(
        shares, key=lambda name: (-shares[name][1], name is not None, name)
    )
    return quotas + Counter(ranked_strata[: sample_size - quotas.total()])


def compute_r2_and_mae(
    rows: list[dict], prediction_col: str = "prediction"
) -> tuple[float, float]:
    """Return R2 and mean absolute error over the rows with a non-null prediction."""
    scored = [row for row in rows if row[prediction_col] is not None]
    errors = [row[prediction_col] - row["price"] for row in scored]
    variance = pvariance(row["price"] for row in scored)
    return 1 - fmean(error**2 for error in errors) / variance, fmean(map(abs, errors))
