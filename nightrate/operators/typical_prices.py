"""Median prices of comparable listings, and price profiles of hosts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.numbers import finite_or_null
from nightrate.operators.cleaning import in_price_range
from nightrate.operators.groups import (
    broadcast_if_small,
    join_null_safe,
    get_mode_per_group,
)
from nightrate.operators.quantiles import exact_quantiles
from nightrate.settings import CleaningRules
from nightrate.storage.scratch import materialize, materialize_with_stats

# Columns that comparable listings must match on, from most specific to the global fallback.
SIMILARITY_LEVELS = {
    "neighbourhood": ("neighbourhood", "room_type"),
    "room_type": ("room_type",),
    "all": (),
}


def with_median_price(
    listings: DataFrame,
    reference_listings: DataFrame,
    levels: Mapping[str, Sequence[str]] = SIMILARITY_LEVELS,
) -> DataFrame:
    """Add the median price of `reference_listings` at the most specific level with a match.

    Null keys never match. `basis` is the similarity level used, and `n_similar` is the number of
    reference listings behind `typical_price`. Medians for all levels are computed in one pass.
    """
    join_keys = {
        level: F.array(F.lit(level), *columns) for level, columns in levels.items()
    }
    keyed_prices = reference_listings.select(
        F.explode(F.array(*join_keys.values())).alias("_like"), "price"
    )
    with_complete_keys = keyed_prices.filter(
        F.size(F.array_compact("_like")) == F.size("_like")
    )
    level_filters = {level: F.get("_like", 0) == level for level in join_keys}
    key_bytes = {
        level: F.when(in_level, F.octet_length(F.array_join("_like", "")))
        for level, in_level in level_filters.items()
    }
    medians = materialize_with_stats(
        exact_quantiles(
            with_complete_keys, ["_like"], F.col("price"), {"typical_price": 0.5}
        ),
        **{
            level: F.array(F.count(size), F.sum(size))
            for level, size in key_bytes.items()
        },
    )
    match_struct = F.struct(
        F.get("_like", 0).alias("basis"), "n_values", "typical_price"
    )

    joined = listings
    for level, join_key in join_keys.items():
        level_medians = medians.rows.filter(level_filters[level]).select(
            "_like", match_struct.alias(f"_{level}")
        )
        if levels[level]:
            # Decide per level whether to broadcast, so a small level never shuffles the listings.
            n_rows, n_bytes = medians.figures[level]
            level_medians = broadcast_if_small(level_medians, n_rows, n_bytes or 0)
            joined = joined.withColumn("_like", join_key).join(
                level_medians, "_like", "left"
            )
        else:
            joined = joined.withColumn(
                f"_{level}", level_medians.drop("_like").scalar()
            )
    best_match = F.coalesce(*(f"_{level}" for level in join_keys))
    return joined.select(
        *listings.columns,
        F.coalesce(best_match["basis"], F.lit(list(join_keys)[-1])).alias("basis"),
        F.coalesce(best_match["n_values"], F.lit(0)).alias("n_similar"),
        best_match["typical_price"].alias("typical_price"),
    )


def build_price_profile(
    df: DataFrame, owner_col: str, rules: CleaningRules
) -> DataFrame:
    """Build a price profile for each owner, treating null as its own group.

    Includes row, listing and invalid price counts, the min, median and max price, and the most
    common room type. All statistics come from counts pre-aggregated in one scan, so skew (such as
    an agency with a third of the rows) causes no slowdown.
    """
    counts = materialize(_count_by_price_and_room_type(df, owner_col))
    n_rows = F.col("n_rows")
    totals = counts.groupBy(owner_col).agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum("n_listings").alias("n_listings"),
        F.sum(F.when(in_price_range(rules), 0).otherwise(n_rows)).alias("n_bad_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    medians = exact_quantiles(
        counts, [owner_col], F.col("price"), {"median_price": 0.5}, n_rows
    )
    room_type_modes = get_mode_per_group(
        counts, [owner_col], "room_type", "usual_room_type", n_rows
    )
    return join_null_safe(
        join_null_safe(totals, medians, [owner_col]), room_type_modes, [owner_col]
    ).select(
        owner_col,
        "n_rows",
        "n_listings",
        "n_bad_price",
        "min_price",
        "median_price",
        "max_price",
        "usual_room_type",
    )


def _count_by_price_and_room_type(df: DataFrame, owner_col: str) -> DataFrame:
    """Count `n_rows` per owner, finite price and room type, with `n_listings` on one row per owner."""
    group_cols = [owner_col, "price", "room_type"]
    rows = df.select(
        owner_col, "id", finite_or_null(F.col("price")).alias("price"), "room_type"
    )
    # The per-listing grouping set only deduplicates IDs, so it contributes zero to `n_rows`.
    grouped = rows.groupingSets([group_cols, [owner_col, "id"]], *group_cols, "id").agg(
        (F.count("*") * F.grouping("id")).alias("n_rows")
    )
    return grouped.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"), F.count("id").alias("n_listings")
    )
