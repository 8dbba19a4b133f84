"""Synthetic rental market data with learnable prices and a few edge-case rows."""

import math

from nightrate.settings import ForestSettings, Settings
from tests.support.tables import delivery, listing

ROOM_PRICES = {"Own room": 110.0, "Shared bunk": 30.0, "Whole home": 250.0}

# A forest that trains quickly but is still large enough to fit this simple dataset.
FAST_SETTINGS = Settings(forest=ForestSettings(n_trees=6, max_depth=5))

_EDGE_CASES = [
    {"room_type": None},
    {
        "name": None,
        "last_review": None,
        "minimum_nights": None,
        "reviews_per_month": math.nan,
    },
    {
        "name": 'The "loft",\nwith a view\\',
        "last_review": "soon",
        "reviews_per_month": math.inf,
    },
    {"price": None},
    {"price": math.nan},
    {"price": 9000.0},
    {"latitude": 41.1},
]


def make_listing_values(listing_id: int) -> dict:
    """Return listing values with a price based on room type and neighbourhood group, plus noise."""
    room_type = list(ROOM_PRICES)[listing_id % 3]
    values = {
        "room_type": room_type,
        "price": ROOM_PRICES[room_type] + 4 * (listing_id % 5) + listing_id % 7,
        "number_of_reviews": listing_id % 11,
        "last_review": f"2024-{listing_id % 12 + 1:02d}-15",
    }
    edge_case = (
        _EDGE_CASES[listing_id // 40 % len(_EDGE_CASES)]
        if listing_id % 40 == 39
        else {}
    )
    return values | edge_case


def listings() -> list[dict]:
    return [
        listing(listing_id, **make_listing_values(listing_id))
        for listing_id in range(400)
    ]


def make_deliveries() -> list[dict]:
    """Build three weeks of existing and new listings; the second has categories not in the snapshot."""
    rows = [
        delivery(n, week, **make_listing_values(n))
        for week in range(3)
        for n in range(300, 460)
    ]
    rows += [
        delivery(900, 1, room_type="Tent"),
        delivery(901, 1, neighbourhood_group="Moon"),
    ]
    redelivered = [
        delivery(n, 0, hours=300, **make_listing_values(n)) for n in range(300, 305)
    ]
    return rows + redelivered + rows[100:110]


def tables() -> dict[str, list[dict]]:
    return {
        "listings": listings(),
        "listing_drops": make_deliveries(),
        "stop_words": [{"word": "the"}],
    }
