"""A small test dataset in which nearly every row is an edge case.

All of the data, including the malformed files and JSON, is synthetic.
"""

import csv
import io
import math
import random
from itertools import cycle

from nightrate.schema import LISTING_COLUMNS
from tests.support.tables import GROUPS, delivery, listing, make_timestamp

NAN, INF = math.nan, math.inf
HEADER = ",".join(LISTING_COLUMNS)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    "queens",
    "Queens ",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "🌿",
]
_VALUES_BY_COLUMN = {
    "name": [
        *_EDGE_CASE_STRINGS,
        "  ",
        "the of and",
        "Cozy ROOM, cozy room; COZY",
        'The "loft",\nwith a view\\',
        '\\" tab\there',
        "SCHÖNE Größe ΟΔΟΣ İSTANBUL 安静 房间",
        "cafe\N{COMBINING ACUTE ACCENT}s café a_1 x 42 ²³",
        "#1 sunny loft " * 900 + "end",
    ],
    "host_id": [None, 1, 1, 1, 2, 3, 2**40],
    "host_name": [None, "None", " Example ", "Example"],
    "neighbourhood_group": GROUPS * 4 + _EDGE_CASE_STRINGS,
    "neighbourhood": ["Old Town", "Harbour", "Hill", *_EDGE_CASE_STRINGS],
    "latitude": [40.7] * 12 + [40.5, 41.0, 41.1, 41.2, 41.21, 40.49, 0.0, NAN, None],
    "longitude": [-73.9] * 12 + [-74.25, -73.5, -73.49, -INF, NAN, None],
    "room_type": ["Own room", "Whole home", "Shared bunk"] * 4 + _EDGE_CASE_STRINGS,
    "price": [10.0, 350.0, 49.99, 50.0, 0.1 + 0.2 + 80, 120.0, 200.0] * 3
    + [9.99, 350.01, 999.99, 1000.0, 0.0, -5.0, INF, NAN, None],
    "minimum_nights": [None, 0, 1, 2, 3, 2**31 - 1],
    "number_of_reviews": [None, 0, 1, 4, 9, 30],
    "last_review": [
        *(
            "2024-06-01",
            "2024-02-29",
            "2023-02-29",
            "2009-12-31",
            "1582-10-10",
            "0000-01-01",
        ),
        *(
            "2024-6-1",
            " 2024-06-02",
            "2024-06-03\n",
            "2024-06-04T10",
            "unknown",
            "",
            None,
        ),
    ],
    "reviews_per_month": [None, NAN, INF, 0.5, 1e-7, 2.25, 1 / 3],
    "calculated_host_listings_count": [None, 1, 1, 300],
    "availability_365": [None, 0, 1, 365],
}


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "listings": [
            listing(listing_id, **_random_values(rng)) for listing_id in range(300)
        ],
        "listing_drops": _make_deliveries(rng),
        "upload_files": _make_uploads(rng),
        "dataset_versions": _catalog(),
        "training_runs": _runs(rng),
        "run_metrics": _metrics(rng),
        "model_versions": _make_model_versions(rng),
        "prediction_log": _make_prediction_log(rng),
        "holdout_rows": _make_holdout_rows(),
        "prediction_files": [
            {"batch_id": batch_id, "written_at": make_timestamp(), "file_text": text}
            for batch_id, text in enumerate(_PREDICTION_TEXTS)
        ],
        "stop_words": [{"word": word} for word in ("the", "of", "and", "with", "Loft")],
    }


def to_csv_text(rows, columns=LISTING_COLUMNS, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _random_values(rng) -> dict:
    return {column: rng.choice(values) for column, values in _VALUES_BY_COLUMN.items()}


def _make_deliveries(rng) -> list[dict]:
    # Arrival times near day, week and daylight saving boundaries; id 5 is a hot key.
    hours = [0, 7.5, 23.9999, 24, 167.9999, 168, 400, 1490.5]
    keys = {
        (rng.randrange(200, 380), rng.randrange(3), rng.choice(hours))
        for _ in range(400)
    }
    keys |= {(5, week, hour / 4) for week in range(3) for hour in range(70)}
    rows = [delivery(*key, **_random_values(rng)) for key in sorted(keys)]
    rows += rng.choices(rows, k=60) + [rows[0]] * 40
    rows += [delivery(listing_id, week=4) for listing_id in range(200)]
    rows += [
        delivery(listing_id, week=5, **dict.fromkeys(_VALUES_BY_COLUMN))
        for listing_id in range(3)
    ]
    unseen_values = {
        "room_type": "Tent",
        "neighbourhood_group": "Moon",
        "last_review": "2052-01-01",
    }
    rows.append(delivery(1, week=7, **unseen_values))
    return rows


def _make_uploads(rng) -> list[dict]:
    def random_listings(n_rows):
        return [
            listing(rng.randrange(50), **_random_values(rng)) for _ in range(n_rows)
        ]

    numbers = [
        "+5",
        "007",
        "1.0",
        "1e2",
        ".5",
        "5.",
        " 5",
        "5d",
        "1e999",
        "$120",
        "1,250",
        "-0",
    ]
    numbers += [
        "0x10",
        "Infinity",
        "٥",
        "5\n",
        str(2**31),
        str(2**63 - 1),
        str(2**63),
        "n/a",
    ]
    numeric_edge_cases = [
        listing(1, **{c: n}) for c in ("id", "price", "minimum_nights") for n in numbers
    ]
    line = to_csv_text([listing(1)]).splitlines()[1]
    texts = [
        to_csv_text(random_listings(40), lineterminator="\n"),
        BOM + "\r\n" + to_csv_text(random_listings(40), quoting=csv.QUOTE_ALL).rstrip(),
        to_csv_text(numeric_edge_cases),
        f'{HEADER}\n\n{line}\r\n\r\n{HEADER}\n{line},\n1,2\n \n""\n{"," * 15}\n{line}',
        to_csv_text(random_listings(20), LISTING_COLUMNS[::-1]),
        'price,"a,\nb",latitude,longitude,,"a,\nb"\n20,x"y,40.7,-73.9,,1\n20,,40.7,-73.9\n',
        to_csv_text(random_listings(5), [*LISTING_COLUMNS, "price"]),
        to_csv_text(random_listings(5)).replace("price", " Price", 1),
        HEADER,
        BOM,
        "\n\r\n",
        "",
        None,
    ]
    files = [("export.csv", text) for text in texts]
    files += [(name, texts[0]) for name in ("a.CSV", "a.csv.log", "csv", ".csv")]
    artifact_ids = [1, 1, 2, 3, 3, 4, 5, 6, 7, 8, 8, 9, 9, 10, 10, 1, 5]
    return [
        dict(
            file_id=n,
            artifact_id=artifact_id,
            file_name=name,
            uploaded_at=make_timestamp(),
            file_text=text,
        )
        for n, (artifact_id, (name, text)) in enumerate(
            zip(artifact_ids, files, strict=True)
        )
    ]


def _catalog() -> list[dict]:
    entries = [
        (artifact_id, f"raw{artifact_id}", 10, "raw_data", None, 0)
        for artifact_id in range(1, 12)
    ]
    entries += [
        (12, "raw1", 9, "raw_data", None, 1),
        (13, "raw2", 11, "clean_data", 2, 1),
    ]
    # A lineage chain of 70 versions whose numbers are not in chronological order.
    entries += [(100, "chain", 0, "clean_data", 1, 0)]
    entries += [
        (100 + n, "chain", n * 13 % 70, "split_data", 99 + n, n // 2)
        for n in range(1, 70)
    ]
    # A missing parent, a self-reference, and cycles of length three and two, some with descendants.
    parents = {
        20: 999,
        21: 20,
        22: 22,
        23: 22,
        24: 25,
        25: 26,
        26: 24,
        27: 26,
        28: 29,
        29: 28,
    }
    entries += [
        (child, "", child, "test_data", parent, 3) for child, parent in parents.items()
    ]
    columns = ("artifact_id", "dataset_name", "version_no", "kind", "parent_id")
    return [
        {**dict(zip(columns, entry)), "created_at": make_timestamp(entry[5])}
        for entry in entries
    ]


def _runs(rng) -> list[dict]:
    choices = {
        "steps": [
            None,
            "all",
            "ALL",
            "",
            "segregate,download,download",
            " download,tune,all",
        ],
        "input_tag": [
            *(
                "chain",
                "chain:latest",
                "chain:v13",
                "chain:v0013",
                "chain:v0",
                "chain:v00",
                None,
            ),
            *(
                "chain:",
                "chain:v",
                "chain:V1",
                "chain:v1:x",
                "chain:v13\n",
                "chain:v" + "9" * 30,
            ),
            *("Chain:latest", ":v21", "", "raw1:latest"),
        ],
        "stratify_by": [None, "none", "NoNe", " none", "room_type"],
        "rf_config": [
            '{"n_estimators": 100, "max_depth": "15", "max_features": "0.5"}',
            '{"n_estimators": 100.0, "max_depth": 2147483648, "max_features": "sqrt"}',
            '{"n_estimators": -3, "max_depth": null, "max_features": 1}',
            '{"x": {"n_estimators": 5}, "MAX_DEPTH": 4, "max_features": 1e-1}',
            '{"n_estimators": true, "max_depth": [3], "max_features": " 1"}',
            '{"n_estimators": 100, "max_de',
            '{"n_estimators": 100} trailing',
            "{'n_estimators': 100}",
            '[{"n_estimators": 100}]',
            "",
            None,
        ],
        "artifact_paths": [
            None,
            [],
            [None, "log"],
            ["log", "random_forest_model_b", "random_forest_model_a"],
            ["randomXforestXmodelXa"],
            [None, "random_forest_model_"],
            ["random_forest_model_c"],
        ],
        "handoff_json": [
            *(
                f'{{"model_uri": "models:/{model_ref}"}}'
                for model_ref in (
                    "m0/3",
                    "m0/003",
                    "m0/0",
                    "m1/latest",
                    "m1/Latest",
                    "m2/None",
                )
            ),
            '{"model_uri": "models:/a/b/Production", "MODEL_URI": "models:/m0/1"}',
            '{"model_uri": "", "MODEL_URI": "models:/m0/99999999999999999999"}',
            '{"model_uri": 5, "MODEL_URI": "models:\\/m1\\/Archived"}',
            '{"model_uri": {"a": 1}, "Model_Uri": "models:/m0/1"}',
            '{"model_uri": "runs:/m0/1"}',
            '{"model_uri": "models:/m0"}',
            '{"model_uri": "models:/m0/1"} x',
            '{"model_uri": "models:/m0/1", ',
            '[{"model_uri": "models:/m0/1"}]',
            '{"model_uri": null}',
            "null",
            "",
            None,
        ],
    }
    values = {column: cycle(options) for column, options in choices.items()}
    return [
        {
            "run_id": f"r{run_index}",
            "model_name": "a/b" if run_index % 3 == 0 else f"m{run_index % 40}",
            "started_at": make_timestamp(rng.choice([-1, 0, 3, 10, 20, 1490.5])),
            "run_status": rng.choice(["FINISHED"] * 4 + ["finished", "FAILED"]),
            **{column: next(options) for column, options in values.items()},
        }
        for run_index in range(150)
    ]


def _metrics(rng) -> list[dict]:
    values = {
        "r2": [0.5, 0.5, 0.7, 0.7, 0.4999999999999999, NAN, -INF],
        "mae": [40.0, 40.0, 20.0, 20.0, 40.00000000000001, NAN, INF],
        "rmse": [30.0, NAN],
        "MAE": [1.0],
    }
    return [
        {
            "run_id": f"r{rng.randrange(160)}",
            "metric_name": name,
            "metric_value": rng.choice(values[name]),
            "logged_at": make_timestamp(rng.randrange(3)),
        }
        for name in rng.choices(list(values), [4, 4, 1, 1], k=900)
    ]


def _make_model_versions(rng) -> list[dict]:
    stages = [
        "None",
        "Staging",
        "Production",
        "Production",
        "Archived",
        "production",
        "7",
    ]
    return [
        {
            "model_name": name,
            "model_version": version,
            "run_id": rng.choice(
                [None, *(f"r{model_index + 40 * n}" for n in range(3))]
            ),
            "stage": rng.choice(stages),
            "created_at": make_timestamp(),
        }
        for model_index, name in enumerate([*(f"m{n}" for n in range(32)), "a/b"])
        for version in rng.sample(range(1, 12), 6)
    ]


def _make_prediction_log(rng) -> list[dict]:
    def make_entry(model_index, listing_id, prediction):
        return {
            "id": listing_id,
            "model_name": f"m{model_index}",
            "model_version": rng.randrange(1, 12),
            "prediction": prediction,
            "scored_at": make_timestamp(rng.choice([0, 23.9999, 24, 30])),
        }

    predictions = [80.0, 100.0, 120.0, 140.0, -3.5, None, NAN, INF, -INF]
    rows = [
        make_entry(
            rng.randrange(6), rng.choice([*range(12), 999]), rng.choice(predictions)
        )
        for _ in range(1500)
    ]
    rows += [
        make_entry(30, 1, None),
        make_entry(31, 999, 5.0),
        *(make_entry(29, n, 90.0) for n in range(8)),
    ]
    return rows + rows[:50]


_PREDICTION_TEXTS = [
    '{"predictions": [10, 20.5, 3e1]}',
    '\n {"other": 1, "predictions": [[10], [ 20 ], 30]}\t\n',
    '{"predictions": [90, 90, 90]}',
    '{"predictions": [10, null, "30", true, [], [1, 2], [[3]], {"a": 1}, NaN, [null]]}',
    '{"predictions": [10, NaN, 30]}',
    '{"predictions": []}',
    '{"predictions": 5}',
    '{"predictions": {"a": 5}}',
    '{"predictions": "[10, 20, 30]"}',
    '{"Predictions": [10, 20, 30]}',
    '[{"predictions": [10, 20, 30]}]',
    "[10, 20, 30]",
    "12.5",
    '{"predictions": [10, 20',
    '{\n"x": 1\n10,\n 20\n',
    "predictions\n10\n20\n30\n",
    BOM + 'row,"predictions",predictions\r\n0,"10",1\r\n\r\n1,20,1,9\r\n2,30\r\n',
    "row,predictions\n0,10\n1\n2,nan",
    '0\n10\n""\ninf',
    "9.5\n10\n20\n30",
    "a,b\n1,2\n3,4\n5,6",
    "predictions",
    " \n\t",
    "",
    None,
    *["predictions\n10\n20\n30"] * 3,
]


def _make_holdout_rows() -> list[dict]:
    last_batch = len(_PREDICTION_TEXTS) - 1
    prices = {batch: [10.0, 20.0, 30.0] for batch in (*range(last_batch - 2), 99)}
    prices |= {last_batch - 2: [20.0, 20.0, 20.0], last_batch - 1: [10.0, None, NAN]}
    return [
        {"batch_id": batch, "row_no": row_no, "id": row_no, "price": price}
        for batch, batch_prices in prices.items()
        for row_no, price in zip((-4, 2, 10), batch_prices)
    ]
