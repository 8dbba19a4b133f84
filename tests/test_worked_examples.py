"""Small test cases with expected results calculated by hand, independently of the jobs' SQL."""

import math
from datetime import timedelta

import pytest

from nightrate.jobs.index import discover_jobs
from nightrate.schema import LISTING_COLUMNS
from tests.support.awkward import to_csv_text
from tests.support.compare import to_sorted_tuples
from tests.support.tables import (
    FIRST_MONDAY,
    delivery,
    listing,
    make_timestamp,
    write_tables,
)

WEEK_1, WEEK_2, WEEK_3, WEEK_4, WEEK_5 = (
    FIRST_MONDAY + timedelta(weeks=n) for n in range(5)
)
near = pytest.approx


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return sorted rows, optionally selecting columns."""

    def run_job(job_name, *columns, **tables):
        result_df = discover_jobs()[job_name](spark, write_tables(tmp_path, **tables))
        return to_sorted_tuples(result_df.select(*columns) if columns else result_df)

    return run_job


def records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def uploads(*files: tuple) -> list[dict]:
    rows = ((file_id, *file) for file_id, file in enumerate(files))
    return records("file_id artifact_id file_name file_text", *rows)


def logged(*rows: tuple) -> list[dict]:
    timestamped = ((*row[:-1], make_timestamp(row[-1])) for row in rows)
    return records("model_name model_version id prediction scored_at", *timestamped)


def catalog(*rows: tuple) -> list[dict]:
    timestamped = ((*row[:-1], make_timestamp(row[-1])) for row in rows)
    return records(
        "artifact_id dataset_name version_no kind parent_id created_at", *timestamped
    )


FIVE_GROUPS_CSV = to_csv_text(map(listing, range(5)))
HEADER = to_csv_text([])


def test_upload_check_report(run):
    files = uploads(
        (1, "good.csv", FIVE_GROUPS_CSV),
        (1, "notes.txt", "hello"),
        (2, "good.csv", FIVE_GROUPS_CSV),
        (2, "reordered.csv", to_csv_text([listing(1)], LISTING_COLUMNS[::-1])),
        (3, "data.CSV", FIVE_GROUPS_CSV),
        (4, "empty.csv", None),
        (5, "header.csv", HEADER),
        (6, "ragged.csv", FIVE_GROUPS_CSV + "too,short\n" * 6),
    )
    assert run("upload_check_report", upload_files=files) == [
        (1, 1, 1, 0, 0, 5, 5, True, True, 0.0, True),
        (2, 2, 0, 1, 0, 5, 5, False, True, 0.0, False),
        (3, 0, 1, 0, 0, 0, 0, False, False, None, False),
        (4, 1, 0, 1, 0, 0, 0, False, False, None, False),
        (5, 1, 0, 0, 0, 0, 0, True, False, None, False),
        (6, 1, 0, 0, 6, 11, 5, True, True, 0.0, False),
    ]


def test_csv_reject_report(run):
    rows = [
        listing(1, name="two\nlines"),
        listing(2, price="NA"),
        listing(3, minimum_nights=2**31),
    ]
    files = uploads(
        (1, "a.csv", to_csv_text(rows) + HEADER + "\n1,2\n"),
        (1, "a.txt", HEADER),
        (1, "b.csv", ""),
    )
    assert run("csv_reject_report", upload_files=files) == [
        (0, "read", 2, 1, 2),
        (1, "not_csv", None, None, None),
        (2, "bad_header", None, None, None),
    ]


def test_csv_header_check(run):
    invalid_header = ",".join(["x", *LISTING_COLUMNS[2:], "price", "Name", "x"])
    texts = ["\ufeff\n" + HEADER, ",".join(LISTING_COLUMNS[::-1]), invalid_header, None]
    assert run(
        "csv_header_check", upload_files=uploads(*((1, "a.csv", t) for t in texts))
    ) == [
        (0, 16, True, "", "", True),
        (1, 16, False, "", "", True),
        (2, 18, False, "id,name", "x,Name,x", False),
        (3, 0, False, ",".join(LISTING_COLUMNS), "", False),
    ]


def test_csv_type_inference(run):
    text = 'a,b,c,d,e\n+1,2,1e3, 4,\n"2",NA,9223372036854775808,5,null\nskipped\n'
    assert run("csv_type_inference", upload_files=uploads((1, "a.csv", text))) == [
        (0, 1, "a", "bigint", 0),
        (0, 2, "b", "double", 1),
        (0, 3, "c", "double", 0),
        (0, 4, "d", "string", 0),
        (0, 5, "e", "double", 2),
    ]


def test_listing_change_history(run):
    rows = [
        delivery(1, 0, price=1.0),
        *[delivery(1, 0, hours=900, price=math.nan)] * 2,
        delivery(1, 2, price=math.nan),
        delivery(1, 3, price=None, name="quiet room near the park"),
        delivery(1, 4, price=math.nan),
        delivery(2, 1),
    ]
    columns = ("id", "valid_from", "valid_to", "n_weeks", "changed_columns")
    assert run("listing_change_history", *columns, listing_drops=rows) == [
        (1, WEEK_1, WEEK_4, 2, []),
        (1, WEEK_4, WEEK_5, 1, ["name", "price"]),
        (1, WEEK_5, None, 1, ["name", "price"]),
        (2, WEEK_2, None, 1, []),
    ]


def test_column_correlations(run):
    values = [(1.0, 1), (2.0, 1), (6.0, 4), (math.inf, 2), (1.5, None)]
    rows = [delivery(n, price=p, minimum_nights=m) for n, (p, m) in enumerate(values)]
    pairs = {row[:2]: row[2:] for row in run("column_correlations", listing_drops=rows)}
    assert len(pairs) == 28
    assert pairs["price", "minimum_nights"] == (
        3,
        near(9 / math.sqrt(84)),
        near(math.sqrt(3) / 2),
    )
    assert pairs["latitude", "price"] == (4, None, None)


def test_category_counts(run):
    rooms = ["a", "B", "a", "", None]
    rows = [
        delivery(0, hours=n, room_type=r, neighbourhood=None)
        for n, r in enumerate(rooms)
    ]
    assert run("category_counts", listing_drops=rows) == [
        (WEEK_1, "neighbourhood_group", "Bronx", 5, 1.0, 1),
        (WEEK_1, "room_type", "", 1, 0.25, 1),
        (WEEK_1, "room_type", "B", 1, 0.25, 2),
        (WEEK_1, "room_type", "a", 2, 0.5, 3),
    ]


def test_host_price_profile(run):
    rows = [
        delivery(1, price=5.0, room_type="b"),
        delivery(1, week=1, price=350.0, room_type="a"),
        delivery(2, price=math.nan, room_type=None),
        delivery(3, host_id=None, price=None, room_type=None),
    ]
    assert run("host_price_profile", listing_drops=rows) == [
        (None, 1, 1, 1, None, None, None, None),
        (7, 3, 2, 2, 5.0, 177.5, 350.0, "a"),
    ]


def test_typical_price_baseline(run):
    rows = [
        listing(1, price=100.0),
        listing(2, price=200.0),
        listing(3, price=300.0, neighbourhood=None),
        listing(4, price=20.0, room_type=None),
        listing(5, price=9000.0, neighbourhood="Docks"),
    ]
    assert run("typical_price_baseline", listings=rows) == [
        (1, "neighbourhood", 2, 150.0),
        (2, "neighbourhood", 2, 150.0),
        (3, "room_type", 3, 200.0),
        (4, "all", 4, 150.0),
        (5, "room_type", 3, 200.0),
    ]


def test_weekly_check_report(run):
    rows = [delivery(n) for n in range(5)]
    rows += [
        delivery(5, latitude=41.1),
        delivery(10, latitude=None),
        delivery(15, price=0.0),
    ]
    rows += [delivery(1, week=1, price=None)]
    kl_divergence = 0.2 * math.log2(0.2 / 0.5) + 0.8 * math.log2(0.2 / 0.125)
    assert kl_divergence > 0.2
    assert run("weekly_check_report", listing_drops=rows) == [
        (WEEK_1, True, near(kl_divergence), 0.625, False, 1),
        (WEEK_2, False, None, 0.0, False, 0),
    ]


def test_weekly_drift_vs_reference(run):
    drops = [delivery(0), delivery(0, week=2), delivery(1, week=2)]
    rows = run(
        "weekly_drift_vs_reference",
        listings=[listing(0), listing(1)],
        listing_drops=drops,
    )
    assert len(rows) == 9
    assert [row[:2] + row[3:] for row in rows if row[2] == "neighbourhood_group"] == [
        (WEEK_1, "snapshot", near(1), 0, False, 0.5, True),
        (WEEK_3, "previous", math.inf, 1, False, 2.0, False),
        (WEEK_3, "snapshot", near(0), 0, True, 1.0, True),
    ]


def test_category_set_diff(run):
    rows = [delivery(n, week=1) for n in range(5)] + [delivery(n) for n in range(4)]
    rows += [delivery(8, neighbourhood_group="queens")]
    rows += [delivery(9, neighbourhood_group=None)] * 2
    assert run("category_set_diff", listing_drops=rows) == [
        (WEEK_1, None, "unexpected", 2),
        (WEEK_1, "Staten Island", "missing", 0),
        (WEEK_1, "queens", "unexpected", 1),
    ]


def test_range_violations(run):
    rows = [
        delivery(1, latitude=41.1, price=350.0),
        *[delivery(2, latitude=41.3, price=math.nan)] * 2,
        delivery(3, latitude=0.0, longitude=None, price=9.99),
    ]
    assert run(
        "range_violations", "id", "check_name", "reason", listing_drops=rows
    ) == [
        (2, "boundaries", "out_of_range"),
        (2, "price_range", "missing"),
        (3, "boundaries", "missing"),
        (3, "price_range", "out_of_range"),
    ]


def test_split_partition_audit(run):
    drops = [delivery(n, week) for n, week in [(1, 0), (1, 1), (2, 0), (2, 2), (9, 2)]]
    snapshot = list(map(listing, range(1, 5)))
    audit = run("split_partition_audit", listings=snapshot, listing_drops=drops)
    assert audit == [(4, 2, 2, 1, 2, 1, 1, False)]


def test_impute_constants(run):
    incomplete = listing(
        1, name=None, last_review=None, minimum_nights=None, latitude=math.nan
    )
    assert run(
        "impute_constants",
        listings=[incomplete, listing(2, name="NA", last_review="soon")],
    ) == [
        (1, "", "2010-01-01", 0.0, 5.0, 0.5, 1.0, 100.0, -73.9, 0.0),
        (2, "NA", "soon", 2.0, 5.0, 0.5, 1.0, 100.0, -73.9, 40.7),
    ]


def test_impute_median(run):
    nights = [1, 2, 5, 90, None]
    snapshot = [
        listing(n, minimum_nights=m, number_of_reviews=None)
        for n, m in enumerate(nights)
    ]
    drops = [
        delivery(1, minimum_nights=None, number_of_reviews=None),
        delivery(2, minimum_nights=7),
    ]
    assert run("impute_median", listings=snapshot, listing_drops=drops) == [
        (1, WEEK_1, 3.5, None),
        (2, WEEK_1, 7.0, 5.0),
    ]


def test_one_hot_ignore_unknown(run):
    snapshot = [
        listing(3, room_type=None),
        listing(1),
        listing(0, room_type="Tent", price=1.0),
    ]
    drops = [
        delivery(0, room_type="Tent"),
        delivery(3, room_type=None),
        delivery(4, neighbourhood_group=None),
    ]
    assert run("one_hot_ignore_unknown", listings=snapshot, listing_drops=drops) == [
        (0, WEEK_1, [0, 0], [0, 0]),
        (3, WEEK_1, [0, 1], [0, 1]),
        (4, WEEK_1, [0, 0], [1, 0]),
    ]


def test_name_term_stats(run):
    titles = ["The LOFT, a loft", "loft aa bb cc", "zz é_2", None]
    drops = [delivery(n, name=title) for n, title in enumerate(titles)]
    rare_term_idf = near(math.log(5 / 2) + 1)
    assert run(
        "name_term_stats", listing_drops=drops, stop_words=[{"word": "the"}]
    ) == [
        *[(term, 1, 1, rare_term_idf, True) for term in ("aa", "bb", "cc")],
        ("loft", 3, 2, near(math.log(5 / 3) + 1), True),
        ("zz", 1, 1, rare_term_idf, True),
        ("é_2", 1, 1, rare_term_idf, False),
    ]


def test_feature_matrix_apply(run):
    snapshot = [
        listing(n, name="sea view", room_type=room) for n, room in zip((0, 3, 8), "baa")
    ]
    drops = [
        *[delivery(0, name="sea sea sea view view view view", room_type="b")] * 2,
        delivery(1, name="new words", room_type=None, last_review="2024-06-11"),
        delivery(2, week=1, name="view", neighbourhood_group=None, last_review="never"),
    ]
    columns = (
        "id",
        "unseen",
        "room_code",
        "group_slots",
        "review_days",
        "tfidf_1",
        "tfidf_2",
    )
    assert run(
        "feature_matrix_apply", *columns, listings=snapshot, listing_drops=drops
    ) == [
        (0, False, 1, [1, 0], 10, near(0.6), near(0.8)),
        (1, True, None, None, 0, 0.0, 0.0),
        (2, True, None, [0, 1], 0, 0.0, 1.0),
    ]


def test_derived_review_features(run):
    rows = [
        listing(1),
        listing(2, reviews_per_month=math.nan, availability_365=0),
        listing(3, reviews_per_month=None, availability_365=None),
    ]
    columns = ("id", "reviews_per_year", "is_available")
    features = run("derived_review_features", *columns, listings=rows)
    assert features == [(1, 6.0, True), (2, 0.0, False), (3, 0.0, False)]


def test_error_by_segment(run):
    prediction_log = logged(
        ("m", 1, 0, 500.0, 1),
        ("m", 1, 0, 103.0, 2),
        ("m", 1, 0, 90.0, 2),
        ("m", 1, 0, math.nan, 3),
        ("m", 1, 5, 196.0, 1),
        ("m", 1, 1, 50.0, 1),
        ("m", 2, 0, 0.0, 1),
    )
    assert run(
        "error_by_segment",
        listings=[listing(0), listing(5, price=200.0), listing(1, price=351.0)],
        model_versions=records(
            "model_name model_version stage", ("m", 1, "Production")
        ),
        prediction_log=prediction_log,
    ) == [("Bronx", "Own room", 2, 150.0, 149.5, 3.5, near(math.sqrt(12.5)))]


def test_staging_vs_production(run):
    versions = records(
        "model_name model_version stage",
        *[("m", 1, "Production"), ("m", 2, "Staging"), ("m", 3, "Staging")],
        *[("idle", 1, "Production"), ("idle", 2, "Staging"), ("lone", 1, "Staging")],
    )
    prediction_log = logged(
        *[("m", 1, 1, 110.0, 1), ("m", 1, 2, 95.0, 1), ("m", 1, 3, 0.0, 1)],
        *[("m", 3, 1, 101.0, 1), ("m", 3, 2, 105.0, 1), ("m", 2, 3, 100.0, 1)],
    )
    tables = {"listings": list(map(listing, (1, 2, 3))), "model_versions": versions}
    assert run("staging_vs_production", prediction_log=prediction_log, **tables) == [
        ("idle", 2, 1, 0, None, None, 0),
        ("m", 3, 1, 2, 3.0, 7.5, 1),
    ]


def test_prediction_files_with_malformed_elements(run):
    texts = [
        '{"predictions": [1, {"a": 1, "a": 2}, [ 3.5 ]], "x": {"b": 1, "b": 2}}',
        '{"predictions": ["1", "a\\"],", [1, 2], null, 2e0]}',
        '{"predictions": "[1, 2, 3]"}',
    ]
    tables = {
        "prediction_files": records("batch_id file_text", *enumerate(texts)),
        "holdout_rows": records(
            "batch_id row_no price", *((n // 3, n, 1.0) for n in range(9))
        ),
    }
    predictions = run(
        "prediction_file_read", "batch_id", "row_no", "prediction", **tables
    )
    assert [row[2] for row in predictions] == [
        1.0,
        None,
        3.5,
        None,
        None,
        None,
        None,
        2.0,
    ]
    statuses = run("prediction_file_gate", "batch_id", "status", **tables)
    assert statuses == [(0, "bad_values"), (1, "count_mismatch"), (2, "bad_format")]


def test_resolve_gate_model(run):
    handoffs = {
        "a": '{"model_uri": "models:/m/3", "x": {"a": 1, "a": 2}}',
        "b": '{"model_uri": {"a": 1, "a": 2}, "MODEL_URI": "models:/m/latest"}',
        "c": '{"model_uri": "", "inner": {"model_uri": "models:/m/3"}}',
        "d": '{"model_uri": "models:/m/3"',
        "e": '{"model_uri": "models:/m/staging"}',
    }
    runs = [
        {"run_id": run_id, "model_name": "m", "handoff_json": h}
        for run_id, h in handoffs.items()
    ]
    versions = [("m", 3, "Staging"), ("m", 9, "Staging"), ("m", 10, "None")]
    tables = {"model_versions": records("model_name model_version stage", *versions)}
    assert run("resolve_gate_model", training_runs=runs, **tables) == [
        ("a", "models:/m/3", False, 3, "Staging"),
        ("b", "models:/m/latest", False, 10, "None"),
        ("c", "models:/m/Staging", True, 9, "Staging"),
        ("d", "models:/m/Staging", True, 9, "Staging"),
        ("e", "models:/m/staging", False, None, None),
    ]


def test_best_run_selection(run):
    scores = dict(
        a=(30.0, 0.6), b=(30.0, 0.7), c=(30.0, 0.7), d=(1.0, 0.9), e=(1.0, 0.9)
    )
    runs = [
        (run_id, "m", "FAILED" if run_id == "d" else "FINISHED") for run_id in scores
    ]
    metrics = [
        (r, *metric, make_timestamp())
        for r in scores
        for metric in zip(("mae", "r2"), scores[r])
    ]
    metrics.append(("e", "mae", math.nan, make_timestamp(1)))
    assert run(
        "best_run_selection",
        training_runs=records("run_id model_name run_status", *runs),
        run_metrics=records("run_id metric_name metric_value logged_at", *metrics),
    ) == [("m", 3, "b", 30.0, 0.7, None)]


def test_run_settings_flatten(run):
    config = '{"n_estimators": "100", "max_depth": 1.5, "max_features": 0.5}'
    runs = records(
        "run_id rf_config stratify_by steps started_at",
        (
            "a",
            config,
            "room_type",
            "segregate,download, data_check,download",
            make_timestamp(25.5),
        ),
        ("b", '{"n_estimators": 5', "NONE", "other", make_timestamp()),
    )
    assert run("run_settings_flatten", training_runs=runs) == [
        ("a", 100, None, 0.5, True, "download,segregate", "20250107_013000"),
        ("b", None, None, None, False, "", "20250106_000000"),
    ]


def test_resolve_dataset_tags(run):
    versions = catalog(*((100 + n, "d", n, "raw_data", None, n) for n in (9, 10, 11)))
    tags = ["d", "d:v09", "d:v11", "d:Latest", None]
    run_rows = ((str(index), tag, make_timestamp(10)) for index, tag in enumerate(tags))
    runs = records("run_id input_tag started_at", *run_rows)
    assert run(
        "resolve_dataset_tags", training_runs=runs, dataset_versions=versions
    ) == [
        ("0", "d", 10, 110),
        ("1", "d", 9, 109),
        ("2", "d", None, None),
        ("3", "d", None, None),
        ("4", None, None, None),
    ]


def test_dataset_lineage_and_model_data_lineage(run):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 6}
    versions = catalog(
        *((n, f"d{n}", 0, f"kind{n}", parent, 0) for n, parent in parents.items())
    )
    assert run("dataset_lineage", dataset_versions=versions) == [
        *[(n, "complete", 1, "kind1", n - 1) for n in (1, 2, 3)],
        *[(n, "broken", 4, "kind4", n - 4) for n in (4, 5)],
        *[(n, "cycle", None, None, None) for n in (6, 7)],
    ]

    runs = records(
        "run_id input_tag started_at",
        ("a", "d3", make_timestamp(1)),
        ("b", "d9", make_timestamp(1)),
    )
    models = [
        ("m", version, "None", run_id)
        for version, run_id in enumerate(["a", "b", None], 1)
    ]
    assert run(
        "model_data_lineage",
        dataset_versions=versions,
        training_runs=runs,
        model_versions=records("model_name model_version stage run_id", *models),
    ) == [
        ("m", 1, "None", "complete", 3, 1, 2),
        ("m", 2, "None", "no_dataset", None, None, None),
        ("m", 3, "None", "no_run", None, None, None),
    ]
