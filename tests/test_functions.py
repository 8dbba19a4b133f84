"""Tests for the column expressions against Python's parsers and hand-picked cases."""

import csv
import io
import math
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from nightrate.functions.addresses import (
    parse_model_uri,
    parse_tag_alias,
    parse_tag_name,
)
from nightrate.functions.csv_text import (
    MISSING_MARKERS,
    csv_fields,
    csv_header,
    split_csv_records,
    csv_values,
    null_if_missing,
)
from nightrate.functions.dates import (
    parse_day,
    to_utc_date,
    format_utc_timestamp,
    utc_week_start,
)
from nightrate.functions.draws import is_out_of_bag, bootstrap_count
from nightrate.functions.json_text import is_json
from nightrate.functions.numbers import parse_number
from nightrate.functions.text import terms
from tests.support.awkward import BOM
from tests.support.tables import make_df


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def check(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def csv_table(text):
    return F.transform(split_csv_records(text), csv_fields)


_FIELD_STRATEGY = st.text('a ,"\\\n\ré🌿', max_size=6)
_TABLE_STRATEGY = st.lists(
    st.lists(_FIELD_STRATEGY, min_size=1, max_size=4), max_size=5
)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(_TABLE_STRATEGY, max_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parser_round_trips_python_writer_output(spark, tables, quoting):
    def serialize(table):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(table)
        return buffer.getvalue()

    assert evaluate(spark, csv_table, map(serialize, tables)) == tables


def test_long_quoted_field_is_not_truncated(spark):
    field = 'say "when",\n' * 200_000
    text = '"' + field.replace('"', '""') + '",end'
    assert evaluate(spark, csv_table, [text]) == [[[field, "end"]]]


def test_csv_header_skips_bom_and_empty_lines(spark):
    cases = {
        BOM + '\r\n\n"a",b\n1,2': ["a", "b"],
        BOM: [],
        "\n\n": [],
        "": [],
        None: [],
    }
    check(spark, csv_header, cases)


def test_missing_markers_require_exact_match(spark):
    non_markers = ["N", "A", "na", " NA", "NA ", "Nones", ",", ",NA", "NA,N/A", "é"]
    missing = dict.fromkeys([*MISSING_MARKERS, None])
    check(spark, null_if_missing, missing | {text: text for text in non_markers})
    check(
        spark,
        csv_values,
        {'NA,"NA","NA,N/A",': [None, None, "NA,N/A", None], None: None},
    )


def test_missing_marker_lookup_avoids_per_field_array_scan(spark, capsys):
    spark.range(1).select(
        csv_values(F.col("id").cast("string")).alias("fields")
    ).explain()
    plan = capsys.readouterr().out
    assert "find_in_set" in plan and "array_contains" not in plan


def test_csv_fields_preserve_stray_quotes_and_carriage_returns(spark):
    # These malformed CSV inputs are synthetic.
    cases = {
        '"a,b\nc': [['"a', "b"], ["c"]],
        'a"b,c"\nd': [['a"b', 'c"'], ["d"]],
        '"a,"b,c': [['"a,"b', "c"]],
        '"a"",b': [['a"', "b"]],
        'a\rb,"c"\r\n\r\na\rb,"c"': [["a\rb", "c"]] * 2,
        "": [],
        None: None,
    }
    check(spark, csv_table, cases)


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"12": 12.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1e2": 100.0}
    invalid = [
        " 5",
        "5d",
        "0x10",
        "Infinity",
        "NaN",
        "1e999",
        "1,250",
        "$120",
        "",
        None,
    ]
    check(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_number_requires_integers_to_fit_target_type(spark):
    cases = {"007": 7, str(2**31 - 1): 2**31 - 1, str(2**31): None, "1.0": None}
    check(spark, lambda text: parse_number(text, IntegerType()), cases)


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-6-1",
        "2024-06-01T10",
        "2024-06-01\n",
        "unknown",
        "",
        None,
    ]
    check(spark, parse_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_date_functions_use_utc(spark):
    def apply_date_functions(ts):
        return F.struct(to_utc_date(ts), utc_week_start(ts), format_utc_timestamp(ts))

    sunday_night = datetime(2025, 3, 9, 23, 59, 59, 999_999, UTC)
    monday_morning = datetime(2025, 3, 10, tzinfo=UTC)
    cases = {
        sunday_night: (date(2025, 3, 9), date(2025, 3, 3), "20250309_235959"),
        monday_morning: (date(2025, 3, 10), date(2025, 3, 10), "20250310_000000"),
    }
    check(spark, apply_date_functions, cases, "timestamp")


def test_terms_tokenizes_unicode_words(spark):
    cases = {
        "Cozy, COZY room: a 2-bed_flat": ["cozy", "cozy", "room", "bed_flat"],
        "Schöne Größe 安静": ["schöne", "größe", "安静"],
        None: [],
    }
    check(spark, terms, cases)


def test_is_json_requires_single_complete_value(spark):
    # These malformed JSON documents are synthetic.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        "1\n2",
        "1]",
        "",
        None,
    ]
    check(
        spark,
        is_json,
        {'{"a": [1]}': True, " 3 ": True} | dict.fromkeys(malformed, False),
    )


def test_parses_dataset_tags(spark):
    cases = {"raw": ("raw", "latest"), "raw:v007": ("raw", "v7"), "a:b:c": ("a", "b:c")}
    check(spark, lambda tag: F.struct(parse_tag_name(tag), parse_tag_alias(tag)), cases)


def test_parses_model_uris(spark):
    cases = {
        "models:/city/flats/Staging": ("city/flats", "Staging"),
        "models:/flats/03": ("flats", "3"),
        "runs:/abc/model": (None, None),
    }
    check(spark, lambda uri: F.struct(*parse_model_uri(uri)), cases)


def test_bootstrap_counts_follow_poisson_distribution(spark):
    rows = (
        spark.range(20_000)
        .select(bootstrap_count(1, "id"), is_out_of_bag(1, "id"))
        .collect()
    )
    assert all(out_of_bag == (count == 0) for count, out_of_bag in rows)
    frequencies = Counter(count for count, _ in rows)
    for count in range(4):
        probability = math.exp(-1) / math.factorial(count)
        assert frequencies[count] / len(rows) == pytest.approx(probability, abs=0.015)
