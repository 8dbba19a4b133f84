"""Tests that all operators and stages handle empty input, nulls, duplicates and name collisions."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from nightrate.llm.byte_bpe import RankFile, round_trip
from nightrate.llm.exact_dedup import mark_exact_duplicates
from nightrate.llm.language_id import fit_language_model, identify_language
from nightrate.llm.licenses import scan_licenses
from nightrate.llm.pii.detection import find_personal_data
from nightrate.llm.quality_classifier import fit_quality_model, score_quality
from nightrate.llm.quality_rules import judge_quality
from nightrate.llm.queries import RANKS_FILENAME, TOKENIZER_FILENAME
from nightrate.llm.simhash import mark_near_duplicates
from nightrate.llm.token_counts import count_tokens
from nightrate.llm.tokenizing import resolve_tokenizer_path
from nightrate.storage.scratch import create_scratch_folder
from tests.llm.corpus import (
    make_docs_df,
    make_document,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_dicts

ROWS = [
    *[make_document(1, generate_text(1))] * 2,
    make_document(1, generate_text(2)),
    make_document(None, generate_text(3), None, None),
    make_document(2, None),
    make_document(3, ""),
    dict.fromkeys(make_document(0, "")),
]


def counted(docs):
    return count_tokens(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        create_scratch_folder(docs.sparkSession).path,
    )


def graded(docs):
    labels_df = docs.withColumn("grade", F.col("doc_id") % 2)
    return score_quality(docs, fit_quality_model(docs, labels_df), min_grade=1)


# Operators, keyed by an output column that each must populate in every row.
OPERATORS = {
    "group_size": mark_exact_duplicates,
    "n_tokens": counted,
    "spans": find_personal_data,
    "fingerprint": mark_near_duplicates,
    "tail_probability": graded,
    "kept": judge_quality,
    "lang_pred": lambda docs: identify_language(docs, fit_language_model(docs)),
    "labels": scan_licenses,
    "ids": lambda docs: round_trip(
        docs, RankFile.read(resolve_tokenizer_path(RANKS_FILENAME))
    ),
}
EXPECTED_ROW_COUNTS = dict(zip(dict(STAGES), [4, 4, 4, 7, 7], strict=True))


@pytest.mark.parametrize("column", OPERATORS)
def test_operator_populates_output_for_every_row(spark, column):
    result_df = OPERATORS[column](
        with_conflicting_columns(make_docs_df(spark, ROWS, 1))
    )
    values = [row[column] for row in to_dicts(result_df)]
    assert len(values) == len(ROWS) and None not in values and "extra" not in values
    assert len(set(result_df.columns)) == len(result_df.columns)


@pytest.mark.parametrize("column", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, column):
    result_df = OPERATORS[column](make_docs_df(spark, []))
    assert column in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_preserves_extra_columns_and_handles_empty_input(spark, name, stage):
    docs = with_conflicting_columns(make_docs_df(spark, ROWS, 1))
    output_rows = to_dicts(stage(spark, docs, "unused"))
    assert len(output_rows) == EXPECTED_ROW_COUNTS[name]
    if stage is not STAGES[-1][1]:
        input_rows = to_dicts(docs)
        assert all(
            row in input_rows and list(row) == docs.columns for row in output_rows
        )
    assert stage(spark, make_docs_df(spark, []), "unused").collect() == []
