"""Tests that the corpus pipeline's packed output reflects every stage."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from nightrate.llm.__main__ import main
from nightrate.llm.runtime import slice_by_size
from tests.llm.corpus import make_docs_df, make_documents, generate_text, write_corpus
from tests.llm.test_packing import expected_pieces, get_sequence_lengths
from tests.support.compare import to_dicts, to_sorted_tuples


def test_removes_low_quality_docs_duplicates_and_pii_before_packing(
    spark, tmp_path, library_ids
):
    clean_texts = [generate_text(seed, 100 + 10 * seed) for seed in range(70)] + [
        generate_text(99, 4000)
    ]
    # The email address is synthetic.
    pii_text = generate_text(100) + " Write to ann@example.org today."
    rejected_texts = [
        "too short",
        generate_text(101).upper().replace(" ", "!! "),
        clean_texts[3].replace(" ", "", 1),
        clean_texts[-1] + " More.",
        None,
    ]
    data_dir = write_corpus(
        tmp_path, make_documents([*clean_texts, pii_text, *rejected_texts])
    )
    rows = to_dicts(corpus_pipeline.run(spark, data_dir))

    expected_texts = dict(
        enumerate([*clean_texts, pii_text.replace("ann@example.org", "[EMAIL]")])
    )
    chunks = sorted(tuple(row.values())[:5] for row in rows)
    assert chunks == sorted(expected_pieces(expected_texts, library_ids))
    assert max(get_sequence_lengths(rows)) <= 1024


def test_redaction_updates_n_chars(spark):
    docs_df = make_docs_df(spark, make_documents(["é at 192.0.2.1", None]), 1)
    redacted_df = corpus_pipeline.redact(spark, docs_df, "unused")
    assert to_sorted_tuples(redacted_df.select("text", "n_chars")) == [
        (None, None),
        ("é at [IP]", 9),
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


def test_job_runs_from_cli(spark, tmp_path):
    data_dir = write_corpus(tmp_path, make_documents(["a b"]))
    cache_dir = tmp_path / "cache"
    output_dir = tmp_path / "counts"
    main(
        [
            "token_counts",
            f"--data-dir={data_dir}",
            f"--cache-dir={cache_dir}",
            f"--output={output_dir}",
        ]
    )
    assert (
        to_sorted_tuples(spark.read.parquet(str(output_dir))) == [(0, 3, 2, False)]
        and cache_dir.exists()
    )


@pytest.mark.parametrize(
    ("sizes", "runs"),
    [([], []), ([0, 0], [[0, 0]]), ([2, 3, 1, 9, 0, 5], [[2, 3], [1], [9], [0, 5]])],
)
def test_slice_by_size_covers_all_items_and_splits_at_limit(sizes, runs):
    assert [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes, int), 5)
    ] == runs


def test_core_library_does_not_depend_on_llm_package():
    package_dir = Path(corpus_pipeline.__file__).with_name("nightrate")
    core_files = [
        path
        for path in package_dir.rglob("*.py")
        if not path.is_relative_to(package_dir / "llm")
    ]
    assert core_files and not [
        path for path in core_files if "nightrate.llm" in path.read_text("utf-8")
    ]
