"""Predefined corpus jobs, each applying one operator to the full `documents` table.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`. `labels` has binary (0 or 1)
`quality` and `toxic` labels for a subset of documents. Vocabularies are read from `tokenizer_dir`,
falling back to TOKENIZER_DIR. Large outputs such as token ids are reported as digests, so runs can
be compared without storing the full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.byte_bpe import RankFile, round_trip
from nightrate.llm.exact_dedup import mark_exact_duplicates
from nightrate.llm.language_id import fit_language_model, identify_language
from nightrate.llm.licenses import scan_licenses
from nightrate.llm.packing import tokenize_and_chunk, pack_chunks
from nightrate.llm.pii.detection import find_personal_data
from nightrate.llm.pii.patterns import BASE_KINDS
from nightrate.llm.quality_classifier import fit_quality_model, score_quality
from nightrate.llm.quality_rules import judge_quality
from nightrate.llm.simhash import mark_near_duplicates
from nightrate.llm.token_counts import count_tokens
from nightrate.llm.tokenizing import resolve_tokenizer_path
from nightrate.sources.files import read_table
from nightrate.storage.scratch import create_scratch_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
RANKS_FILENAME = "byte_bpe_50k.tiktoken"
MAX_SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
# Grades derived from `labels`, from worst to best.
JUNK, TOXIC, GOOD = range(3)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and mark the one to keep in each group."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the maximum sequence length.

    Reuse `cache_dir` across runs to tokenize only new texts. If omitted, the cache is temporary.
    """
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        cache_dir or create_scratch_folder(spark).path,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_SEQUENCE_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end` and count base pattern matches by kind."""
    scanned = find_personal_data(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document chunks into training sequences, minimizing unused space."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, MAX_SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_TOKENS
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents on the scale junk < toxic < good and mark the likely good ones as kept.

    Labels in the 25% `held_out` split are excluded from training, so they can measure accuracy.
    """
    docs = read_table(spark, data_dir, "documents")
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = (
        F.when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 1), TOXIC)
        .when((quality == 1) & (toxic == 0), GOOD)
    )
    ratings = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .withColumn("grade", grade)
    )
    scored = score_quality(docs, fit_quality_model(docs, ratings), min_grade=GOOD)
    return scored.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "kept",
        _is_held_out().alias("held_out"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or outliers for their language and source."""
    evaluated = judge_quality(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the 25% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions and locate the three base phrases."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter("detections", lambda detection: detection["is_base"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = RankFile.read(resolve_tokenizer_path(RANKS_FILENAME, tokenizer_dir))
    round_tripped = round_trip(read_table(spark, data_dir, "documents"), vocabulary)
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    """Return a predicate selecting a deterministic 25% holdout split by document id hash."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
