"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. Quality filtering runs first, so that low-quality documents
never affect which duplicate is kept. Redaction runs after deduplication, so that it neither
processes duplicates nor makes distinct documents look alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.exact_dedup import drop_exact_duplicates
from nightrate.llm.pii.detection import redact_personal_data
from nightrate.llm.quality_rules import drop_low_quality
from nightrate.llm.queries import packing_layout
from nightrate.llm.simhash import SimHashSettings, drop_near_duplicates
from nightrate.sources.files import read_table
from nightrate.storage.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, treating null and blank texts as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type label and recompute `n_chars`. Null texts stay null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null texts are treated as empty."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result.

    Each stage writes its output as Parquet to the shared scratch folder. That output is deleted
    once the next stage finishes. A stage's own intermediate results are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(f"{folder.path}/{name}")
        previous_folder = folder
    return docs
