"""Term statistics over a text column, treating each row as one document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.text import terms
from nightrate.session import records_to_df

# A DataFrame with a `word` column, or a sequence of words.
type StopWords = DataFrame | Sequence[str]


def remove_stop_words(df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Drop rows whose `term` is a stop word."""
    if not isinstance(stop_words, DataFrame):
        records = ({"word": word} for word in stop_words)
        stop_words = records_to_df(df.sparkSession, records, "word string")
    return df.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")


def compute_term_statistics(
    df: DataFrame, column: str, stop_words: StopWords
) -> DataFrame:
    """Compute `n_occurrences`, `n_documents` and smoothed inverse document frequency `idf` per term.

    Sorting a document's terms makes duplicates adjacent, so only the first occurrence counts
    toward `n_documents`. Both counts are then plain sums, which avoids shuffling document IDs.
    """
    documents = df.select(F.sort_array(terms(F.col(column))).alias("terms"))
    occurrences = documents.select(
        "terms", F.posexplode_outer("terms").alias("position", "term")
    )
    is_duplicate = F.col("term").eqNullSafe(F.get("terms", F.col("position") - 1))
    counts = (
        occurrences.dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_if(~is_duplicate).alias("n_documents"),
        )
    )
    n_rows = df.select(F.count("*")).scalar()
    idf = F.ln((n_rows + 1) / (F.col("n_documents") + 1)) + 1
    return remove_stop_words(counts, stop_words).withColumn("idf", idf)


def get_top_terms(term_stats: DataFrame, n_terms: int) -> DataFrame:
    """Return the `n_terms` most frequent terms, breaking ties by term in ascending order."""
    return term_stats.orderBy(F.desc("n_occurrences"), "term").limit(n_terms)
