"""Jobs that build model features from listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.dates import parse_day
from nightrate.jobs.inputs import load_clean_snapshot, build_model_preprocessor
from nightrate.ml.encoders import (
    NO_REVIEW_DATE,
    DaysSinceLatest,
    FillConstant,
    OneHot,
    TermWeights,
)
from nightrate.ml.features import (
    ZERO_FILL_COLUMNS,
    Preprocessor,
    PreprocessorModel,
    activity_features,
    build_median_imputers,
    build_one_hot_encoders,
)
from nightrate.ml.tracking import new_run_id
from nightrate.operators.codes import encode_categories, fit_category_codes
from nightrate.operators.terms import StopWords, compute_term_statistics, get_top_terms
from nightrate.schema import DELIVERY_KEY
from nightrate.settings import Settings
from nightrate.sources.files import read_table
from nightrate.storage.scratch import materialize
from nightrate.storage.workspace import Workspace


def impute_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing snapshot values with constants: an empty title, an old review date or zero."""
    constants = {
        "name": "",
        "last_review": NO_REVIEW_DATE,
        **dict.fromkeys(ZERO_FILL_COLUMNS, 0.0),
    }
    df = read_table(spark, data_dir, "listings").select("id", *constants)
    for column, value in constants.items():
        df = FillConstant(column, value).apply(df)
    return df


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing stay lengths and review counts in deliveries with the snapshot's medians."""
    imputer = Preprocessor(build_median_imputers()).fit(
        read_table(spark, data_dir, "listings")
    )
    imputed_df = imputer.transform(read_table(spark, data_dir, "listing_drops"))
    return imputed_df.select("id", "drop_date", *imputer.outputs)


def room_type_ordinal(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Ordinal-encode delivered room types with the snapshot's codes; flag or reject unseen ones."""
    codes = fit_category_codes(
        read_table(spark, data_dir, "listings"), "room_type", "room_code"
    )
    deliveries = read_table(spark, data_dir, "listing_drops")
    return encode_categories(
        deliveries.select("id", "drop_date", "room_type"), codes, strict
    )


def group_mode_one_hot(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """One-hot encode delivered neighbourhood groups, imputing nulls with the clean snapshot's mode.

    An unseen group is flagged and gets null `slots`; with `strict` it fails the job.
    """
    encoder = OneHot(
        "neighbourhood_group", "slots", on_unseen="error" if strict else "null"
    )
    encoder = encoder.fit(load_clean_snapshot(spark, data_dir, settings))
    is_known_group = F.array_contains("slots", 1)
    return encoder.apply(read_table(spark, data_dir, "listing_drops")).select(
        "id",
        "drop_date",
        encoder.filled().alias("filled_group"),
        F.when(is_known_group, F.col("slots")).alias("slots"),
        F.when(is_known_group, "ok").otherwise("unseen").alias("status"),
    )


def one_hot_ignore_unknown(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """One-hot encode delivered neighbourhood groups and room types; unseen values become zeros."""
    encoder = Preprocessor(build_one_hot_encoders()).fit(
        load_clean_snapshot(spark, data_dir, settings)
    )
    encoded_df = encoder.transform(read_table(spark, data_dir, "listing_drops"))
    return encoded_df.select("id", "drop_date", *encoder.outputs)


def days_since_last_review(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute review age relative to the latest review in the delivery week and in the snapshot.

    The `unreadable_reviews` report counts the unparseable review dates per week.
    """
    deliveries = read_table(spark, data_dir, "listing_drops")
    n_unparseable = F.count("last_review") - F.count(parse_day(F.col("last_review")))
    unparseable_counts = deliveries.groupBy("drop_date").agg(
        n_unparseable.alias("n_unreadable")
    )
    Workspace(spark, work_dir).report("unreadable_reviews").publish(unparseable_counts)

    snapshot = read_table(spark, data_dir, "listings")
    batch_encoder = DaysSinceLatest("last_review", "days_in_batch")
    fitted_encoder = DaysSinceLatest("last_review", "days_fitted").fit(snapshot)
    return fitted_encoder.apply(batch_encoder.apply(deliveries, ["drop_date"])).select(
        "id",
        "drop_date",
        fitted_encoder.day().alias("review_date"),
        "days_in_batch",
        "days_fitted",
    )


def name_term_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Compute term counts and weights for delivered titles, and flag the vocabulary terms."""
    deliveries = read_table(spark, data_dir, "listing_drops")
    stop_words = read_table(spark, data_dir, "stop_words")
    term_stats = materialize(compute_term_statistics(deliveries, "name", stop_words))
    vocabulary = [
        row["term"] for row in get_top_terms(term_stats, settings.n_terms).collect()
    ]
    return term_stats.withColumn("in_vocabulary", F.col("term").isin(vocabulary))


def name_tfidf(
    spark: SparkSession,
    data_dir: str,
    *,
    n_terms: int = 5,
    stop_words: StopWords | None = None,
) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each snapshot title that contains it.

    `stop_words` defaults to the table of that name in `data_dir`.
    """
    if stop_words is None:
        stop_words = read_table(spark, data_dir, "stop_words")
    listings = read_table(spark, data_dir, "listings")
    encoder = TermWeights("name", "tfidf", n_terms, stop_words).fit(listings)
    vocabulary = F.lit(list(encoder.idf)).cast("array<string>")
    return (
        encoder.apply(listings)
        .select("id", F.posexplode(encoder.slots()).alias("slot", "weight"))
        .filter(F.col("weight") > 0)
        .select("id", F.get(vocabulary, F.col("slot")).alias("term"), "weight")
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_vector: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the price model's features for the clean snapshot, as columns or as one vector."""
    clean_df = load_clean_snapshot(spark, data_dir, settings)
    preprocessor = build_model_preprocessor(spark, data_dir, settings).fit(clean_df)
    encoded_df = preprocessor.in_batches(None).transform(clean_df)
    return encoded_df.select(
        "id", *(["features"] if as_vector else preprocessor.outputs)
    )


def feature_matrix_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit, save and reload the preprocessor, then apply it to the deduplicated deliveries.

    Review age is computed per weekly batch. `unseen` flags categories not seen during training.
    """
    path = Workspace(spark, work_dir).path("preprocessing", new_run_id())
    clean_df = load_clean_snapshot(spark, data_dir, settings)
    build_model_preprocessor(spark, data_dir, settings).fit(clean_df).save(path)

    preprocessor = PreprocessorModel.load(path)
    deliveries = read_table(spark, data_dir, "listing_drops")
    distinct_df = deliveries.select(*DELIVERY_KEY, *preprocessor.inputs).distinct()
    encoded_df = preprocessor.in_batches(["drop_date"]).transform(distinct_df)
    return encoded_df.select(*DELIVERY_KEY, "unseen", *preprocessor.outputs)


def derived_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two activity features to the snapshot: reviews per year and an availability flag."""
    return read_table(spark, data_dir, "listings").withColumns(activity_features())
