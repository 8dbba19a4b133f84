"""Tests for the fitted preprocessor: feature vectors, errors, custom encoders and persistence."""

import math
from dataclasses import dataclass

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from nightrate.jobs.features.queries import (
    feature_matrix,
    feature_matrix_apply,
    group_mode_one_hot,
    name_tfidf,
    room_type_ordinal,
)
from nightrate.ml.encoders import Encoder, OneHot
from nightrate.ml.features import MAX_FEATURE_VALUE, NULL_FEATURE_VALUE, Preprocessor
from nightrate.ml.forest import Forest
from nightrate.settings import ForestSettings
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.tables import delivery, listing, make_listings_df, write_tables


@dataclass(frozen=True)
class TitleLength(Encoder):
    def apply(self, df, batch_by=None):
        return df.withColumn(self.column, F.length(self.column))


def test_vector_contains_feature_columns_in_order(spark, awkward_data):
    vectors = dict(feature_matrix(spark, awkward_data, as_vector=True).collect())
    for row in to_dicts(feature_matrix(spark, awkward_data)):
        listing_id, room_code, group_one_hot, *other_features = row.values()
        room_feature = NULL_FEATURE_VALUE if room_code is None else room_code
        clipped = (min(value, MAX_FEATURE_VALUE) for value in other_features)
        assert list(vectors[listing_id]) == [room_feature, *group_one_hot, *clipped]


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (room_type_ordinal, "unseen room_type: Tent"),
        (group_mode_one_hot, "group: Moon"),
    ],
)
def test_unseen_category_raises_in_strict_mode(spark, market_data, job, complaint):
    with pytest.raises(PySparkException, match=complaint):
        job(spark, market_data, strict=True).collect()


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**8])
def test_high_cardinality_encoding_save_load_round_trip(
    spark, tmp_path, many_tasks, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        "nightrate.operators.groups.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    listings = [listing(n, room_type=f"room {n:05d}") for n in range(20_000)]
    deliveries = [delivery(n, room_type=f"room {n:05d}") for n in (0, 19_999, 20_000)]
    data_dir = write_tables(tmp_path, listings=listings, listing_drops=deliveries)
    assert feature_matrix(spark, data_dir).filter("id = room_code").count() == 20_000
    encoded_df = feature_matrix_apply(spark, data_dir).select(
        "id", "room_code", "unseen"
    )
    assert to_sorted_tuples(encoded_df) == [
        (0, 0, False),
        (19_999, 19_999, False),
        (20_000, None, True),
    ]


def test_one_hot_size_matches_category_count(spark):
    names_df = spark.range(12_000).select(F.format_string("%05d", "id").alias("name"))
    [one_hot] = (
        OneHot("name", "slots")
        .fit(names_df)
        .apply(names_df.filter("name = '11000'"))
        .first()[1:]
    )
    assert (len(one_hot), sum(one_hot), one_hot[11_000]) == (12_000, 1, 1)


def test_vocabulary_size_and_stop_words_are_configurable(spark, tmp_path):
    titles = ["sunny sunny loft the", "the loft", "quiet"]
    data_dir = write_tables(
        tmp_path, listings=[listing(n, name=t) for n, t in enumerate(titles)]
    )
    tfidf_sunny = 2 * (math.log(4 / 2) + 1)
    tfidf_the = math.log(4 / 3) + 1
    l2_norm = math.hypot(tfidf_sunny, tfidf_the)
    assert to_sorted_tuples(
        name_tfidf(spark, data_dir, n_terms=2, stop_words=["loft"])
    ) == [
        (0, "sunny", pytest.approx(tfidf_sunny / l2_norm)),
        (0, "the", pytest.approx(tfidf_the / l2_norm)),
        (1, "the", 1.0),
    ]


def test_tfidf_supports_large_vocabulary(spark, tmp_path):
    title = " ".join(f"w{i}" for i in range(144))
    data_dir = write_tables(tmp_path, listings=[listing(1, name=title)])
    weights = [
        row["weight"] for row in name_tfidf(spark, data_dir, n_terms=200).collect()
    ]
    assert weights == pytest.approx([1 / 12] * 144)


def test_custom_encoder_works_in_saved_spark_pipeline(spark, work_dir):
    rows = [
        listing(n, name="x" * (n % 2 + 1), price=100.0 * (n % 2 + 1)) for n in range(40)
    ]
    listings_df = make_listings_df(spark, rows)
    stages = [
        Preprocessor([TitleLength("name")]),
        Forest(ForestSettings(n_trees=2, max_depth=1)),
    ]
    Pipeline(stages=stages).fit(listings_df).save(work_dir)

    scored_df = PipelineModel.load(work_dir).transform(listings_df)
    predictions_df = scored_df.select("id", F.col("prediction").alias("price"))
    assert_same_rows(predictions_df, listings_df.select("id", "price"))
