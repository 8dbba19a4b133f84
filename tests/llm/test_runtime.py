"""Tests that texts reach Python UDFs intact, in size-limited slices and Arrow batches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightrate.llm.runtime import (
    BATCH_BYTES_CONF_KEY,
    SLICE_BYTES,
    limit_arrow_batch_size,
    map_texts,
)


@pytest.fixture
def no_limit(spark):
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    yield
    spark.conf.unset(BATCH_BYTES_CONF_KEY)


def test_arrow_batch_of_typical_texts_fits_in_one_slice(spark, no_limit):
    @F.arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    limit_arrow_batch_size(spark)
    text_col = F.rpad(F.col("id").cast("string"), 10_000, "x")
    sizes_df = spark.range(0, 2000, 1, 1).select(
        get_batch_bytes(text_col).alias("size")
    )
    assert SLICE_BYTES / 2 < sizes_df.agg(F.max("size")).first()[0] <= SLICE_BYTES


def test_text_larger_than_batch_limit_is_not_truncated(spark, no_limit):
    text_col = F.repeat(F.lit("x"), (F.col("id") % 3 * SLICE_BYTES).cast("int"))
    sizes = spark.range(0, 4, 1, 1).select(map_texts(len, "long", text_col)).collect()
    assert [size for (size,) in sizes] == [0, SLICE_BYTES, 2 * SLICE_BYTES, 0]


def test_preserves_existing_session_batch_limit(spark, no_limit):
    spark.conf.set(BATCH_BYTES_CONF_KEY, "1000")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "1000"
