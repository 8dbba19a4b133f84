"""Feature preprocessing for the price models, implemented as a Spark ML pipeline stage."""

from __future__ import annotations

import pkgutil
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightrate.functions.numbers import finite_or_null, is_true
from nightrate.ml.encoders import (
    DaysSinceLatest,
    Encoder,
    FillConstant,
    FillMedian,
    OneHot,
    OrdinalCode,
    TermWeights,
)
from nightrate.ml.persistence import StageWriter
from nightrate.operators.terms import StopWords
from nightrate.session import map_concurrently
from nightrate.sources.files import read_files, write_files
from nightrate.storage.files import Folder

# Numeric inputs of the price model, in feature order. Missing values are filled with zero.
ZERO_FILL_COLUMNS = (
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
    "longitude",
    "latitude",
)

# Vectors cannot hold nulls. This sentinel is below every category code, so trees can isolate it.
NULL_FEATURE_VALUE = -1.0
# Spark ML also rejects infinity. Clipping to this bound preserves order, which is all trees use.
MAX_FEATURE_VALUE = 1e300


class Preprocessor(Estimator):
    """Fits encoders concurrently. Columns without an encoder are not used as features."""

    def __init__(self, encoders: Sequence[Encoder]) -> None:
        super().__init__()
        self.encoders = encoders

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        fitted = map_concurrently(
            dataset.sparkSession, lambda e: e.fit(dataset), self.encoders
        )
        return PreprocessorModel(list(fitted))


class PreprocessorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted encoders that are saved, loaded and applied as a single model.

    `transform` adds each encoder's outputs, a `features` vector that assembles them in order, and
    an `unseen` flag for rows with a category that was not in the training data.
    """

    batchBy = Param(
        Params._dummy(),
        "batchBy",
        "the columns that tell batches apart, or None to compare rows with the training rows",
    )

    def __init__(self, encoders: Sequence[Encoder] = ()) -> None:
        super().__init__()
        self.encoders = list(encoders)
        self._set(batchBy=[])

    @property
    def inputs(self) -> list[str]:
        """The source columns, in vector order."""
        return list(dict.fromkeys(encoder.column for encoder in self.encoders))

    @property
    def outputs(self) -> list[str]:
        """The names of the feature columns, in vector order."""
        return [name for encoder in self.encoders for name in encoder.outputs]

    @property
    def slot_sources(self) -> list[str]:
        """The source column of each element of the feature vector."""
        return [
            encoder.column for encoder in self.encoders for _ in range(encoder.width)
        ]

    def in_batches(self, batch_by: Sequence[str] | None) -> PreprocessorModel:
        """Return a copy that groups rows into batches by `batch_by`; see `Encoder.apply`."""
        return self.copy({self.batchBy: None if batch_by is None else list(batch_by)})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoders = self.encoders
        for encoder in encoders:
            dataset = encoder.apply(dataset, self.getOrDefault(self.batchBy))
        feature_array = F.concat(
            *(encoder.slots().cast("array<double>") for encoder in encoders)
        )
        vector = array_to_vector(F.transform(feature_array, _fill_and_clip))
        has_unseen = reduce(or_, (encoder.unseen() for encoder in encoders))
        return dataset.withColumns({"features": vector, "unseen": has_unseen})

    def write(self) -> _PreprocessorWriter:
        return _PreprocessorWriter(self)

    @classmethod
    def read(cls) -> _PreprocessorReader:
        return _PreprocessorReader(cls)


class _PreprocessorWriter(StageWriter):
    """Writes the encoders' DataFrame fields to Parquet and all other fields to `encoders.json`."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)

        def save_encoder(indexed_encoder: tuple[int, Encoder]) -> dict:
            index, encoder = indexed_encoder
            fields, schemas = dict(vars(encoder)), {}
            for name in [
                name for name in fields if isinstance(fields[name], DataFrame)
            ]:
                df = fields.pop(name)
                write_files(df, f"{path}/tables/{index}/{name}", "parquet")
                schemas[name] = df.schema.jsonValue()
            class_name = f"{type(encoder).__module__}:{type(encoder).__qualname__}"
            return {"class": class_name, "values": fields, "tables": schemas}

        specs = list(
            map_concurrently(
                self.sparkSession, save_encoder, enumerate(self.instance.encoders)
            )
        )
        Folder(self.sparkSession, path).create_json("encoders.json", specs)


class _PreprocessorReader(DefaultParamsReader):
    def load(self, path: str) -> PreprocessorModel:
        spark, model = self.sparkSession, super().load(path)
        for index, spec in enumerate(Folder(spark, path).read_json("encoders.json")):
            fields = spec["values"]
            for name, schema in spec["tables"].items():
                table_path = f"{path}/tables/{index}/{name}"
                fields[name] = read_files(
                    spark, [table_path], "parquet", StructType.fromJson(schema)
                )
            model.encoders.append(_resolve_encoder_class(spec["class"])(**fields))
        return model


def build_price_preprocessor(stop_words: StopWords, n_terms: int = 5) -> Preprocessor:
    """Build the price preprocessor: room type, area, numeric columns, review age and title."""
    return Preprocessor(
        [
            OrdinalCode("room_type", "room_code"),
            OneHot("neighbourhood_group", "group_slots"),
            *(FillConstant(name, 0.0) for name in ZERO_FILL_COLUMNS),
            DaysSinceLatest("last_review", "review_days"),
            TermWeights("name", "tfidf", n_terms, stop_words),
        ]
    )


def build_one_hot_encoders() -> list[Encoder]:
    """Build one-hot encoders for area and room type that map unseen categories to all zeros."""
    return [
        OneHot(
            "neighbourhood_group", "group_slots", missing="category", on_unseen="zeros"
        ),
        OneHot("room_type", "room_slots", missing="category", on_unseen="zeros"),
    ]


def build_median_imputers() -> list[Encoder]:
    """Build imputers that fill missing minimum nights and review counts with training medians."""
    return [FillMedian("minimum_nights"), FillMedian("number_of_reviews")]


def build_baseline_preprocessor() -> Preprocessor:
    """Build the preprocessor for the four-column baseline model, which can score any row."""
    return Preprocessor([*build_one_hot_encoders(), *build_median_imputers()])


def activity_features() -> dict[str, Column]:
    """Return `reviews_per_year` (0 without a monthly rate) and `is_available` (any day bookable)."""
    return {
        "reviews_per_year": F.coalesce(
            finite_or_null(F.col("reviews_per_month")) * 12, F.lit(0.0)
        ),
        "is_available": is_true(F.col("availability_365") > 0),
    }


def _fill_and_clip(value: Column) -> Column:
    filled = F.coalesce(value, F.lit(NULL_FEATURE_VALUE))
    return F.greatest(
        F.least(filled, F.lit(MAX_FEATURE_VALUE)), F.lit(-MAX_FEATURE_VALUE)
    )


def _resolve_encoder_class(class_name: str) -> type[Encoder]:
    encoder_class = pkgutil.resolve_name(class_name)
    if not (isinstance(encoder_class, type) and issubclass(encoder_class, Encoder)):
        raise ValueError(f"{class_name} is not an encoder")
    return encoder_class
