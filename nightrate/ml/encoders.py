"""Feature encoders, each of which converts one source column into numeric features.

An encoder is a small immutable dataclass. `fit` runs Spark aggregations and returns a copy with
the fitted state: a median, a date, a size-limited vocabulary, or a category lookup table of any
size. `apply` inlines values as literals and joins lookup tables, which also works on streaming
DataFrames. Subclass `Encoder` to add a custom feature to a model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.dates import parse_day
from nightrate.functions.text import terms
from nightrate.operators.codes import fit_category_dictionary, raise_unseen_category
from nightrate.operators.groups import join_group_stats, broadcast_if_small
from nightrate.operators.quantiles import exact_quantiles
from nightrate.operators.terms import StopWords, compute_term_statistics, get_top_terms
from nightrate.storage.scratch import MaterializedResult

# Sentinel for listings without a review date, set well before any real review.
NO_REVIEW_DATE = "2010-01-01"


@dataclass(frozen=True)
class Encoder:
    """Base class for encoders. Passes a numeric column through unchanged."""

    column: str

    def fit(self, df: DataFrame) -> Self:
        """Fit on the training data. Fitted fields must be DataFrames or JSON-serializable."""
        return self

    def apply(self, df: DataFrame, batch_by: Sequence[str] | None = None) -> DataFrame:
        """Add the `outputs` columns to the DataFrame.

        `batch_by` only affects encoders that use batch-level statistics. It lists the columns
        that identify a batch; an empty sequence treats all rows as one batch. Pass `None` to use
        the training statistics instead, so that each row is encoded independently.
        """
        return df

    @property
    def outputs(self) -> list[str]:
        """The columns that `apply` adds or replaces."""
        return [self.column]

    @property
    def width(self) -> int:
        """The number of elements this encoder contributes to the feature vector."""
        return len(self.outputs)

    def slots(self) -> Column:
        """Return this encoder's part of the feature vector as an array. Use after `apply`."""
        return F.array(*self.outputs)

    def unseen(self) -> Column:
        """Flag rows with a value that could not be encoded. Use after `apply`."""
        return F.lit(False)


@dataclass(frozen=True)
class FillConstant(Encoder):
    """Fills null with a string, or null and NaN with a number (casting the column to double)."""

    value: float | str | None = 0.0

    def apply(self, df: DataFrame, batch_by: Sequence[str] | None = None) -> DataFrame:
        input_col = F.col(self.column)
        if not isinstance(self.value, str):
            input_col = F.nanvl(input_col.cast("double"), F.lit(None))
        return df.withColumn(self.column, F.coalesce(input_col, F.lit(self.value)))


@dataclass(frozen=True)
class FillMedian(FillConstant):
    """Imputes null and NaN with the exact median of the training data, if there is one."""

    value: float | None = None

    def fit(self, df: DataFrame) -> Self:
        non_missing_df = df.dropna(subset=self.column)
        median_df = exact_quantiles(
            non_missing_df, [], F.col(self.column), {"median": 0.5}
        )
        return replace(self, value=median_df.first()["median"])


@dataclass(frozen=True)
class OrdinalCode(Encoder):
    """Indexes training categories from 0 in sorted order. Null and unseen values map to null."""

    output: str
    codes: DataFrame | None = field(default=None, kw_only=True, compare=False)
    n_codes: int = field(default=0, kw_only=True)
    value_bytes: int = field(default=0, kw_only=True)

    def fit(self, df: DataFrame) -> Self:
        return self._knowing(fit_category_dictionary(df, self.column))

    def apply(self, df: DataFrame, batch_by: Sequence[str] | None = None) -> DataFrame:
        return self._with_code(df, F.col(self.column))

    @property
    def outputs(self) -> list[str]:
        return [self.output]

    def unseen(self) -> Column:
        return F.isnotnull(self.column) & F.isnull(self.output)

    def _knowing(self, dictionary: MaterializedResult) -> Self:
        return replace(
            self,
            codes=dictionary.rows.select("value", "code"),
            n_codes=dictionary.figures["n_named"],
            value_bytes=dictionary.figures["value_bytes"],
        )

    def _with_code(self, df: DataFrame, value: Column) -> DataFrame:
        """Set `output` to the code for `value`, or null if the lookup table has no match."""
        codes_df = self.codes.toDF("_value", "_code")
        codes_df = broadcast_if_small(codes_df, self.n_codes, self.value_bytes)
        joined_df = df.withColumn("_value", value).join(codes_df, "_value", "left")
        return joined_df.withColumn(self.output, F.col("_code")).drop("_value", "_code")


@dataclass(frozen=True)
class OneHot(OrdinalCode):
    """One-hot encodes a column, with one element per training category in sorted order.

    `missing` controls null handling: `commonest` imputes the mode (the smallest value on ties) and
    `category` treats null as an extra, last category. `on_unseen` controls whether an unseen value
    produces `null`, all `zeros`, or an `error`.
    """

    missing: Literal["commonest", "category"] = "commonest"
    on_unseen: Literal["null", "zeros", "error"] = "null"
    commonest: str | None = None
    has_null_slot: bool = False

    def apply(self, df: DataFrame, batch_by: Sequence[str] | None = None) -> DataFrame:
        is_missing, zero = F.isnull(self.column), F.lit(0)
        position = F.coalesce(
            self.output, F.when(is_missing & self.has_null_slot, self.n_codes)
        )
        one_hot = F.concat(
            F.array_repeat(zero, position),
            F.array(F.lit(1)),
            F.array_repeat(zero, self.width - 1 - position),
        )
        encoded = (
            F.when(position.isNotNull(), one_hot)
            .when(
                is_missing | (self.on_unseen == "zeros"),
                F.array_repeat(zero, self.width),
            )
            .otherwise(
                raise_unseen_category(self.column)
                if self.on_unseen == "error"
                else None
            )
        )
        return self._with_code(df, self.filled()).withColumn(self.output, encoded)

    def filled(self) -> Column:
        """Return the input column with nulls replaced by the training mode, if one is set."""
        return F.coalesce(self.column, F.lit(self.commonest))

    @property
    def width(self) -> int:
        return self.n_codes + self.has_null_slot

    def slots(self) -> Column:
        return F.coalesce(self.output, F.array_repeat(F.lit(0), self.width))

    def _knowing(self, dictionary: MaterializedResult) -> Self:
        fitted = super()._knowing(dictionary)
        if self.missing == "category":
            return replace(fitted, has_null_slot=dictionary.n_rows > fitted.n_codes)
        return replace(fitted, commonest=dictionary.figures["commonest"])


@dataclass(frozen=True)
class DaysSinceLatest(Encoder):
    """Encodes a date string as days before the latest date in its batch or in the training data.

    Values that are not valid yyyy-MM-dd dates fall back to `default_day`.
    """

    output: str
    default_day: str = NO_REVIEW_DATE
    latest_day: str | None = None

    def day(self) -> Column:
        """Parse the input column as a date, falling back to `default_day`."""
        return F.coalesce(
            parse_day(F.col(self.column)), F.lit(self.default_day).cast("date")
        )

    def fit(self, df: DataFrame) -> Self:
        return replace(
            self, latest_day=df.agg(F.max(self.day()).cast("string")).first()[0]
        )

    def apply(self, df: DataFrame, batch_by: Sequence[str] | None = None) -> DataFrame:
        if batch_by is None:
            with_latest_df = df.withColumn(
                "_latest_day", F.lit(self.latest_day).cast("date")
            )
        else:
            latest_df = df.groupBy(*batch_by).agg(
                F.max(self.day()).alias("_latest_day")
            )
            with_latest_df = join_group_stats(df, latest_df, batch_by)
        age_days = F.datediff("_latest_day", self.day())
        return with_latest_df.withColumn(self.output, age_days).drop("_latest_day")

    @property
    def outputs(self) -> list[str]:
        return [self.output]


@dataclass(frozen=True)
class TermWeights(Encoder):
    """Computes TF-IDF over the `n_terms` most frequent training terms, L2-normalized per row.

    The outputs are `PREFIX_1` to `PREFIX_n`, in sorted term order; unused outputs are 0. Stop
    words are only used to select the vocabulary and are not stored in the fitted encoder.
    """

    prefix: str
    n_terms: int
    stop_words: StopWords = field(default_factory=list, compare=False)
    idf: dict[str, float] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> Self:
        vocab_df = get_top_terms(
            compute_term_statistics(df, self.column, self.stop_words), self.n_terms
        )
        idf = dict(sorted(vocab_df.select("term", "idf").collect()))
        return replace(self, stop_words=[], idf=idf)

    def apply(self, df: DataFrame, batch_by: Sequence[str] | None = None) -> DataFrame:
        terms_col = F.col("_terms")
        tfidf = {
            name: (F.size(terms_col) - F.size(F.array_remove(terms_col, term))) * weight
            for name, (term, weight) in zip(self.outputs, self.idf.items())
        }
        l2_norm = F.sqrt(_balanced_sum([F.col(name) * F.col(name) for name in tfidf]))
        normalized = {
            name: F.coalesce(F.try_divide(name, "_length"), F.lit(0.0))
            for name in tfidf
        }
        return (
            df.withColumn("_terms", terms(F.col(self.column)))
            .withColumns({name: tfidf.get(name, F.lit(0.0)) for name in self.outputs})
            .withColumn("_length", l2_norm)
            .withColumns(normalized)
            .drop("_terms", "_length")
        )

    @property
    def outputs(self) -> list[str]:
        return [f"{self.prefix}_{index}" for index in range(1, self.n_terms + 1)]


def _balanced_sum(columns: Sequence[Column]) -> Column:
    """Sum columns as a balanced expression tree, keeping it shallow enough for Spark to plan."""
    if len(columns) <= 1:
        return columns[0] if columns else F.lit(0.0)
    mid = len(columns) // 2
    return _balanced_sum(columns[:mid]) + _balanced_sum(columns[mid:])
