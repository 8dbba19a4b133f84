"""Helpers for applying Python functions to a text column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nightrate.shipping import ship_package

# A worker's array memory is a small multiple of this size, or of a single text if that is larger.
SLICE_BYTES = 4 * 1024 * 1024
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_of(column: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(column, F.lit(""))


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` to consecutive Arrow slices of whole texts, passing nulls as empty strings."""
    spark = SparkSession.active()
    ship_package(spark)
    limit_arrow_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield func(texts[row_slice])
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(text_of(text))


def map_texts(func: Callable[[bytes], Any], result_type: str, text: Column) -> Column:
    """Apply `func` to the UTF-8 bytes of each text."""
    arrow_type = ddl_to_arrow_type(result_type)

    def process_slice(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, texts.cast(pa.binary()).to_pylist())), arrow_type
        )

    return map_text_slices(process_slice, result_type, text)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a DDL type string to the Arrow type that Spark expects."""
    return to_arrow_type(DataType.fromDDL(ddl))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array backed by `data`. This is the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice, unless the session already sets a limit.

    An executor holds several off-heap copies of each task's batch, which Spark can neither track
    nor spill. A batch includes the row that exceeds the limit, so the limit is set slightly below
    `SLICE_BYTES`.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, SLICE_BYTES * 15 // 16)
