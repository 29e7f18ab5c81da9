"""Helpers for running NumPy kernels in Spark tasks on Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from loanloom.llm.arrays import find_equal_runs, sizes_to_offsets

# Kernels need tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 19

# A kernel maps a record batch to a sequence of output columns.
Kernel = Callable[[pa.RecordBatch], Sequence]


class _PickleByValue:
    """A wrapper that unpickles to ``value``, even where this package is not installed."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value so it is deserialized once per worker, not per task like a closure."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and the size of each value."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def list_array(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow array of int64 lists from concatenated hashes and the size of each list."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), hashes.view(np.int64))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts``, each covering at most ``max_bytes`` plus one text."""
    _, offsets = byte_view(texts)
    for start, size in zip(*find_equal_runs(offsets[:-1] // max_bytes)):
        yield slice(int(start), int(start + size))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_bytes)
    )


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a batch with ``schema`` from columns; hashes become signed."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        list(map(_to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, max_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to a DataFrame in batches. The ``text`` column must not contain nulls."""
    build_batch = batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (
            build_batch(kernel(batch)) for batch in slice_batches(batches, max_bytes)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel to each group as a single batch. The caller must keep groups small."""
    build_batch = batch_builder(schema)

    def apply_kernel(group):
        return pa.table(build_batch(kernel(pa.concat_batches(group.to_batches()))))

    return df.groupBy(*keys).applyInArrow(apply_kernel, schema)


def apply_text_udf(
    kernel: Callable[[pa.Array], Sequence],
    data_type: str,
    text_col: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to ``text_col`` as an Arrow UDF.

    The kernel receives valid UTF-8, with nulls replaced by empty strings.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_arrow_array(kernel(texts[s]), arrow_type)
                for s in iter_slices(texts, max_bytes)
            ]
        )

    return arrow_udf(apply_kernel, data_type)(
        coalesce(make_valid_utf8(text_col), lit(""))
    )
