"""Apply NumPy kernels to a DataFrame column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MEGABYTE = 2**20

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | Sequence]]


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_column(
    df: DataFrame,
    values: Column,
    kernel: Kernel,
    schema: str,
    keep: Sequence[str],
    slice_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Apply ``kernel`` to ``values`` and return the ``keep`` columns followed by the computed columns.

    The kernel receives about ``slice_bytes`` of input at a time and returns one array or list of the same length
    per field in ``schema``. A computed column replaces a ``keep`` column of the same name. No shuffle is needed.
    """
    kernel_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name
        for name in keep
        if name.lower() not in {field.lower() for field in kernel_schema.names}
    ]
    output_schema = StructType(
        df.select(*map(column, passthrough_cols)).schema.fields + kernel_schema.fields
    )
    output_names = output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in kernel_schema]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            results = [
                pa.array(output, dtype)
                for output, dtype in zip(
                    kernel(batch.columns[-1]), arrow_types, strict=True
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *results], output_names
            )

    input_df = df.select(*map(column, passthrough_cols), values)
    return input_df.toDF(
        *(f"c{i}" for i in range(len(passthrough_cols) + 1))
    ).mapInArrow(apply_kernel, output_schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], limit_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that are roughly within ``limit_bytes`` or contain a single row."""
    for batch in batches:
        for batch_slice in _pieces(batch, limit_bytes):
            yield batch_slice
            pa.default_memory_pool().release_unused()
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.system_memory_pool().release_unused()


def _pieces(batch: pa.RecordBatch, limit_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > 1.25 * limit_bytes:
        rows_per_slice = -(-batch.num_rows // (batch.nbytes // limit_bytes + 1))
        for offset in range(0, batch.num_rows, rows_per_slice):
            yield from _pieces(batch.slice(offset, rows_per_slice), limit_bytes)
    elif batch.num_rows:
        yield batch


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the final element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offset into that view."""
    _, offsets, data = values.buffers()
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    data = np.frombuffer(b"" if data is None else data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into its elements and per-list offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat elements and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array in which each value holds the bytes of the elements between consecutive offsets."""
    offsets_buffer = pa.array(offsets * elements.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(elements)]
    )
