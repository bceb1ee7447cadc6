"""Conversions between vector formats: float arrays, packed bytes and, within a task, NumPy matrices.

Spark reads, writes and shuffles an array element by element, but copies a binary value in one operation. Long
vectors are therefore stored and shuffled in packed format: contiguous 32-bit little-endian floats.

All three formats share the same memory layout. A batch takes tens of megabytes, so conversions are zero-copy.

Vectors that are written and shuffled repeatedly can use the compact format, a sparse encoding that stores a bitmap
of the non-zero positions and only those values. It is lossless and adds 1/32 overhead to a fully dense vector.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

FLOAT_DTYPE = np.dtype("<f4")
COMPACT_VECTOR_SCHEMA = (
    StructType().add("size", "integer").add("bits", "binary").add("values", "binary")
)


def pack_vector(vector: Column) -> Column:
    """Pack a column of equal-length float arrays into bytes, preserving nulls."""

    @arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        return restore_nulls(to_bytes(to_matrix(vectors)), vectors.is_valid())

    return packed(vector)


def unpack_vector(packed: Column) -> Column:
    """Unpack the output of :func:`pack_vector` into float arrays."""

    @arrow_udf("array<float>")
    def unpacked(vectors: pa.Array) -> pa.Array:
        return restore_nulls(to_lists(to_matrix(vectors)), vectors.is_valid())

    return unpacked(packed)


def compact(vector: Column) -> Column:
    """Convert a column of non-null, equal-length vectors from any format to the compact format."""

    @arrow_udf(COMPACT_VECTOR_SCHEMA)
    def compacted(vectors: pa.Array) -> pa.Array:
        return to_compact(to_matrix(vectors))

    return compacted(vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors in any format to a matrix with one row per non-null vector."""
    non_null_count = len(vectors) - vectors.null_count
    if non_null_count == 0:
        return np.empty((0, 1), FLOAT_DTYPE)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if pa.types.is_struct(vectors.type):
        return _decode_compact(*vectors.flatten())
    is_packed = pa.types.is_binary(vectors.type) or pa.types.is_large_binary(
        vectors.type
    )
    if (
        pc.count_distinct(
            pc.binary_length(vectors) if is_packed else vectors.value_lengths()
        ).as_py()
        != 1
    ):
        raise ValueError("All vectors must have the same length")
    values = (
        _read_packed_values(vectors)
        if is_packed
        else vectors.flatten().to_numpy().astype(FLOAT_DTYPE, copy=False)
    )
    return values.reshape(non_null_count, -1)


def _decode_compact(sizes: pa.Array, bitmaps: pa.Array, values: pa.Array) -> np.ndarray:
    nonzero_mask = np.unpackbits(
        _read_packed_values(bitmaps, np.uint8).reshape(len(bitmaps), -1),
        axis=1,
        count=sizes[0].as_py(),
    )
    matrix = np.zeros(nonzero_mask.shape, FLOAT_DTYPE)
    matrix.reshape(-1)[np.flatnonzero(nonzero_mask.view(bool))] = _read_packed_values(
        values
    )
    return matrix


def _read_packed_values(vectors: pa.Array, dtype: np.dtype = FLOAT_DTYPE) -> np.ndarray:
    offsets = _read_offsets(vectors)
    # Arrow allows null slots to occupy bytes in the data buffer, although this is rare.
    if np.diff(offsets)[np.asarray(vectors.is_null())].any():
        return _read_packed_values(vectors.drop_null(), dtype)
    return np.frombuffer(vectors.buffers()[2][offsets[0] : offsets[-1]], dtype)


def _read_offsets(vectors: pa.Array) -> np.ndarray:
    offset_dtype = np.dtype(
        np.int64 if pa.types.is_large_binary(vectors.type) else np.int32
    )
    return np.frombuffer(
        vectors.buffers()[1],
        offset_dtype,
        len(vectors) + 1,
        vectors.offset * offset_dtype.itemsize,
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.array(offsets * data.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a packed vector."""
    return _build_binary_array(
        np.ascontiguousarray(matrix, FLOAT_DTYPE),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def to_compact(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a compact vector."""
    matrix = np.ascontiguousarray(matrix, FLOAT_DTYPE)
    nonzero_mask = matrix.view(np.uint32) != 0
    bitmaps = np.packbits(nonzero_mask, axis=1)
    field_arrays = [
        pa.array(np.full(len(matrix), matrix.shape[1], np.int32)),
        _build_binary_array(bitmaps, np.arange(len(bitmaps) + 1) * bitmaps.shape[1]),
        _build_binary_array(
            matrix.take(np.flatnonzero(nonzero_mask)),
            np.append(0, np.cumsum(np.count_nonzero(nonzero_mask, axis=1))),
        ),
    ]
    return pa.StructArray.from_arrays(field_arrays, COMPACT_VECTOR_SCHEMA.names)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a float array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(FLOAT_DTYPE, copy=False).ravel()
    )


def restore_nulls(vectors: pa.Array, valid_mask: pa.Array | np.ndarray) -> pa.Array:
    """Insert nulls into :func:`to_bytes` or :func:`to_lists` output where ``valid_mask`` is false, preserving order."""
    valid_mask = np.asarray(valid_mask)
    if valid_mask.all():
        return vectors
    offsets = _read_offsets(vectors)[np.append(0, np.cumsum(valid_mask))]
    buffers = [
        pa.py_buffer(np.packbits(valid_mask, bitorder="little")),
        pa.py_buffer(offsets),
    ]
    if pa.types.is_list(vectors.type):
        return pa.Array.from_buffers(
            vectors.type, len(valid_mask), buffers, children=[vectors.values]
        )
    return pa.Array.from_buffers(
        vectors.type, len(valid_mask), [*buffers, vectors.buffers()[2]]
    )
