"""Conversions between Arrow columns and flat NumPy arrays within a task.

Variable-length sequences are stored as one flat array plus ``offsets``: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of this size to keep a task's temporary arrays small.
SLICE_BYTES = 2**20
MAX_ROWS_PER_SLICE = 2**14

Columns = Mapping[str, pa.Array | pa.ChunkedArray | np.ndarray | list]
Rows = list[dict]


def to_batch(data: Columns | Rows, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from named arrays or a list of rows."""
    build = (
        pa.RecordBatch.from_pylist
        if isinstance(data, list)
        else pa.RecordBatch.from_pydict
    )
    return build(data, schema=schema)


def to_table(data: Columns | Rows, schema: pa.Schema) -> pa.Table:
    """Like ``to_batch``, but build a table, which accepts and preserves chunked arrays."""
    build = pa.Table.from_pylist if isinstance(data, list) else pa.Table.from_pydict
    return build(data, schema=schema)


def flatten(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data as a flat ``dtype`` array, plus row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting the bytes of ``values`` at ``offsets``."""
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    offsets_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def transpose_cells(column: pa.Array, shape: tuple[int, int]) -> pa.Array:
    """Transpose each binary value, treating its bytes as a matrix of the given shape."""
    values, offsets = flatten(column)
    transposed = [
        values[start:stop].reshape(shape).T.ravel() for start, stop in pairwise(offsets)
    ]
    return unflatten(np.concatenate([values[:0], *transposed]), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all the equal-length key arrays are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the index of each input hash among them.

    Sorting values is several times faster than argsort, so indices are packed into the low bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = hashes[order]
    # Hashes that differ only in the masked low bits may still be out of order.
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    inverse = np.empty(len(hashes), np.int32)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def slice_by_bytes(column: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into evenly sized row slices, each of up to about ``target_bytes``."""
    if not len(column):
        return []
    end_offsets = np.cumsum(
        pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64
    )
    byte_splits = np.linspace(
        0, end_offsets[-1], math.ceil(end_offsets[-1] / target_bytes) + 1
    )[1:-1]
    row_splits = range(0, len(column), MAX_ROWS_PER_SLICE)
    boundaries = sorted(
        {*np.searchsorted(end_offsets, byte_splits).tolist(), *row_splits, len(column)}
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by non-null ``keys`` into tables that never split a group.

    Each table has at most ``target_rows`` rows plus one group.
    """
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        group_starts = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
        boundaries = group_starts[
            run_offsets(group_starts // target_rows)[:-1]
        ].tolist()
        yield from (table[start:stop] for start, stop in pairwise(boundaries))
        buffered = table[boundaries[-1] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def serialize_arrays(arrays: Columns) -> bytes:
    """Serialize named arrays of any lengths to a zstd-compressed Arrow IPC stream."""
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for name, values in arrays.items()
    }
    batch = pa.record_batch(row)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(serialized: pa.BinaryScalar) -> dict[str, pa.Array]:
    """Deserialize the named arrays written by ``serialize_arrays``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(
        serialized.as_buffer(), options=options
    ).read_next_batch()
    return {name: batch[name].values for name in batch.schema.names}


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, so Arrow and NumPy would otherwise retain their peak allocations.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
