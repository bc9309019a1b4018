"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in bounds. NumPy's wrap mode is up to four times as fast."""
    return values.take(indices, axis=0, mode="wrap")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow array with one binary value per segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with the bucket's values for each column packed into a binary value.

    Packing avoids per-row overhead when the values are shuffled.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    offsets = run_offsets(buckets)
    packed = {
        name: to_binaries(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[offsets[:-1]].astype(np.int64), **packed})


def unpack_column(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a packed binary column into a flat array of ``dtype``."""
    return np.concatenate(
        [
            np.empty(0, np.uint8),
            *[get_byte_buffers(chunk)[0] for chunk in packed.chunks],
        ]
    ).view(dtype)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches to at least ``min_rows`` rows each. The last may be smaller, but none is empty."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.concat_batches(pending)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to exactly ``batch_size`` rows each. The last may be smaller, but none is empty."""
    pending, rows_needed = [], batch_size
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.concat_batches([*pending, batch[:rows_needed]])
            batch = batch[rows_needed:]
            pending = []
            rows_needed = batch_size
        pending.append(batch)
        rows_needed -= len(batch)
    if rows_needed < batch_size:
        yield pa.concat_batches(pending)
