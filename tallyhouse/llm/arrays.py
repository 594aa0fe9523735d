"""NumPy and Arrow array helpers shared by the operators' executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of an Arrow string or binary array."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([values]).buffers()[2], np.uint8)[: offsets[-1]],
        offsets,
    )


def strings_from_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding window minimum in O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


class RollingHash:
    """Karp-Rabin rolling hash, modulo 2**64, that hashes any window in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values), _BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        inverse_powers = np.full(len(values), _INVERSE_BASE, np.uint64).cumprod()
        np.cumsum(inverse_powers * values, out=self._sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """Hash every window of ``length`` consecutive values."""
        sums = self._sums[length:] - self._sums[:-length]
        return _mix_hashes(sums * self._powers[: len(sums)])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash only the windows that begin at ``starts``."""
        return _mix_hashes(
            (self._sums[starts + length] - self._sums[starts]) * self._powers[starts]
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in place so that high and low bits are equally random."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_BASE)
    return hashes
