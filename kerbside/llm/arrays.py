"""NumPy and Arrow array helpers shared by the tasks of several operators."""

import numpy as np
import pyarrow as pa

# The two odd multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct_pairs(
    group_ids: np.ndarray, values: np.ndarray, value_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group id, value) pairs in ascending order. Values must be below ``value_count``."""
    pair_keys = np.sort(group_ids * value_count + values)
    return np.divmod(pair_keys[run_start_mask(pair_keys)], max(value_count, 1))


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return the bytes of each consecutive segment as one binary value, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


class HashIndex:
    """A vectorised linear-probing hash table that maps well-mixed 64-bit hashes to their insertion index."""

    def __init__(self, capacity: int):
        self.size = 0
        # The extra key is a sentinel: empty slots hold -1, which indexes it.
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(1 << (3 * capacity).bit_length(), -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashIndex":
        index = cls(max(len(keys), 1 << 14))
        index.add(keys)
        return index

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._slots) - 1)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already present."""
        indices = np.arange(self.size, self.size + len(keys))
        slots = self._home(keys)
        self._keys[indices] = keys
        self.size += len(keys)
        while len(indices):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = indices[is_empty]
            collided = self._slots[slots] != indices
            indices = indices[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's insertion index, or -1 if it is missing."""
        slots = self._home(keys)
        indices = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            indices[pending] = candidates = self._slots[slots[pending]]
            pending = pending[
                (candidates >= 0) & (self._keys[candidates] != keys[pending])
            ]
        return indices
