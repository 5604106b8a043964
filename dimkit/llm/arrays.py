"""Vectorized helpers for batches of text, shared by the NumPy-based operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate number of text bytes a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2 << 20

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, an odd number with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Hash index that assigns sequential ids to up to ``capacity`` distinct 64-bit keys.

    Unlike a pandas index, it supports incremental inserts.
    """

    _KEYS_AT_ONCE = 1 << 16

    def __init__(self, capacity: int):
        self.size = 0
        self._keys = np.zeros(capacity + 1, np.int64)
        self._bits = (3 * capacity + 1).bit_length()
        self._numbers = np.full(1 << self._bits, -1, np.int32)

    def add(self, keys: np.ndarray) -> None:
        ids = self.size + np.arange(len(keys))
        slots = self._slots(keys)
        self._keys[ids] = keys
        self.size += len(keys)
        while len(ids):
            is_free = self._numbers[slots] < 0
            self._numbers[slots[is_free]] = ids[is_free]
            is_collision = self._numbers[slots] != ids
            ids = ids[is_collision]
            slots = slots[is_collision] - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is not in the index."""
        ids = np.empty(len(keys), np.int64)
        for start in range(0, len(keys), self._KEYS_AT_ONCE):
            batch_keys, batch_ids = (
                array[start : start + self._KEYS_AT_ONCE] for array in (keys, ids)
            )
            slots = self._slots(batch_keys)
            batch_ids[:] = self._numbers.take(slots)
            collisions = np.flatnonzero(
                (self._keys.take(batch_ids) != batch_keys) & (batch_ids >= 0)
            )
            while len(collisions):
                slots[collisions] -= 1
                batch_ids[collisions] = probed_ids = self._numbers.take(
                    slots[collisions]
                )
                collisions = collisions[
                    (self._keys.take(probed_ids) != batch_keys[collisions])
                    & (probed_ids >= 0)
                ]
        return ids

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of strings or lists into consecutive slices of about ``slice_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // slice_size
    )
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(values)]))


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. Spark batches by row count, so each batch is split with ``iter_slices``."""

    def process_batch(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(batch[batch_slice]) for batch_slice in iter_slices(batch, slice_size)]
        )
        release_memory()
        return result

    return arrow_udf(process_batch, result_type)(values)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise hold it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_byte_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts``, each wrapped in ``before`` and ``after``, and their offsets."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int32)[: len(wrapped) + 1].astype(
        np.int64
    )
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by doubling. The two windows being combined may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of every window of ``ngram_size`` consecutive hashes."""
    return sliding_reduce(hashes, ngram_size, lambda left, right: mix64(left) + right)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in ``texts``, and the offsets that delimit each text's words."""
    data, offsets = to_byte_buffer(texts, after=b" " * 8)
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_block(start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[start] << (64 - 8 * np.minimum(length, 8)).view(np.uint64)
        ) + length.view(np.uint64)

    hashes = hash_block(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        word_indices,
        mix64(
            hash_block(
                starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
        ),
    )
    return hashes, np.searchsorted(starts, offsets)
