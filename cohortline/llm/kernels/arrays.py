"""Utilities for slicing Arrow batches and working with ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


class RaggedArray(NamedTuple):
    """Variable-length lists in a flat array. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def sized(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build a ragged array by splitting ``values`` into lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        return cls.sized(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's distinct values in ascending order, and their counts in that list."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        counts = np.diff(np.flatnonzero(is_first), append=len(values))
        return RaggedArray(values, self.bounds).where(is_first), counts


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Return ``range(start, start + size)`` for each start and size, as a ragged array."""
    shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return RaggedArray.sized(np.arange(len(shifts)) + shifts, sizes)


def slice_batches(batches: Batches, target_bytes: int = 1 << 19) -> Batches:
    """Yield slices of whole rows with about ``target_bytes`` of ``text``, to bound task memory."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 16, dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            is_run_start(end_offsets // target_bytes)
        ).tolist()
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def string_bytes(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each string's bytes. The array must not contain nulls."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return RaggedArray(np.frombuffer(data, np.uint8), bounds.astype(np.int64))


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text, which need not be valid UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()
