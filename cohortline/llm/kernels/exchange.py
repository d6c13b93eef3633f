"""One iteration of exchange clustering over per-unit neighbour counts.

The objective is the likelihood of a class bigram model (Kneser and Ney, 1993). A batch has one row
per ``block`` of units, with ``packed`` bigram counts for the units that tasks keep in memory. For
any remaining units, ``joined`` contains their neighbour counts by class and ``members`` their class
assignments. Class 0 is reserved for the end-of-text marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortline.llm.kernels.arrays import Batches, is_run_start

_BLOCK_UNITS, _LEAST_BLOCKS = 64, 4096
# Number of pairs a task buffers before aggregating, and number of gains it computes per chunk.
_HELD_PAIRS, _HELD_GAINS = 1 << 21, 1 << 16


class BlockLayout(NamedTuple):
    """Round-robin assignment of units to blocks.

    ``units`` is the total unit count, and ``held`` lists the unit IDs that tasks keep in memory.
    """

    held: np.ndarray
    units: int

    @property
    def size(self) -> int:
        """The number of blocks."""
        return max(-(-self.units // _BLOCK_UNITS), _LEAST_BLOCKS)

    @property
    def width(self) -> int:
        """The number of contexts per unit: each in-memory unit on either side, plus itself."""
        return 2 * len(self.held) + 1


def count_neighbours(blocks: BlockLayout, pairs: Iterator[np.ndarray]) -> Batches:
    """Yield partial counts per block from two-row arrays of bigram indices into ``blocks.held``."""
    slot, block = np.divmod(blocks.held, blocks.size)
    key_offsets = (block * _BLOCK_UNITS + slot) * blocks.width
    keys_per_block = _BLOCK_UNITS * blocks.width

    def flush_buffer(buffer: list[np.ndarray]) -> Batches:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        bounds = np.searchsorted(
            keys, np.arange(blocks.size + 1) * keys_per_block
        ).tolist()
        rows = {
            block: _pack_counts(
                *np.unique(keys[start:end] - block * keys_per_block, return_counts=True)
            )
            for block, (start, end) in enumerate(pairwise(bounds))
            if start < end
        }
        if rows:
            yield pa.record_batch({"block": list(rows), "packed": list(rows.values())})

    buffer = []
    for left, right in pairs:
        for unit, neighbour in ((left, right), (right, left + len(blocks.held))):
            buffer.append(
                key_offsets[unit] + np.where(left == right, blocks.width - 1, neighbour)
            )
        if sum(map(len, buffer)) >= 2 * _HELD_PAIRS:
            yield from flush_buffer(buffer)
    if buffer:
        yield from flush_buffer(buffer)


def merge_blocks(batches: Batches) -> Batches:
    """Merge partial counts into one row per block. The input must be sorted by block."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for block, block_rows in groupby(rows, itemgetter(0)):
        buffer, num_pending = [], 0
        for _, packed in block_rows:
            buffer.append(_unpack_counts(packed))
            num_pending += len(buffer[-1][0])
            if num_pending >= _HELD_PAIRS:
                buffer, num_pending = [_sum_counts(buffer)], 0
        yield pa.record_batch(
            {"block": [block], "packed": [_pack_counts(*_sum_counts(buffer))]}
        )


def log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the log-likelihood of a class bigram count matrix, up to a constant."""
    return float(_x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum())


def class_bigrams(
    blocks: BlockLayout, classes: np.ndarray, size: int, batches: Batches
) -> Batches:
    """Yield a task's partial counts for the ``size`` by ``size`` class bigram matrix."""
    totals = np.zeros((size, size))
    for _, unit_classes, profiles in _iter_context_profiles(
        blocks, classes, size, batches
    ):
        np.add.at(totals, unit_classes, profiles[:, :size])
        np.add.at(totals, (unit_classes, unit_classes), profiles[:, -1] / 2)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"key": cells, "count": totals.flat[cells].astype(np.int64)})


def best_moves(
    blocks: BlockLayout, classes: np.ndarray, bigrams: np.ndarray, batches: Batches
) -> Batches:
    """Yield each unit that gains from reassignment and its best class, with all others fixed."""
    matrix = bigrams.astype(float)
    chunk_size = max(_HELD_GAINS // bigrams.size, 1)
    for units, unit_classes, profiles in _iter_context_profiles(
        blocks, classes, len(matrix), batches
    ):
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(units), chunk_size)
        )
        best = np.concatenate(
            [
                _best_classes(matrix, unit_classes[chunk], profiles[chunk])
                for chunk in chunks
            ]
        )
        if (moved := best != unit_classes).any():
            yield pa.record_batch({"unit": units[moved], "best": best[moved]})


def _iter_context_profiles(
    blocks: BlockLayout, classes: np.ndarray, size: int, batches: Batches
) -> Iterator[tuple]:
    """Yield each block's units, their classes, and their neighbour counts by side and class."""
    num_columns, width = 2 * size + 1, blocks.width
    context_to_column = np.concatenate([classes, classes + size, [2 * size]])
    context_to_column = context_to_column.astype(np.min_scalar_type(num_columns))
    for row in (row for batch in batches for row in batch.to_struct_array()):
        units = np.arange(row["block"].as_py(), blocks.units, blocks.size)
        unit_classes = classes[np.searchsorted(blocks.held, units)]
        profiles = np.zeros(len(units) * num_columns)
        if row["packed"].is_valid:
            keys, counts = _unpack_counts(row["packed"].as_py())
            slots = keys // width
            flat_indices = slots * num_columns + context_to_column[keys - slots * width]
            profiles += np.bincount(flat_indices, counts, len(profiles))
        if "joined" in row.keys() and row["joined"].is_valid:
            unit, column, counts = (
                field.to_numpy() for field in row["joined"].values.flatten()
            )
            profiles[unit // blocks.size * num_columns + column] += counts
        if "members" in row.keys() and row["members"].is_valid:
            unit, member_classes = (
                field.to_numpy() for field in row["members"].values.flatten()
            )
            unit_classes[unit // blocks.size] = member_classes
        yield units, unit_classes, profiles.reshape(-1, num_columns)


def _best_classes(
    bigrams: np.ndarray, unit_classes: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    size = len(bigrams)
    right_counts = profiles[:, :size]
    left_counts = profiles[:, size:-1]
    self_counts = profiles[:, -1:] / 2
    is_current = unit_classes[:, None] == np.arange(size)
    diagonal_counts = right_counts + left_counts + self_counts
    occurrences = right_counts.sum(axis=1, keepdims=True) + self_counts
    gains = _gain(bigrams.diagonal() - diagonal_counts * is_current, diagonal_counts)
    gains -= 2 * _gain(bigrams.sum(axis=1) - occurrences * is_current, occurrences)

    for matrix, side_counts, opposite_counts in (
        (bigrams.T, right_counts, left_counts),
        (bigrams, left_counts, right_counts),
    ):
        unit, neighbour_class = np.nonzero(side_counts)
        counts = side_counts[unit, neighbour_class]
        rows = np.arange(len(unit))
        is_same_class = neighbour_class == unit_classes[unit]
        base_counts = matrix[neighbour_class]
        base_counts[rows, unit_classes[unit]] -= counts
        base_counts[is_same_class] -= opposite_counts[unit[is_same_class]]
        cell_gains = _gain(base_counts, counts[:, None])
        cell_gains[rows, neighbour_class] = 0
        starts = np.flatnonzero(is_run_start(unit))
        gains[unit[starts]] += np.add.reduceat(cell_gains, starts)
    is_better = gains[:, 1:].max(axis=1) > gains[is_current] + 1e-6
    return np.where(is_better, 1 + gains[:, 1:].argmax(axis=1), unit_classes)


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialise ascending keys and counts. Delta encoding and byte shuffling aid compression."""
    values = np.concatenate([keys[:1], keys[1:] - keys[:-1], counts]).astype("<i8")
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8
    )
    deltas, counts = (
        np.stack(byte_planes.reshape(8, -1), axis=1).view("<i8").reshape(2, -1)
    )
    return np.cumsum(deltas), counts


def _sum_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _gain(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
