"""Hash lines into keys, and update and probe the cuckoo filters that store them."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from cohortline.llm.kernels import cuckoo
from cohortline.llm.kernels.arrays import Batches, texts_to_bytes, slice_batches


def line_keys(min_chars: int, batches: Batches) -> Batches:
    """Yield each line's document, line number, and the high and low halves of its 128-bit hash.

    Lines are lowercased and stripped first, then skipped if shorter than ``min_chars``.
    """
    for batch in slice_batches(batches, 1 << 22):
        rows, line_numbers, digests = [], [], []
        for row, text in enumerate(texts_to_bytes(batch["text"])):
            for line_number, line in enumerate(text.lower().split(b"\n")):
                stripped = line.strip()
                if (
                    len(stripped) >= 4 * min_chars
                    or len(stripped.decode(errors="replace")) >= min_chars
                ):
                    rows.append(row)
                    line_numbers.append(line_number)
                    digests.append(blake2b(stripped, digest_size=16).digest())
        digest_halves = np.frombuffer(b"".join(digests), "<i8")
        yield pa.record_batch(
            {
                "document": batch["document"].take(pa.array(rows, pa.int32())),
                "number": pa.array(line_numbers, pa.int32()),
                "high": digest_halves[::2],
                "low": digest_halves[1::2],
            }
        )


def probe(filters: np.ndarray, batches: Batches) -> Batches:
    """Yield the lines whose keys may be present in ``filters``, which has one filter per shard."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        keys = batch["low"].to_numpy()
        yield batch.filter(cuckoo.contains(filters, shards, keys))


def probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the keys that may be present in a single shard's filter."""
    low_bits = keys["low"].to_numpy()
    maybe_present = cuckoo.contains(
        _load_filter(stored)[None], np.zeros_like(low_bits), low_bits
    )
    return keys.select(["high", "low"]).filter(maybe_present)


def update_filter(
    key: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply inserts and deletes to one shard's filter, returning null ``slots`` on overflow."""
    table = _load_filter(stored)
    keys = changes["low"].to_numpy()
    is_insert = changes["added"].to_numpy()
    cuckoo.remove(table, np.sort(keys[~is_insert]))
    slots = table.tobytes() if cuckoo.add(table, np.sort(keys[is_insert])) else None
    return pa.table(
        {"shard": pa.array(key, pa.int64()), "slots": pa.array([slots], pa.binary())}
    )


def _load_filter(stored: pa.Table) -> np.ndarray:
    return (
        cuckoo.from_bytes(stored["slots"][0].as_py())
        if stored.num_rows
        else cuckoo.empty_filter()
    )
