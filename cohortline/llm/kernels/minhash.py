"""Text shingling, MinHash half keys, and exact Jaccard comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cohortline.llm.kernels.arrays import Batches, RaggedArray, slice_batches
from cohortline.llm.kernels.words import ngrams, mix64, hash_whitespace_tokens


def shingle_sets(shingle_words: int, batches: Batches) -> Batches:
    """Yield the distinct shingle hashes of each document."""
    for batch in slice_batches(batches):
        shingles = _shingle_sets(batch["text"], shingle_words)
        signed_shingles = RaggedArray(shingles.values.view(np.int64), shingles.bounds)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "shingles": signed_shingles.to_arrow()}
        )


def sketches(
    shingle_words: int, half_keys: int, half_key_hashes: int, batches: Batches
) -> Batches:
    """Yield the size, 128-bit digest and half keys of each document's shingle set.

    Each half key combines ``half_key_hashes`` MinHash values.
    """
    seeds = np.arange(1, half_keys * half_key_hashes + 1, dtype=np.uint64)
    permutations = (mix64(seeds) | 1).reshape(half_keys, half_key_hashes)
    for batch in slice_batches(batches):
        shingles = _shingle_sets(batch["text"], shingle_words)
        non_empty = shingles.sizes > 0
        starts = shingles.bounds[:-1][non_empty]

        digests = np.zeros((2, batch.num_rows), np.uint64)
        digests[:, non_empty] = np.add.reduceat(
            [shingles.values, mix64(shingles.values)], starts, axis=1
        )
        keys = np.zeros((batch.num_rows, half_keys), np.uint64)
        permuted = np.empty_like(shingles.values)
        for multipliers in permutations.T:
            minhashes = [
                np.minimum.reduceat(
                    np.multiply(shingles.values, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
            keys[non_empty] = mix64(keys[non_empty] + np.column_stack(minhashes))

        key_lists = RaggedArray.sized(
            keys.view(np.int64).ravel(), np.full(batch.num_rows, half_keys)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": shingles.sizes,
                "digest": pa.StructArray.from_arrays(
                    digests.view(np.int64), ["high", "low"]
                ),
                "half_keys": key_lists.to_arrow(),
            }
        )


def link_components(threshold_percent: int, candidates: pa.Table) -> pa.Table:
    """Return edges linking components whose shingle sets meet the Jaccard similarity threshold.

    Each set outside the component ``group`` is compared with all candidates.
    """
    shingles = RaggedArray.from_arrow(candidates["shingles"].combine_chunks())
    vocabulary, shingle_ids = np.unique(shingles.values, return_inverse=True)
    components = candidates["component"].to_numpy().copy()
    sizes = shingles.sizes
    edges = []
    for row in np.flatnonzero(components != candidates["group"].to_numpy()):
        in_other_component = components != components[row]
        if not in_other_component.any():
            break
        shingle_mask = np.zeros(len(vocabulary), np.int32)
        shingle_mask[shingle_ids[shingles.bounds[row] : shingles.bounds[row + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            shingle_mask[shingle_ids], shingles.bounds[:-1], dtype=np.int64
        )
        is_similar = 100 * intersection_sizes >= threshold_percent * (
            sizes + sizes[row] - intersection_sizes
        )
        matched_components = np.unique(components[is_similar & in_other_component])
        edges += [(components[row], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return ngrams(hash_whitespace_tokens(texts), shingle_words).tally()[0]
