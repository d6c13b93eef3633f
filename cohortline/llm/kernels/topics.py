"""Token counting and keyword-based topic assignment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from cohortline.llm.kernels.arrays import slice_batches
from cohortline.llm.kernels.words import hash_alphanumeric_tokens


def count_tokens_and_assign_topics(
    keywords: Mapping[str, Sequence[str]], default_topic: str, texts: pa.Array
) -> pa.StructArray:
    """Return each text's token count and the topic with the most keyword hits (first on ties)."""
    topics = pa.array([default_topic, *keywords])
    keyword_hashes = hash_alphanumeric_tokens(
        pa.array(["", *map(" ".join, keywords.values())])
    )
    prefilter = np.zeros(1 << 16, bool)
    prefilter[keyword_hashes.values.astype(np.uint16)] = True

    token_counts = [np.zeros(0, np.int64)]
    topic_indices = [np.zeros(0, np.int64)]
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        tokens = hash_alphanumeric_tokens(batch["text"])
        candidates = tokens.where(prefilter[tokens.values.astype(np.uint16)])
        hits = [
            candidates.where(np.isin(candidates.values, topic_hashes)).sizes
            for topic_hashes in np.split(
                keyword_hashes.values, keyword_hashes.bounds[1:-1]
            )
        ]
        token_counts.append(tokens.sizes)
        topic_indices.append(np.argmax(hits, axis=0))
    columns = [np.concatenate(token_counts), topics.take(np.concatenate(topic_indices))]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "topic"])
