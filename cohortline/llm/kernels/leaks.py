"""Detect benchmark leakage by retrieving test items for each passage and verifying the hits."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortline.llm.kernels.arrays import (
    Batches,
    RaggedArray,
    slice_batches,
    is_run_start,
)
from cohortline.llm.kernels.retrieval import InvertedIndex
from cohortline.llm.kernels.words import (
    rolling_hashes,
    ngrams,
    hash_alphanumeric_tokens,
)

_FINDINGS_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "item_id": pa.int64(),
        "leak": pa.string(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


class MatchingConfig(NamedTuple):
    """Settings for passage splitting, candidate retrieval and verification.

    Passages start every ``stride_words`` and overlap the next by ``overlap_words``. Index terms
    are n-grams of ``term_words`` words. Retrieval is guaranteed if a passage contains
    ``sure_terms`` of an item's terms, or ``min_overlap`` times the question's term count if that
    is smaller. The overlap of a question or answer is the fraction of its distinct n-grams of
    ``ngram_words`` words found in or near the passage; shorter ones must match in full. Matched
    parts totalling fewer than ``min_words`` words are indistinguishable from ordinary prose, so a
    short question only counts if its answer also matches.
    """

    stride_words: int = 96
    overlap_words: int = 32
    term_words: int = 2
    sure_terms: int = 8
    ngram_words: int = 3
    min_overlap: float = 0.5
    min_words: int = 5
    excerpt_words: int = 13


class ItemIndex:
    """Index of a benchmark shard with ``item_id``, ``question`` and ``text`` (question + answer)."""

    def __init__(self, items: pa.Table, config: MatchingConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._words = hash_alphanumeric_tokens(items["text"])
        questions = hash_alphanumeric_tokens(items["question"])
        self._question_sizes = questions.sizes
        question_term_counts = ngrams(questions, config.term_words).tally()[0].sizes
        required_terms = np.ceil(config.min_overlap * question_term_counts).astype(
            np.int64
        )
        required_terms[(required_terms == 0) | (required_terms > config.sure_terms)] = (
            config.sure_terms
        )
        self._index = InvertedIndex(
            ngrams(self._words, config.term_words), required_terms
        )

    def find(self, batches: Batches) -> Batches:
        """Yield the best passage match for each pair of document and leaked item."""
        for batch in slice_batches(batches, 1 << 20):
            tokens = hash_alphanumeric_tokens(batch["text"])
            best_matches: dict[tuple[int, int], dict] = {}
            for row, start, item, score in self._retrieve(tokens):
                doc_tokens = tokens.values[tokens.bounds[row] : tokens.bounds[row + 1]]
                if finding := self._verify(doc_tokens, start, item):
                    finding |= {"row": row, "item_id": self._ids[item], "bm25": score}
                    best_matches[row, item] = max(
                        finding,
                        best_matches.get((row, item), finding),
                        key=_leak_sort_key,
                    )
            findings = pa.RecordBatch.from_pylist(
                list(best_matches.values()), _FINDINGS_SCHEMA
            )
            yield findings.set_column(
                0, "document", batch["document"].take(findings["row"])
            )

    def _retrieve(self, tokens: RaggedArray) -> Iterator[tuple[int, int, int, float]]:
        """Yield the row, passage start offset, item index and BM25 score of each hit."""
        stride = self._matching.stride_words
        term_hashes = ngrams(tokens, self._matching.term_words)
        positions, terms = self._index.known(term_hashes.values)
        rows = np.searchsorted(term_hashes.bounds, positions, side="right") - 1
        passage_indices, offsets = np.divmod(
            positions - term_hashes.bounds[rows], stride
        )

        # Identify each passage by the position of its first term.
        in_previous_passage = (offsets < self._matching.overlap_words) & (
            passage_indices > 0
        )
        passages = np.append(
            positions - offsets, (positions - offsets - stride)[in_previous_passage]
        )
        radix = len(self._index.terms) + 1
        pair_keys = np.sort(
            passages * radix + np.append(terms, terms[in_previous_passage])
        )
        for passage, item, score in self._index.search(
            *np.divmod(pair_keys[is_run_start(pair_keys)], radix)
        ):
            row = int(np.searchsorted(term_hashes.bounds, passage, side="right")) - 1
            yield row, passage - int(term_hashes.bounds[row]), item, score

    def _verify(self, doc_tokens: np.ndarray, start: int, item: int) -> dict | None:
        config = self._matching
        item_tokens = self._words.values[
            self._words.bounds[item] : self._words.bounds[item + 1]
        ]
        end = start + config.stride_words + config.overlap_words
        window = doc_tokens[max(start - len(item_tokens), 0) : end + len(item_tokens)]
        question_overlap, answer_overlap = (
            (
                _ngram_overlap(part, window, min(config.ngram_words, len(part)))
                if len(part)
                else None
            )
            for part in np.split(item_tokens, [self._question_sizes[item]])
        )
        has_question, has_answer = (
            (overlap or 0) >= config.min_overlap
            for overlap in (question_overlap, answer_overlap)
        )
        num_matched_words = (
            len(item_tokens) if has_answer else self._question_sizes[item]
        )
        if has_question and num_matched_words >= config.min_words:
            leak_type = "question_and_answer" if has_answer else "question"
        elif _ngram_overlap(item_tokens, window, config.excerpt_words) > 0:
            leak_type = "excerpt"
        else:
            return None
        return {
            "leak": leak_type,
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
        }


def _ngram_overlap(tokens: np.ndarray, window: np.ndarray, ngram_size: int) -> float:
    hashes = set(rolling_hashes(tokens, ngram_size).tolist())
    return len(hashes.intersection(rolling_hashes(window, ngram_size).tolist())) / max(
        len(hashes), 1
    )


def _leak_sort_key(found: dict) -> tuple[float, float]:
    return (found["question_overlap"] or 0) + (found["answer_overlap"] or 0), found[
        "bm25"
    ]
