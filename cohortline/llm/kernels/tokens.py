"""Tokenization, token counting and text scoring for a class-based language model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cohortline.llm.kernels.arrays import (
    Batches,
    RaggedArray,
    slice_batches,
    string_bytes,
)
from cohortline.llm.kernels.exchange import BlockLayout, count_neighbours
from cohortline.llm.kernels.words import mix64, whole_hashes

# Appended to every text. It is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"
_SUFFIX_BYTES = 3
_BATCH_ROWS = 1 << 16
_SLICE_BYTES = 1 << 20
# A task flushes its partial counts to Spark once it has buffered this many words or n-grams.
_HELD_WORDS, _HELD_NGRAMS = 1 << 19, 1 << 22


class Units(NamedTuple):
    """The in-memory vocabulary: one unit per entry in ``words``, plus suffix buckets for others."""

    words: pa.Array
    endings: int

    @property
    def size(self) -> int:
        """The number of units."""
        return len(self.words) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(
            ranks >= 0, ranks, len(self.words) + _suffix_buckets(words, self.endings)
        )


class WordCounts:
    """A hash table of word counts, built once per task; Arrow would rebuild its own per slice.

    Hash matches are verified by comparing the words. If two stored words collide, the second is
    not found and is treated as a rare word.
    """

    def __init__(self, words: pa.Array, counts: np.ndarray):
        hashes, first_indices = np.unique(whole_hashes(words), return_index=True)
        self._hashes = pd.Index(hashes)
        self._words = words.take(first_indices)
        self._counts = counts[first_indices]

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the count of each word, or 0 if it is not in the table."""
        indices = np.maximum(self._hashes.get_indexer(whole_hashes(words)), 0)
        found = pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return np.where(found, self._counts[indices], 0)


class WordCodes:
    """A hash table mapping words to the ``codes`` of their units, built once per task."""

    def __init__(self, units: Units, codes: np.ndarray):
        self._units, self._codes = units, codes
        self._ranks = WordCounts(units.words, 1 + np.arange(len(units.words)))
        self._clashing = np.flatnonzero(self._ranks.of(units.words) == 0)

    def of(self, words: pa.Array, batch: pa.RecordBatch) -> np.ndarray:
        """Return each word's code from the ``joined`` column, falling back to its unit's code."""
        vocab = self._units.words
        ranks = self._ranks.of(words)
        suffix_units = len(vocab) + _suffix_buckets(words, self._units.endings)
        word_codes = self._codes[np.where(ranks > 0, ranks - 1, suffix_units)]
        overrides = [(vocab.take(self._clashing), self._codes[self._clashing])]
        if "joined" in batch.schema.names:
            overrides.append(batch["joined"].flatten().flatten())
        for keys, codes in overrides:
            if len(keys):
                indices = (
                    pc.index_in(words, keys.cast(pa.string())).fill_null(-1).to_numpy()
                )
                word_codes[indices >= 0] = np.asarray(codes)[indices[indices >= 0]]
        return word_codes


class Scorer(NamedTuple):
    """The model parameters that each task keeps in memory. All logarithms are base 10."""

    units: Units
    classes: np.ndarray
    log_transitions: np.ndarray
    log_class_masses: np.ndarray
    frequent_words: pa.Array
    frequent_counts: np.ndarray

    def score(self, batches: Batches) -> Batches:
        """Yield each text's token counts, class and frequent-word scores, and rare words."""
        order = self.log_transitions.ndim
        n_classes = len(self.log_transitions)
        count_lookup = WordCounts(self.frequent_words, self.frequent_counts)
        class_lookup = WordCodes(self.units, self.classes)
        for batch in slice_batches(batches, _SLICE_BYTES):
            words, tokens = tokenize(batch["text"])
            classes = RaggedArray(
                class_lookup.of(words, batch)[tokens.values], tokens.bounds
            )
            transitions = self.log_transitions.ravel()[
                _ngram_keys(classes, order, n_classes)
            ]
            counts = count_lookup.of(words)
            log_counts = np.where(counts > 0, np.log10(counts + 0.5), 0)
            is_frequent = (counts > 0)[tokens.values]
            per_token = {
                "n_known": is_frequent.astype(np.int64),
                "word_score": log_counts[tokens.values],
                "class_score": transitions - self.log_class_masses[classes.values],
            }
            rare, freqs = tokens.where(~is_frequent).tally()
            entries = pa.StructArray.from_arrays(
                [words.take(rare.values), freqs], ["word", "times"]
            )
            starts = tokens.bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.sizes,
                    **{
                        name: np.add.reduceat(values, starts)
                        for name, values in per_token.items()
                    },
                    "rare": RaggedArray(entries, rare.bounds).to_arrow(),
                }
            )


def tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct tokens and each text encoded as indices into them."""
    words, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
    return vocab, _append_end_tokens(
        encoded.indices.to_numpy(), offsets, len(encoded.dictionary)
    )


def count_words(endings: int, batches: Batches) -> Batches:
    """Yield partial counts of all tokens, each with its suffix bucket."""

    def flush(buffer: list[pa.Table]) -> Batches:
        grouped = pa.concat_tables(buffer).group_by("word", use_threads=False)
        for chunk in grouped.aggregate([("count", "sum")]).to_batches(_BATCH_ROWS):
            word, count = chunk["word"], chunk["count_sum"]
            yield pa.record_batch(
                {"word": word, "ending": _suffix_buckets(word, endings), "count": count}
            )
        pa.default_memory_pool().release_unused()

    buffer = []
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, tokens = tokenize(batch["text"])
        buffer.append(pa.table({"word": words, "count": np.bincount(tokens.values)}))
        if sum(map(len, buffer)) >= _HELD_WORDS:
            yield from flush(buffer)
            buffer = []
    if buffer:
        yield from flush(buffer)


def count_ngrams(
    units: Units, codes: np.ndarray, order: int, base: int, batches: Batches
) -> Batches:
    """Yield partial n-gram counts over ``codes[unit]``, keyed by integers of ``order`` digits."""

    def flush(buffer: list[np.ndarray]) -> Batches:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        for start in range(0, len(keys), _BATCH_ROWS):
            unique_keys, counts = np.unique(
                keys[start : start + _BATCH_ROWS], return_counts=True
            )
            yield pa.record_batch(
                {"key": unique_keys.astype(np.int64), "count": counts}
            )

    buffer, code_lookup = [], WordCodes(units, codes)
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, tokens = tokenize(batch["text"])
        symbols = RaggedArray(
            code_lookup.of(words, batch)[tokens.values], tokens.bounds
        )
        buffer.append(
            _ngram_keys(symbols, order, base).astype(np.min_scalar_type(base**order))
        )
        if sum(map(len, buffer)) >= _HELD_NGRAMS:
            yield from flush(buffer)
    if buffer:
        yield from flush(buffer)


def count_held_pairs(units: Units, blocks: BlockLayout, batches: Batches) -> Batches:
    """Return partial counts, by block, of the bigrams whose units are both in memory."""
    n_words = len(units.words)
    n_joined = blocks.units - units.size
    pairs = _iter_bigrams(units, blocks, batches, held=True)
    return count_neighbours(
        blocks, (pair - n_joined * (pair >= n_words) for pair in pairs)
    )


def other_pairs(units: Units, blocks: BlockLayout, batches: Batches) -> Batches:
    """Yield one row for each unit bigram that :func:`count_held_pairs` excludes."""
    for first, second in _iter_bigrams(units, blocks, batches, held=False):
        yield pa.record_batch({"first": first, "second": second})


def other_words(units: Units, batches: Batches) -> Batches:
    """Yield each text's ``key`` with its distinct words that are not in ``units.words``."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, tokens = tokenize(batch["text"])
        missing, _ = tokens.where(
            (units.of(words) >= len(units.words))[tokens.values]
        ).tally()
        keys = batch["key"].take(missing.owners)
        yield pa.record_batch({"key": keys, "word": words.take(missing.values)})


def _iter_bigrams(
    units: Units, blocks: BlockLayout, batches: Batches, held: bool
) -> Iterator[np.ndarray]:
    unit_lookup = WordCodes(units, blocks.held)
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, tokens = tokenize(batch["text"])
        unit_ids = unit_lookup.of(words, batch)[tokens.values]
        # Every text ends with the end token, so rolling also places one before every text.
        pairs = np.stack([np.roll(unit_ids, 1), unit_ids])
        in_memory = (pairs < len(units.words)) | (pairs >= blocks.units - units.endings)
        yield pairs.compress(in_memory.all(axis=0) == held, axis=1)


def _ngram_keys(symbols: RaggedArray, order: int, base: int) -> np.ndarray:
    """Encode the n-gram ending at each symbol. Texts are left-padded with 0, the end symbol."""
    keys = shifted = symbols.values
    for lag in range(1, order):
        shifted = np.roll(shifted, 1)
        shifted[symbols.bounds[:-1]] = 0
        keys = keys + shifted * base**lag
    return keys


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, along with each text's offsets."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    tokens = split.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = (
        RaggedArray.sized(is_word, split.value_lengths().to_numpy())
        .where(is_word)
        .bounds
    )
    return tokens.filter(is_word), offsets


def _append_end_tokens(
    token_ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> RaggedArray:
    return RaggedArray(
        np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )


def _suffix_buckets(words: pa.Array, endings: int) -> np.ndarray:
    data, offsets = string_bytes(words)
    suffixes = np.zeros(len(words), np.uint32)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8 | data[np.maximum(offsets[1:] - from_end, offsets[:-1])]
        )
    return (mix64(suffixes.astype(np.uint64)) % endings).astype(np.int64)
