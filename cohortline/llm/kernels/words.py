"""Vectorized 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortline.llm.kernels.arrays import (
    RaggedArray,
    ragged_ranges,
    texts_to_bytes,
    string_bytes,
)

_SPACE = ord(" ")
_WHITESPACE_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + "\t\n\v\f\r").encode(),
    (string.ascii_lowercase + " " * 5).encode(),
)
_PUNCTUATION_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each token, lowercasing ASCII letters only."""
    return _hash_words(*_translate_and_concat(texts, _WHITESPACE_TRANSLATION))


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each alphanumeric token after Unicode lowercasing. Texts must be valid UTF-8."""
    data, starts = _translate_and_concat(pc.utf8_lower(texts), _PUNCTUATION_TRANSLATION)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    # Latin-1 symbols are U+0080 to U+00BF; general and CJK punctuation start at U+2000 and U+3000.
    symbols = lead_offsets[data[lead_offsets] == 0xC2]
    punct = lead_offsets[
        np.isin(data[lead_offsets], (0xE2, 0xE3)) & (data[lead_offsets + 1] == 0x80)
    ]
    data[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = _SPACE
    return _hash_words(data, starts)


def whole_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string as is, without tokenization or normalization."""
    data, offsets = string_bytes(strings)
    return _hash_byte_ranges(
        np.append(data, np.zeros(8, np.uint8)), offsets[:-1], np.diff(offsets)
    )


def rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` consecutive words."""
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = word_hashes[:n_windows]
    for offset in range(1, window_size):
        hashes = hashes * _GOLDEN_RATIO + word_hashes[offset : offset + n_windows]
    return mix64(hashes)


def ngrams(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash each text's n-grams in order. A text under ``n`` words yields one, or none if empty."""
    lengths = word_hashes.sizes
    starts = word_hashes.bounds[:-1] + np.arange(len(lengths)) * n
    padded = np.zeros(len(word_hashes.values) + len(lengths) * n, np.uint64)
    padded[ragged_ranges(starts, lengths).values] = word_hashes.values
    positions = ragged_ranges(starts, np.maximum(lengths - n + 1, lengths > 0))
    return RaggedArray(rolling_hashes(padded, n)[positions.values], positions.bounds)


def _translate_and_concat(
    texts: pa.Array, table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated texts in one space-padded buffer, and the offset just before each."""
    raw = texts_to_bytes(texts)
    data = bytearray(b" ").join([b"", *raw, b" " * 8]).translate(table)
    return np.frombuffer(data, np.uint8), np.cumsum(
        [0, *(len(text) + 1 for text in raw)]
    )


def _hash_words(data: np.ndarray, text_starts: np.ndarray) -> RaggedArray:
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return RaggedArray(
        _hash_byte_ranges(data, starts, lengths), np.searchsorted(starts, text_starts)
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks, using an overlapping uint64 view with a 1-byte stride."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content_hashes = mix64(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return mix64(content_hashes + remaining.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    tail_chunks = ragged_ranges(
        np.ones(len(long_ids), np.int64), (lengths[long_ids] - 1) // 8
    )
    range_ids = long_ids[tail_chunks.owners]
    offsets = 8 * tail_chunks.values
    tail_hashes = hash_chunks(starts[range_ids] + offsets, lengths[range_ids] - offsets)
    hashes[long_ids] += np.add.reduceat(tail_hashes, tail_chunks.bounds[:-1])
    return hashes
