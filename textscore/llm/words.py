"""Tokenization and word shingling for a batch of texts, using flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace and kept in their original order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``, so string operations run only once per
    distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        rows = np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(encoded.dictionary, codes[is_word], rows[is_word], len(texts))

    def count(self, mask: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally only those selected by ``mask``."""
        return np.bincount(self.rows[mask], minlength=self.n_texts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every shingle of ``shingle_size`` words, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words, counts = len(words.codes), words.count()
    hashes = np.pad(words.vocabulary_hashes()[words.codes], (0, shingle_size))
    n_remaining = np.cumsum(counts)[words.rows] - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for offset, weight in enumerate(
        mix64(np.arange(shingle_size, dtype=np.uint64)) | 1
    ):
        shingles += hashes[offset : offset + n_words] * weight * (n_remaining > offset)
    is_start = n_remaining >= np.minimum(counts, shingle_size)[words.rows]
    return words.rows[is_start], mix64(shingles[is_start])


def shingle_ids(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The same shingles without hashing: within one call, two get the same number only if they have the same words."""
    words = Words.of(pc.ascii_lower(texts))
    n_words, counts = len(words.codes), words.count()
    codes = np.pad(words.codes + 1, (0, shingle_size))
    n_codes = len(words.vocabulary) + 1
    n_remaining = np.cumsum(counts)[words.rows] - np.arange(n_words)
    shingles = np.zeros(n_words, np.int64)
    for offset in range(shingle_size):
        if shingles.max(initial=0) >= np.iinfo(np.int64).max // n_codes:
            shingles = np.searchsorted(distinct(shingles), shingles)
        shingles *= n_codes
        shingles += codes[offset : offset + n_words] * (n_remaining > offset)
    is_start = n_remaining >= np.minimum(counts, shingle_size)[words.rows]
    return words.rows[is_start], shingles[is_start]


def distinct_values_by_text(
    rows: np.ndarray, values: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    """Return the ``distinct`` values per text. ``rows`` holds each value's text index and must be sorted ascending."""
    return [
        distinct(text_values)
        for text_values in np.split(
            values, np.searchsorted(rows, np.arange(1, n_texts))
        )
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers, ascending. Sorting is several times faster than the hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
