"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang, "One Permutation
Hashing", 2012). Empty bins are filled from non-empty ones (Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017). Only a few low bits of each bin are stored, and the estimate corrects for random collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.llm.tasks import with_text_columns
from textscore.llm.words import mix64, shingle_hashes

_WORD_BITS = 32
_PROBES_PER_BATCH = 2**18


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``n_bins * bits`` bits. Only fingerprints built with the same settings are comparable."""

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.n_bins < 1
            or self.n_bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                f"Bins must have 1, 2, 4 or 8 bits each and a multiple of {_WORD_BITS} bits in all."
            )

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the packed fingerprint of each full text.

        All rows are preserved, regardless of their other columns. Identical texts get identical fingerprints. Null,
        empty and blank texts share a single fingerprint that is distinct from all others.
        """
        return with_text_columns(
            docs,
            text_col,
            lambda texts: {output_col: self.of_texts(texts)},
            f"`{output_col}` binary",
        )

    def of_texts(self, texts: pa.Array) -> list[bytes]:
        """Compute the fingerprints for a batch of texts."""
        rows, hashes = shingle_hashes(texts, self.shingle_words)
        flat_indices = rows * self.n_bins + ((hashes >> 32) * self.n_bins >> 32).astype(
            np.int64
        )
        min_hashes = np.full((len(texts), self.n_bins), np.iinfo(np.uint64).max)
        is_filled = np.zeros(min_hashes.shape, bool)
        np.minimum.at(min_hashes.reshape(-1), flat_indices, hashes)
        is_filled.reshape(-1)[flat_indices] = True
        is_filled[~is_filled.any(axis=1)] = True
        self._densify(min_hashes, is_filled)
        # Salt with the bin index so that random collisions of a copied hash are independent across bins.
        low_bytes = mix64(min_hashes + np.arange(self.n_bins, dtype=np.uint64)).astype(
            np.uint8
        )
        low_bits = np.unpackbits(low_bytes[:, :, None], axis=2)[:, :, 8 - self.bits :]
        return [
            packed.tobytes()
            for packed in np.packbits(low_bits.reshape(len(texts), -1), axis=1)
        ]

    def _densify(self, min_hashes: np.ndarray, is_filled: np.ndarray) -> None:
        """Fill empty bins in place from non-empty ones, using a per-bin random probe sequence shared by all texts."""
        rows, bins = np.nonzero(~is_filled)
        attempt = 0
        while len(rows):
            n_attempts = max(1, min(attempt, _PROBES_PER_BATCH // len(rows)))
            seeds = (
                np.arange(attempt, attempt + n_attempts) * self.n_bins
                + np.arange(self.n_bins)[:, None]
            )
            probes = (mix64(seeds.astype(np.uint64)) % self.n_bins).astype(np.int64)[
                bins
            ]
            hits = is_filled[rows[:, None], probes]
            found = hits.any(axis=1)
            min_hashes[rows[found], bins[found]] = min_hashes[
                rows[found], probes[found, hits[found].argmax(axis=1)]
            ]
            rows = rows[~found]
            bins = bins[~found]
            attempt = attempt + n_attempts

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprint columns. Return null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def add_mismatch_count(acc: Column, offset: Column) -> Column:
            words = [
                F.conv(F.hex(F.substring(side, offset, _WORD_BITS // 8)), 16, 10)
                for side in (left, right)
            ]
            xor_bits = words[0].cast("long").bitwiseXOR(words[1].cast("long"))
            # Adding all ones to a bin's lower bits carries into its highest bit unless they are all zero.
            carry_mask = low_bit_mask * (2 ** (self.bits - 1) - 1)
            mismatch_bits = (xor_bits.bitwiseAND(carry_mask) + carry_mask).bitwiseOR(
                xor_bits
            )
            return acc + F.bit_count(
                mismatch_bits.bitwiseAND(low_bit_mask << (self.bits - 1))
            )

        offsets = F.sequence(
            F.lit(1), F.lit(self.n_bins * self.bits // 8), F.lit(_WORD_BITS // 8)
        )
        match_rate = (
            1 - F.aggregate(offsets, F.lit(0), add_mismatch_count) / self.n_bins
        )
        collision_prob = 2.0**-self.bits
        similarity = F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )
        return F.when(left.isNotNull() & right.isNotNull(), similarity)
