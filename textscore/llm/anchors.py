"""Select the suffixes to sort when searching for duplicate substrings.

Every window of ``window`` bytes has an anchor: the start of its minimizer, the short substring with the lowest hash.
Identical windows have their anchors at the same offset, and adjacent windows usually share one. The suffixes at the
anchors, each with its few preceding bytes, therefore represent all windows with about a hundred times fewer entries.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

from textscore.llm.suffix_runs import Suffix

# A document id, a byte offset in that document, and the bytes starting at that offset.
type Piece = tuple[int, int, bytes]

_BLOCK_BYTES = 2**16
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Anchors:
    """Minimizer-based anchor selection.

    ``crowded`` holds the hot keys: hashes of anchor substrings that occur in too many distinct contexts for one task.
    Their windows are re-anchored on a longer substring, up to the whole window. The choice of hot keys does not affect
    which duplicates are found.
    """

    window: int
    crowded: frozenset[int] = frozenset()

    @property
    def depths(self) -> list[int]:
        """The minimizer lengths to try, in increasing order."""
        return sorted({max(1, self.window * eighths // 8) for eighths in (1, 4, 7, 8)})

    def suffixes(
        self, docs: Iterable[tuple[int, bytes]], n_buckets: int = 2**63
    ) -> Iterator[Suffix]:
        """Yield the suffixes at the anchors, truncated to their windows and bucketed by minimizer hash."""
        return self._suffixes(
            ((doc_id, 0, text) for doc_id, text in docs), self.depths, n_buckets
        )

    def _suffixes(
        self, pieces: Iterable[Piece], depths: list[int], n_buckets: int
    ) -> Iterator[Suffix]:
        depth, *remaining_depths = depths
        hot_keys = self.crowded if remaining_depths else ()
        for block in self._blocks(pieces):
            data = b"".join(text for _, _, text in block)
            to_reanchor = []
            for doc_id, shift, start, anchor, end in self._stretches(
                block, data, depth
            ):
                key = xxhash.xxh3_64_intdigest(data[anchor : anchor + depth]) >> 1
                if key in hot_keys:
                    to_reanchor.append((doc_id, start + shift, data[start:end]))
                else:
                    yield data[anchor:end], data[
                        start:anchor
                    ], doc_id, anchor + shift, key % n_buckets
            if to_reanchor:
                yield from self._suffixes(to_reanchor, remaining_depths, n_buckets)

    def _blocks(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Batch pieces into blocks that fit the CPU cache. Long pieces are split with overlap so no window is lost."""
        block, size = [], 0
        for doc_id, offset, text in pieces:
            for start in range(0, len(text) - self.window + 1, _BLOCK_BYTES):
                chunk = text[start : start + _BLOCK_BYTES + self.window - 1]
                block.append((doc_id, offset + start, chunk))
                if (size := size + len(chunk)) >= _BLOCK_BYTES:
                    yield block
                    block, size = [], 0
        if block:
            yield block

    def _stretches(
        self, block: list[Piece], data: bytes, depth: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(doc_id, shift, start, anchor, end)`` for each run of windows that share an anchor.

        Offsets are relative to ``data``; adding ``shift`` converts them to document offsets.
        """
        hashes = (
            _reduce_sliding_windows(
                np.frombuffer(data, np.uint8).astype(np.uint32), depth, _combine_hashes
            )
            * _GOLDEN_RATIO
        )
        hashes_with_offsets = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        anchors = _reduce_sliding_windows(
            hashes_with_offsets, self.window - depth + 1, np.minimum
        ) & (2**31 - 1)

        doc_ids, doc_offsets, sizes = np.array(
            [(doc_id, offset, len(text)) for doc_id, offset, text in block]
        ).T
        piece_starts = np.cumsum(sizes) - sizes
        start_limits = piece_starts + sizes - self.window + 1
        bounds = np.unique(
            np.concatenate(
                (
                    np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                    piece_starts,
                    start_limits,
                )
            )
        )
        piece_indices = np.searchsorted(piece_starts, bounds[:-1], side="right") - 1
        in_piece = bounds[:-1] < start_limits[piece_indices]
        piece_indices = piece_indices[in_piece]
        starts = bounds[:-1][in_piece]
        ends = bounds[1:][in_piece] + self.window - 1
        columns = (
            doc_ids[piece_indices],
            (doc_offsets - piece_starts)[piece_indices],
            starts,
            anchors[starts],
            ends,
        )
        return zip(*(column.tolist() for column in columns))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 15)) * _GOLDEN_RATIO + right


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, by repeatedly doubling the width covered."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered += step
    return values
