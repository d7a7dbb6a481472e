"""Sorted suffix runs: front coding for the shuffle, and merging with an LCP-aware (longest common prefix) loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (bytes starting at the position, preceding bytes, document id, position, sort bucket)
type Suffix = tuple[bytes, bytes, int, int, int]

# A sorted run yields (length of the LCP with the previous suffix, suffix) pairs.
type Run = Iterator[tuple[int, Suffix]]

_N_FIELDS = 6
_EXHAUSTED = (-1, None)


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes are equal."""
    end = min(len(left), len(right))
    if known == end or left[known] != right[known]:
        return known
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress a non-empty sorted run. Each key omits the prefix it shares with the previous key."""
    keys, left_contexts, *location_fields = zip(*suffixes)
    lcps = [0, *map(common_prefix, keys, keys[1:])]
    fields = np.array(
        [lcps, list(map(len, keys)), list(map(len, left_contexts)), *location_fields],
        "<i8",
    )
    # Store the integers by byte plane, since most planes are all zero and compress well.
    planes = fields.view(np.uint8).reshape(-1, 8).T.tobytes()
    payload = b"".join(
        [context + key[lcp:] for context, key, lcp in zip(left_contexts, keys, lcps)]
    )
    return zstandard.compress(len(keys).to_bytes(4) + planes + payload)


def decode_run(encoded: bytes) -> Run:
    """Decode the output of ``encode_run`` into (LCP length, suffix) pairs."""
    data = zstandard.decompress(encoded)
    planes = np.frombuffer(
        data, np.uint8, int.from_bytes(data[:4]) * _N_FIELDS * 8, offset=4
    )
    fields = planes.reshape(8, -1).T.copy().view("<i8").reshape(_N_FIELDS, -1)
    key, end = b"", 4 + len(planes)
    for lcp, key_size, context_size, doc_id, position, bucket in zip(*fields.tolist()):
        context_start = end
        context_end = end + context_size
        end = context_end + key_size - lcp
        key = key[:lcp] + data[context_end:end]
        yield lcp, (key, data[context_start:context_end], doc_id, position, bucket)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs into a single sorted run. Each input run must be non-empty.

    Each tree node stores the loser of its comparison and the loser's LCP length with the winner. Along the path of the
    last emitted suffix, all those lengths are relative to that suffix, as is the LCP length of the next suffix in its
    run. The suffix with the longer LCP therefore wins without a byte comparison. Bytes are compared only on ties,
    starting after the common prefix.
    """
    if not runs:
        return
    n_runs = len(runs)
    heads = [next(run)[1] for run in runs]
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    lcps = [0] * n_runs

    def compare_at_node(node: int, first: int, second: int, known: int) -> int:
        left, right = heads[first][0], heads[second][0]
        lcps[node] = n = common_prefix(left, right, known)
        if right[n : n + 1] < left[n : n + 1]:
            first, second = second, first
        losers[node] = second
        return first

    for node in range(n_runs - 1, 0, -1):
        winners[node] = compare_at_node(
            node, winners[2 * node], winners[2 * node + 1], 0
        )

    winner, lcp = winners[1], 0
    while lcp >= 0:
        yield lcp, heads[winner]
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = winner + n_runs
        while node := node >> 1:
            if lcps[node] > lcp:
                winner, losers[node] = losers[node], winner
                lcp, lcps[node] = lcps[node], lcp
            elif lcps[node] == lcp >= 0:
                winner = compare_at_node(node, winner, losers[node], lcp)
