"""Test suffix run merging against a full sort, and substring deduplication against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from textscore.llm import suffix_runs
from textscore.llm.repeats import SortLimits, remove_repeats
from textscore.llm.suffix_runs import decode_run, encode_run, merge_runs

KEYS = st.text("ab\x00", max_size=8).map(str.encode)


def run_of(keys: list[bytes]):
    return decode_run(
        encode_run([(key, key[::-1], -(2**40), len(key), 3) for key in sorted(keys)])
    )


@given(st.lists(st.lists(KEYS, min_size=1), max_size=9))
def test_merge_runs_returns_sorted_keys_with_common_prefix_lengths(runs):
    keys = sorted(key for run in runs for key in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)
    ]
    expected = [
        (n, (key, key[::-1], -(2**40), len(key), 3))
        for n, key in zip(prefix_lengths, keys)
    ]
    assert list(merge_runs(list(map(run_of, runs)))) == expected


def test_merge_runs_skips_comparing_known_prefixes(monkeypatch):
    runs = [
        run_of([b"x" * 100 + bytes([key_index, run_index]) for key_index in range(50)])
        for run_index in range(5)
    ]
    starts, original = [], suffix_runs.common_prefix
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda a, b, start: starts.append(start) or original(a, b, start),
    )
    assert len(list(merge_runs(runs))) == 250
    assert sum(start < 100 for start in starts) == len(runs) - 1


def brute_force_remove_repeats(texts: dict, window: int) -> list[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[i : i + window]
        for text in encoded.values()
        for i in range(len(text) - window + 1)
    )
    rows = []
    for doc_id, text in encoded.items():
        removed, span_end = [], 0
        for start in range(len(text)):
            span_end = (
                start + window if counts[text[start : start + window]] > 1 else span_end
            )
            removed.append(start < span_end)
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                [(span[0], span[-1] + 1) for span in spans],
                deduplicated,
            )
        )
    return sorted(rows)


@pytest.mark.parametrize(
    "window, limits",
    [
        (200, SortLimits()),
        (40, SortLimits(suffixes=2000, fan_out=4, crowd=5)),
        (3, SortLimits()),
    ],
    ids=["standard", "crowded", "tiny"],
)
def test_remove_repeats_matches_brute_force(spark, window, limits):
    rng = random.Random(window)
    original = generate_text(rng, 200, "de")
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 25_000)
    texts = [
        *[
            None,
            "",
            "short",
            "short",
            "q" * window,
            "z" * (window + 1),
            "la " * 400,
            "é" * 90 + "€" * 150,
        ],
        *[delimiter + passage[:window][::-1] + delimiter for delimiter in "<>"],
        *[delimiter + passage[: window - 1][::-1] + delimiter for delimiter in "[]"],
        *[apply_random_edits(rng, original, rng.randint(0, 8)) for _ in range(30)],
        *[
            generate_text(rng, 20)
            + passage[rng.randrange(100) : rng.randrange(250, 400)]
            + generate_text(rng, 20)
            for _ in range(40)
        ],
        *["".join(rng.choices("01", [9, 1], k=600)) for _ in range(5)],
        *[long_text, long_text[65_400:65_800]],
    ]
    texts = dict(enumerate(texts, -3))
    docs_df = with_clashing_columns(
        create_texts_df(spark, [*texts.items(), (1, texts[1]), (None, long_text)])
    )
    assert sorted(
        remove_repeats(docs_df, window, limits=limits).collect()
    ) == brute_force_remove_repeats(texts, window)


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(create_texts_df(spark, [])).collect() == []
