"""Tests for text fingerprints, verified against exact Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import shingles
from textscore.llm.edit_trials import run_edit_trials
from textscore.llm.fingerprints import Fingerprinter
from textscore.operators.frames import create_small_df


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_similarity_estimate_is_unbiased_even_with_sparse_bins(spark, bits):
    rng = random.Random(0)
    fingerprinter = Fingerprinter(shingle_words=2, bits=bits)
    originals = [
        generate_text(rng, n_words) for n_words in (6, 40, 1500) for _ in range(100)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, len(text.split()) // 6))
        for text in originals
    ]
    pairs_df = create_small_df(spark, pairs, "a string, b string").coalesce(1)
    for column in "ab":
        pairs_df = fingerprinter.with_fingerprint(pairs_df, column, column)
    estimates = [
        row[0]
        for row in pairs_df.select(
            fingerprinter.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]
    exact = [
        len(shingles(a, 2) & shingles(b, 2)) / len(shingles(a, 2) | shingles(b, 2))
        for a, b in pairs
    ]
    errors = np.subtract(estimates, exact).reshape(3, -1)
    assert abs(errors.mean(axis=1)).max() < 0.02 and errors.std(axis=1).max() < 0.07


def test_fingerprints_full_text_of_every_row(spark):
    long_text = generate_text(random.Random(0), 50_000)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one  TWO",
        "one",
        long_text,
        long_text[: len(long_text) // 2],
    ]
    docs = create_texts_df(spark, [(None, text) for text in texts])
    docs = with_clashing_columns(docs).withColumn("fingerprint", F.lit(0))
    result = Fingerprinter().with_fingerprint(docs)
    fingerprints = [row.fingerprint for row in result.collect()]
    assert result.columns == docs.columns and {
        len(fingerprint) for fingerprint in fingerprints
    } == {128}
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize("n_docs", [0, 1, 150])
def test_edit_trials_splice_in_text_from_previous_document(spark, n_docs):
    rng = random.Random(0)
    texts = [
        "a😀é" * 5,
        None,
        "",
        "ab",
        "same text",
        "same text",
        *(generate_text(rng, 300) for _ in range(150)),
    ][:n_docs]
    rows = list(zip(sorted(rng.sample(range(2**62, 2**62 + 500), n_docs)), texts))
    docs = with_clashing_columns(
        create_texts_df(spark, [*rng.sample(rows, n_docs), *rows[:2], (None, "no id")])
    )
    trials, texts = sorted(run_edit_trials(docs).collect()), [
        text or "" for text in texts
    ]
    assert [row.doc_id for row in trials] == [doc_id for doc_id, _ in rows]
    for row, text, prev_text in zip(trials, texts, [*texts[-1:], *texts]):
        edit_length = len(text) // 3
        assert (row.n_chars, row.edited_text) == (
            len(text),
            text[: len(text) - edit_length] + prev_text[:edit_length],
        )
        assert row.near_next == 1 if text == prev_text else row.near_next < 0.1
        assert len(text) < 100 or 0.35 < row.near_edited < 0.8
