"""Test shingle ID arrays against reference sets of word tuples."""

import random
from itertools import combinations_with_replacement

import pyarrow as pa
import pytest

from tests.llm.corpora import apply_random_edits, generate_text
from textscore.llm.words import distinct_values_by_text, shingle_ids


@pytest.mark.parametrize("shingle_words", [1, 2, 5, 13])
def test_shingle_id_overlap_matches_word_shingle_overlap(shingle_words):
    rng = random.Random(0)
    long_text = generate_text(rng, 20_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 200),
        "",
        " ",
        "a",
        "A\tb",
        "a b",
        "b a",
        "a a a",
        "É\u00a0b",
        "é\u00a0b",
        "",
    ]
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        set(zip(*(tokens[i:] for i in range(min(shingle_words, len(tokens))))))
        for tokens in tokenized
    ]
    id_sets = list(
        map(
            set,
            distinct_values_by_text(
                *shingle_ids(pa.array(texts), shingle_words), len(texts)
            ),
        )
    )
    for left, right in combinations_with_replacement(range(len(texts)), 2):
        assert len(id_sets[left] & id_sets[right]) == len(
            shingle_sets[left] & shingle_sets[right]
        )
