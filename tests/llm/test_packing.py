"""Tests for tokenization and packing, verified against the tokenizer and a reference best-fit-decreasing packer."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import generate_text, create_texts_df, with_clashing_columns
from textscore.llm.packing import assemble_sequences, pack, plan_best_fit
from textscore.llm.tokens import TOKEN_DTYPE, tokenize_and_chunk


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_per_chunk_best_fit(lengths):
    loads, placed_counts = Counter(), Counter()
    for slots in plan_best_fit(Counter(lengths), 30):
        assert slots.first_rank == placed_counts[slots.length]
        for slot_index in range(slots.end_rank - slots.first_rank):
            sequence_index, position = divmod(slot_index, slots.per_sequence)
            assert (
                loads[slots.first_sequence + sequence_index]
                == slots.first_offset + position * slots.length
            )
            loads[slots.first_sequence + sequence_index] += slots.length
            placed_counts[slots.length] += 1
    assert placed_counts == Counter(lengths) and sorted(
        loads.values()
    ) == best_fit_loads(lengths, 30)


@pytest.mark.parametrize("length", [0, 31, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 30 tokens"):
        plan_best_fit({length: 1}, 30)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(0)
    edge_case_fragments = [
        *"aZéßÿÞ×İΣ9'.,!< \t\n\x0b\x1c\x85\xa0́ €世😀",
        "'s",
        "'LL",
        "<|endoftext|>",
        "é",
    ]
    texts = [
        None,
        "",
        " ",
        generate_text(rng, 20_000),
        "a " * 63,
        "a " * 64,
        *["the same words"] * 100,
    ]
    texts += [
        generate_text(rng, rng.randint(1, 40), rng.choice(["en", "de", "ru"])).title()
        for _ in range(100)
    ]
    texts += ["".join(rng.choices(edge_case_fragments, k=12)) for _ in range(500)]
    docs = with_clashing_columns(
        create_texts_df(spark, [*enumerate(texts), (4, texts[4]), (None, "no id")])
    )
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(name), end_id=1, max_tokens=64)
    packed = pack(
        chunks.selectExpr(
            "*", "'extra' AS rank", "'extra' AS share", "'old' AS offset"
        ),
        64,
    )
    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
        for row in assembled
    }

    restored = [[] for _ in texts]
    rows = sorted(packed.collect())
    for row in rows:
        assert (row.start, row.rank) == (64 * row.piece, "extra") and row.start == len(
            restored[row.doc_id]
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert sorted(map(len, sequences.values())) == best_fit_loads(
        [row.length for row in rows], 64
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack(
            tokenize_and_chunk(create_texts_df(spark, []), get_tokenizer_path(), 1, 64),
            64,
        ).collect()
        == []
    )
