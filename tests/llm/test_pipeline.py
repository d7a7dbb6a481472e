"""Stage-by-stage tests for the corpus pipeline on a synthetic corpus with injected test cases."""

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from textscore.folders import materialize
from textscore.llm.packing import assemble_sequences
from textscore.llm.queries import EOS_TOKEN_ID, TOKENIZER_NAME
from textscore.llm.tokens import TOKEN_DTYPE
from textscore.operators.frames import create_small_df

# Dummy password for tests; not a real credential.
PASSWORD = "7f3a9c01be54d2e86a"


def test_each_stage_handles_injected_cases_and_preserves_other_rows(spark):
    rng = random.Random(0)
    languages = rng.choices(["en", "de"], [4, 1], k=400)
    rows = [
        (n, generate_text(rng, 120, lang), lang, "hot" if n % 4 else f"s{n % 3}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (400, f"{generate_text(rng, 80)} password={PASSWORD} end", None, None),
        (401, generate_text(rng, 9000), "en", "long"),
    ]
    invalid_rows = [
        (500, None, "en", "hot"),
        (501, "", "en", "hot"),
        (502, "Αυτό είναι ένα κείμενο", None, "hot"),
    ]
    duplicate_rows = [
        (600, *rows[0][1:]),
        (601, apply_random_edits(rng, rows[1][1], 1), *rows[1][2:]),
        rows[2],
        (None, *rows[3][1:]),
    ]
    rows = [
        (*row, row[1] and len(row[1]) or None)
        for row in rows + invalid_rows + duplicate_rows
    ]
    docs = with_clashing_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)
    )
    results = []
    input_dtypes = docs.dtypes
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage_fn(spark, docs, ""))
        results.append(docs.collect())
    filtered, deduped, redacted, mixed, packed = results

    assert len(filtered) == len(rows) - len(invalid_rows) and not {500, 501, 502} & {
        row.doc_id for row in filtered
    }
    assert sorted(row.doc_id for row in deduped) == list(range(402))
    (changed_row,) = set(redacted) - set(deduped)
    assert changed_row.text.endswith(
        "password=[REDACTED] end"
    ) and changed_row.n_chars == len(changed_row.text)
    assert (
        len(redacted) == 402
        and set(mixed) < set(redacted)
        and {row.score for row in mixed} == {"extra"}
    )
    assert sum(row.source == "hot" for row in mixed) / len(mixed) < 0.65
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}
    assert max(row.offset + row.length for row in packed) <= 4096


def test_assembles_training_sequences_from_packed_chunks_alone(spark):
    texts = ["password=[REDACTED] end", generate_text(random.Random(0), 5000), ""]
    docs = create_small_df(
        spark,
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    packed = materialize(corpus_pipeline.pack_sequences(spark, docs, ""))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(packed).collect()
    }
    restored = [[] for _ in texts]
    for row in packed.orderBy("piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME)
    )
    assert restored == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    docs = create_small_df(
        spark,
        [(1, "words", None, None, None), (2, "123", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]
