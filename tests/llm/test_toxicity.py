"""Test toxicity scoring on unseen texts. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    generate_text,
    create_texts_df,
    with_clashing_columns,
    word,
)
from textscore.llm.toxicity import ToxicityConfig, fit_toxicity_model, score_toxicity
from textscore.llm.toxicity_features import Lexicon
from textscore.operators.frames import create_small_df

INSULTS = ["blorfwit", "zogmuck", "quibwad"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_post(
    rng: random.Random, is_toxic: bool, n_words: int | None = None, insults=INSULTS
) -> str:
    words = generate_text(rng, n_words or rng.randint(10, 150)).split()
    for _ in range(is_toxic * (2 + len(words) // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    # Half of the toxic texts each use their own insult variant, detectable only by its stem.
    docs = [
        (
            n,
            generate_post(
                rng, toxic, insults=INSULTS if n % 2 else [f"blorf{word(rng)}"]
            ),
        )
        for n, toxic in labels
    ]
    docs += [(600, None), (None, "no id"), (601, "")]
    labels += [(600, 0), (601, None), (None, 1), (999, 1), (1, 0), (2, 7)]
    input_dfs = create_texts_df(spark, docs + docs[:9]), create_small_df(
        spark, labels, LABELS_SCHEMA
    )
    return fit_toxicity_model(
        *map(with_clashing_columns, input_dfs), ToxicityConfig(max_rows=500, n_trees=6)
    )


def scores(spark, model, texts) -> list[float]:
    docs_df = with_clashing_columns(
        create_texts_df(spark, [(None, text) for text in texts])
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == docs_df.columns
    return [row.score for row in scored_df.collect()]


def test_classifies_unseen_texts_including_long_and_obfuscated(spark, model):
    rng = random.Random(1)
    toxic = [
        *(generate_post(rng, True) for _ in range(50)),
        generate_post(rng, True, 50_000),
    ]
    toxic += [
        generate_post(rng, True, insults=[insult])
        for insult in ("BL0RFW1T!!", "z.o.g.m.u.c.k", "quibw@d", "blorfest")
    ]
    clean = [
        *(generate_post(rng, False) for _ in range(200)),
        generate_post(rng, False, 50_000),
        None,
        "",
        " ",
        None,
    ]
    assert (
        min(scores(spark, model, toxic)) > 0.7
        and max(scores(spark, model, clean)) < 0.3
    )


def test_lexicon_features_match_expected_values():
    lexicon = Lexicon(pa.array(["zogmuck"]), np.array([1], np.int8))
    near, far, empty = lexicon.features(
        pa.array(["YOU z0gmuck!! so there", "zogmuck a b c d e f you", ""])
    )[:, -7:]
    # Features: second person, nearby insult, uppercase, punctuation, multiple punctuation, exclamation, obfuscation.
    assert (
        near.tolist() == [0.25] * 7
        and far.tolist() == [0.125, 0, 0, 0, 0, 0, 0]
        and not empty.any()
    )
    assert not lexicon.features(pa.array(["", " "])).any()


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.0), ([(0, 1), (1, 1)], 1.0)],
    ids=["no labels", "one class"],
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    model = fit_toxicity_model(
        create_texts_df(spark, [(0, "a"), (1, "b")]),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    assert scores(spark, model, ["c", None]) == [score, score]


def test_score_toxicity_handles_empty_input(spark, model):
    assert scores(spark, model, []) == []
