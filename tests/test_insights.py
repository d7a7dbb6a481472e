"""Test predicted sentiment reports against hand-computed results. All brands are fictional."""

from datetime import datetime

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows
from textscore.operators import bounded, insights
from textscore.operators.frames import create_small_df
from textscore.plans.insights import daily_sentiment_by_entity


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_matches_entities_by_first_word_unless_ambiguous(
    spark, odd, monkeypatch, max_broadcast_rows
):
    for module in (bounded, insights):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    entities = [
        "Acme, Ltd",
        "Rutro(Arena)",
        "Vault 76",
        "4Q",
        "Ромашка",
        "Zed Air",
        "Zed Bank",
        "The Inn",
        "!",
        None,
    ]
    texts = [
        *[
            "good ACME, good acme ltd",
            "bad #acme",
            "rutro is good",
            "vault 76: bad",
            "my 4q",
            "РОМАШКА good",
        ],
        *[
            "zed  bank bad",
            "at the inn",
            "vault 4",
            "size q",
            "zed",
            "the air",
            "acmes",
        ],
    ]
    rows = [(text, datetime(2026, 3, 2)) for text in texts]
    messages_df = create_small_df(spark, rows, "text string, ingested_at timestamp_ntz")
    posts_df = create_small_df(spark, list(zip(entities * 2)), "entity string")
    report_df = insights.sentiment_by_entity(messages_df, posts_df, odd.model)
    assert {
        row.entity: (row.n_messages, row.n_positive, row.n_negative)
        for row in report_df.collect()
    } == {
        "Acme, Ltd": (2, 1, 1),
        "Rutro(Arena)": (1, 1, 0),
        "Vault 76": (1, 0, 1),
        "4Q": (1, 0, 0),
        "Ромашка": (1, 1, 0),
        "Zed Bank": (1, 0, 1),
        "The Inn": (1, 0, 0),
    }


def test_daily_sentiment_includes_all_sample_entities(spark, sample_dir):
    entities = {
        post["entity"] for post in brute_force.read_table(sample_dir, "training_posts")
    } - {None}
    assert {
        row.entity for row in daily_sentiment_by_entity(spark, sample_dir).collect()
    } == entities


def test_label_shifts(spark, odd):
    # Predictions from model versions 1 and 5: Positive/Positive, Negative/Negative, Negative/Neutral (twice), and
    # Irrelevant/Neutral.
    texts_df = create_small_df(
        spark, list(zip(["good", "bad", "phone", "slow", "day"])), "text string"
    )
    expected = [
        (1, "Positive", "Positive", 1, 1.0),
        (1, "Negative", "Negative", 1, 1 / 3),
        (1, "Negative", "Neutral", 2, 2 / 3),
        (1, "Irrelevant", "Neutral", 1, 1.0),
    ]
    assert_same_rows(insights.label_shifts(texts_df, odd.models, 5).collect(), expected)
