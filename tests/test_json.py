"""Test event, submission and document decoding against Python's JSON parser. All payloads are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests import brute_force
from textscore.functions.documents import update_processed_data
from textscore.operators import events
from textscore.operators.frames import create_small_df
from textscore.operators.messages import with_stored_score
from textscore.operators.submissions import validate_submissions

JSON_VALUES = [
    *[
        "null",
        "true",
        "false",
        "7",
        "-12",
        "0.5",
        "12.0",
        str(2**63 - 1),
        str(2**63),
        "1" + "0" * 50,
    ],
    *[
        "0",
        "01",
        "1.",
        "0.12345678901234568",
        '"caf\xe9 \ufffd"',
        '"raw\ttab"',
        '":, }"',
    ],
    *[
        "1.50",
        "1e3",
        "0.0001",
        "12345678.9",
        "-0",
        "1e400",
        "-1E+400",
        "12345678901234567890.12",
        '"1.50"',
        '"[1.50]"',
    ],
    *[
        '{"rate":1.00000000000000000001,"note":"2.50 \\" 1e3"}',
        "[1.50,[-2e-400]]",
        '"\\"Infinity\\""',
    ],
    *["[]", '[1,"a",null]', "{}", '{"text":"inner","score":2,"source":1.0}'],
    *map(
        json.dumps,
        [
            "",
            " ",
            "7",
            "+7",
            " 7",
            "7\n",
            "\u0667",
            "0.5",
            "true",
            "null",
            "NaN",
            "[a]",
            "{",
            "\xa0",
        ],
    ),
    *map(
        json.dumps,
        [
            "\x1c\u2003",
            "Irrelevant",
            "\x00irrelevant ",
            "stra\xdfe",
            'a "b" \\ \n \U0001f600',
        ],
    ),
]
CORRUPTIONS = [
    lambda text: text[:-1],
    lambda text: text[: len(text) // 2],
    lambda text: text + " x",
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: f"{text},{text}]}}",
    lambda text: text + ',{"_end_of_input":1}]} junk',
    lambda text: f'{text}],"items":[{text}',
    lambda text: f"[{text}]",
    lambda text: text[:-1] + ",}",
    lambda text: text.replace('"', "'"),
    lambda text: text[:-1] + ',"extra":NaN}',
    lambda text: text[:-1] + ',"extra":"\\q"}',
    lambda text: text[:-1] + ',"extra":"raw\ttab"}',
    lambda text: text[:-1] + ',"extra":01}',
    lambda text: f" \n{text}\t",
]


def generate_documents(fields: list[str]) -> list[str | None]:
    """Generate JSON with the given fields in order, or with random, duplicate and missing keys; corrupt about 20%."""
    rng = random.Random(0)
    texts = [None, "", " ", "null", "7", '"text"', "[]", "{}"]
    for _ in range(12_000):
        keys = rng.choice(
            [
                fields,
                rng.choices(
                    [*fields, *fields, fields[0].upper(), "other"], k=rng.randint(1, 5)
                ),
            ]
        )
        space = rng.choice(["", " "])
        text = (
            "{"
            + f",{space}".join(
                f'"{key}":{space}{rng.choice(JSON_VALUES)}' for key in keys
            )
            + "}"
        )
        texts.append(rng.choice(CORRUPTIONS)(text) if rng.random() < 0.2 else text)
    return texts


def create_payloads_df(spark, fields: list[str]):
    encoded = [
        text if text is None else text.encode() for text in generate_documents(fields)
    ]
    invalid_utf8 = [
        payload.replace(b"caf", b"\xff")
        for payload in encoded
        if payload and b"caf" in payload
    ]
    return create_small_df(
        spark, [(payload,) for payload in encoded + invalid_utf8], "payload binary"
    )


def serialize_members(document: dict) -> dict[str, str]:
    return {key: brute_force.json_text(value) for key, value in document.items()}


def test_decode_messages_matches_reference(spark):
    decoded_df = events.decode_messages(
        create_payloads_df(spark, ["tweetId", "text", "timestamp"])
    )
    for payload, *fields in decoded_df.select(
        "payload", "status", "tweet_id", "text", "event_timestamp"
    ).collect():
        assert tuple(fields) == brute_force.decode_message(payload), payload


def test_decode_scores_matches_reference(spark):
    decoded_df = events.decode_scores(
        create_payloads_df(spark, ["tweetId", "sentiment", "score"])
    )
    for payload, *fields in decoded_df.select(
        "payload", "status", "id", "sentiment", "score"
    ).collect():
        assert tuple(fields) == brute_force.decode_score(payload), payload


def test_validate_submissions_matches_reference(spark):
    bodies = [(body,) for body in generate_documents(["text", "source"])]
    validated_df = validate_submissions(create_small_df(spark, bodies, "body string"))
    for body, *fields in validated_df.select(
        "body", "status", "text", "source"
    ).collect():
        assert tuple(fields) == brute_force.validate_submission(body), body


def test_parses_and_updates_processed_data(spark):
    stored_df = create_small_df(
        spark,
        [(text,) for text in generate_documents(["score", "sentiment"])],
        "processed_data string",
    )
    patched_col = update_processed_data(
        F.col("processed_data"), F.lit('NEW "label"'), F.lit(0.25)
    )
    for row in (
        with_stored_score(stored_df).withColumn("patched", patched_col).collect()
    ):
        original = brute_force.json_object(row.processed_data)
        assert (row.sentiment, row.score) == brute_force.parse_stored_score(
            row.processed_data
        ), row.processed_data
        assert row.has_document == (original is not None)
        expected = (original or {}) | {"sentiment": 'NEW "label"', "score": 0.25}
        assert serialize_members(
            brute_force.json_object(row.patched)
        ) == serialize_members(expected), row.processed_data


def test_encode_messages_produces_expected_keys_and_payloads(spark):
    messages = [("7", 'a "b" \\ \r\n\x00 \U0001f600', 5), (None, None, None)]
    encoded_df = events.encode_messages(
        create_small_df(
            spark, messages, "tweet_id string, text string, event_timestamp bigint"
        )
    )
    assert [
        (row.message_key, json.loads(row.payload)) for row in encoded_df.collect()
    ] == [
        ("7", {"tweetId": "7", "text": messages[0][1], "timestamp": 5}),
        (None, {"tweetId": None, "text": None, "timestamp": 0}),
    ]


def test_encode_scores_omits_message_key_and_null_fields(spark):
    scores_df = create_small_df(
        spark,
        [(None, "Positive", 0.75)],
        "tweet_id string, sentiment string, score double",
    )
    (row,) = events.encode_scores(scores_df).collect()
    assert (row.message_key, json.loads(row.payload)) == (
        None,
        {"sentiment": "Positive", "score": 0.75},
    )
