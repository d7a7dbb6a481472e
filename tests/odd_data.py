"""Build small edge-case datasets for tests. All texts, names and malformed payloads are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textscore.sources.dataset import TABLE_SCHEMAS

# Daylight saving time starts in New York the next day, skipping from 02:00 to 03:00.
START = datetime(2026, 3, 7, 22)

HOT_ID = 7
STORED_IDS = [-3, 0, *range(1, 60), 2**40]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "123",
    "1 2",
    "the it",
    "@ana GOOD!! http://x.example/a",
    "mail bo@site.example #Deal #deal#more",
    "\u0130yi \u212aey caf\xe9\x0bbad\r\nbad\xa0day",
    'say "not good", \\ twice',
    "@abhttp://x.example/y good",
    "bad " * 3000,
]
EDGE_CASE_IDS = [
    "+7",
    "007",
    " 7",
    "7.0",
    "7\n",
    "",
    None,
    "msg-7",
    "-3",
    "999",
    str(2**63),
    12,
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[{}]",
    b'{"tweetId":"1","text":"cut',
    b'{"text":"\xff"}',
    b"{} {}",
]
EDGE_CASE_DOCUMENTS = [
    None,
    None,
    "{}",
    "[1]",
    "not json",
    '{"sentiment": 5, "score": "0.5"}',
    '{"sentiment": "", "score": 1}',
    '{"audit": {"sentiment": "inner", "score": 2}, "note": null, "ticket": 9007199254740993}',
    '{"score": 0.5}',
    '{"score": 0.75, "sentiment": "POSITIVE"}',
    '{"score": 0.25, "sentiment": "NEGATIVE"}',
]
EDGE_CASE_CSV = [
    "",
    "id,entity,sentiment,text",
    '1,"A, Ltd",Positive,"two\r\nlines with ""quotes"" and \\"',
    '"+2",,,""',
    ",,,",
    "3,a,b",
    "4,a,b,c,d",
    '5,a,b,"open',
    '6,a,b,5" nail',
    '7,a,b,"x"y',
    "8,a,b,c\n",
    " 9,a,b,c",
    f"{2**63},a,b,c",
    '10,a,b,"' + 'long ""one"" ' * 5000 + '"',
]

STOP_WORDS = ["the", "it", "not", "no", "don't"]
MODEL_CLASSES = [
    (1, 0, "Negative", 0.25),
    (1, 1, "Positive", 0.0),
    (1, 2, "Irrelevant", 0.125),
    (5, 2, "Positive", -0.25),
    (5, 0, "Neutral", 0.5),
    (5, 1, "Negative", 0.5),
    (5, 4, "Unused", -50.0),
]
MODEL_TERMS = [
    (1, "good", 1.0, [-1.0, 1.0, 0.0]),
    (1, "day", 2.0, [0.0, 0.0, 0.75]),
    (5, "good", 1.5, [-0.5, -0.25, 1.0]),
    (5, "bad", 2.0, [-0.25, 1.0, -0.5]),
    (5, "", 0.5, [0.125, 0.0, 0.25]),
    (5, "day", 1.0, [0.375]),
    (5, "the", 3.0, [0.0, 0.0, 9.0]),
]


def write_rows(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file."""
    struct = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        ),
        path,
    )


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the given tables and a small default model, with all other tables empty, and return the folder path."""
    defaults = {
        "model_classes": MODEL_CLASSES,
        "model_terms": MODEL_TERMS,
        "stop_words": [(word,) for word in STOP_WORDS],
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(
            folder / f"{name}.parquet", schema, (defaults | tables).get(name, [])
        )
    return str(folder)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate skewed tables: about a third of events share a hot key and a third of timestamps are identical."""
    rng = random.Random(1)

    def generate_text() -> str | None:
        words = rng.choices(
            ["good", "bad", "day", "not", "the", "phone", "slow", "#sale"],
            k=rng.randint(1, 6),
        )
        return rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else " ".join(words)

    def generate_timestamp() -> datetime:
        return START + timedelta(
            minutes=270 if rng.random() < 0.33 else 5 * rng.randrange(90)
        )

    def generate_tweet_id():
        return rng.choice(
            [str(HOT_ID), str(rng.choice(STORED_IDS)), rng.choice(EDGE_CASE_IDS)]
        )

    def generate_log_records(events: list[dict]) -> list[tuple]:
        payloads = [
            json.dumps(event, ensure_ascii=rng.random() < 0.5).encode()
            for event in events
        ]
        payloads += rng.choices(payloads, k=40) + EDGE_CASE_PAYLOADS
        offsets = [*rng.sample(range(450), len(payloads) - 1), 2**50]
        return [
            (None, offset, rng.randrange(3), generate_timestamp(), payload)
            for offset, payload in zip(offsets, payloads)
        ]

    def generate_posts(n_posts: int, labels: list) -> list[tuple]:
        ids = [None, -4, *range(30)]
        entities = [None, "Acme", "acme", "B, Ltd"]
        rows = [
            (rng.choice(ids), rng.choice(entities), rng.choice(labels), generate_text())
            for _ in range(n_posts)
        ]
        return rows + rows[:10]

    labels = ["Positive", "Negative", "Neutral", "Irrelevant"] * 4 + [
        None,
        "",
        "irrelevant",
        "Positive ",
    ]
    sources = [None, "", "web", "Web ", "api"]
    timestamps = [
        1772937000,
        1772937000123,
        9999999999,
        0,
        -5,
        12.5,
        "1772937000",
        None,
        2**63,
    ]
    bodies = [
        json.dumps(
            {"text": generate_text()}
            | rng.choice([{}, {"source": rng.choice(sources)}])
        )
        for _ in range(80)
    ]
    bodies += [
        None,
        "",
        "[]",
        '{"text":["a"]}',
        '{"text":"[a]","source":7}',
        '{"text":true}',
        '{"text":"\u2003"}',
    ]
    return {
        "training_posts": generate_posts(200, labels),
        "validation_posts": generate_posts(120, [*labels, "Mixed"]),
        "csv_records": list(enumerate(EDGE_CASE_CSV)),
        "submissions": [
            (1000 - 7 * i, generate_timestamp(), body) for i, body in enumerate(bodies)
        ],
        "stored_messages": [
            (
                message_id,
                None if message_id == 5 else (generate_text(), rng.choice(sources)),
                rng.choice(EDGE_CASE_DOCUMENTS),
                generate_timestamp(),
            )
            for message_id in STORED_IDS
        ]
        + [(100, ("the it", "web"), None, datetime(1969, 12, 31, 23, 59, 59, 500000))],
        "message_events": generate_log_records(
            [
                {
                    "tweetId": generate_tweet_id(),
                    "text": generate_text(),
                    "timestamp": rng.choice(timestamps),
                }
                for _ in range(300)
            ]
        ),
        "score_events": generate_log_records(
            [
                {
                    "tweetId": generate_tweet_id(),
                    "sentiment": rng.choice([*labels, "IRRELEVANT", "\tstra\xdfe "]),
                    "score": rng.choice([0.25, 0.5, 0.875, 1, -3.5, None, "high"]),
                }
                for _ in range(300)
            ]
        ),
    }
