"""Helpers for building small synthetic test corpora from random syllables."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscore.operators.frames import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er an on re he in ed nd ha at en es or ing tion".split(),
    "de": "sch ein ung ch ver ge be keit heit lich ü ö ä tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щи".split(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = "row id x value count score features group length share rank name matches topic cell a.b".split()


def word(rng: random.Random, lang: str = "en") -> str:
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        word(rng, lang) + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = word(rng)
    return " ".join(words)


def create_texts_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id bigint, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})
