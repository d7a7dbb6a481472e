"""Candidate patterns and feature extraction for secret scanning, using only built-in Spark expressions."""

import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Published formats of widely used credentials.
KNOWN_FORMATS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]{16,}+-----END [A-Z ]*PRIVATE KEY-----",
    "cloud_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16,}+|AIza[\w-]{35,}+",
    "code_host_token": r"gh[pousr]_[A-Za-z0-9]{30,}+|glpat-[\w-]{20,}+",
    "chat_token": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "payment_key": r"[sr]k_live_[A-Za-z0-9]{16,}+",
    "web_token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
}

# Keywords that indicate a credential, a harmless identifier and a placeholder value, respectively.
SECRET_NAMES = "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth"
HARMLESS_NAMES = "sha|md5|commit|checksum|digest|hash|uuid|etag|integrity|revision|version|request|trace"
PLACEHOLDERS = (
    "example|sample|dummy|placeholder|changeme|redacted|your|insert|xxxx|todo"
)

# Prefixes of an assigned value, a bearer token and a URL password. An assignment match starts at the end of the name
# and runs the lookbehind only if an operator follows. This is far cheaper than trying every name at every position, and
# it also handles a name that is itself a candidate.
_ASSIGNMENT_OPERATOR = r"""[ \t]*+[:=][=>]?[ \t]*+["']?"""
_ASSIGNMENT = rf"""(?=[ \t:=])(?<![ \t])(?=[ \t]*+[:=])(?<=(?i:{SECRET_NAMES})["']?){_ASSIGNMENT_OPERATOR}"""
_BEARER = r"Bearer[ ]"
_URL_USER = r"://[^\s:/@]{1,64}+:"
_KNOWN_FORMAT_PATTERN = "|".join(KNOWN_FORMATS.values())
_LONG_TOKEN = r"(?=[A-Za-z+/_-]*+[0-9])[\w+/-]{20,}+={0,2}"

CANDIDATE_PATTERN = (
    rf"""{_ASSIGNMENT}(?:{KNOWN_FORMATS["private_key"]}|[^\s"',;]{{6,}}+)"""
    rf"|{_BEARER}[\w.~+/=-]{{12,}}+"
    rf"|{_URL_USER}[^\s/@]{{4,128}}+(?=@)"
    rf"|(?=[-Agxsre][-KSIhlokry])(?<![A-Za-z0-9])(?:{_KNOWN_FORMAT_PATTERN})"
    rf"|(?<![\w+/-]){_LONG_TOKEN}"
)
# The part of a CANDIDATE_PATTERN match that precedes the value.
PREFIX_PATTERN = rf"^(?:{_URL_USER}|{_ASSIGNMENT_OPERATOR}|{_BEARER})?"

# Common words in source code and config identifiers. Every dictionary starts with these.
CODE_WORDS = """
    access account api client config default env environ example file get here insert key load name none null password
    path placeholder read redacted request required secret self service settings string test token user value your
""".split()

_N_BUCKETS = 512
_NAME_PART = r"[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])"
_CHAR_CLASS_RUN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_SAMPLE_PATH = (
    r"(?i)(?<![a-z])(?:tests?|examples?|samples?|fixtures?|docs?|readme|lock)(?![a-z])"
)
_SETTINGS_PATH = r"(?i)(?<![a-z])(?:env|config|settings|credentials|secrets|deploy|ya?ml|properties|ini)(?![a-z])"


def build_dictionary(
    docs: DataFrame, size: int = 5000, text_col: str = "text"
) -> list[str]:
    """Return ``CODE_WORDS`` plus the ``size`` most frequent words of 3 to 12 ASCII letters in the corpus."""
    word = F.explode(F.regexp_extract_all(text_col, F.lit(r"\p{L}{3,}+"), 0)).alias(
        "word"
    )
    word_counts = (
        docs.select(word)
        .filter(F.octet_length("word") <= 12)
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    top_words = (
        word_counts.filter(F.col("word").rlike("^[a-z]+$"))
        .orderBy(F.desc("count"), "word")
        .take(size)
    )
    return list(dict.fromkeys([*CODE_WORDS, *(row.word for row in top_words)]))


def classify_candidate(value: Column, prefix: Column) -> Column:
    """Return the candidate's known format name, or else ``assigned_value`` if it has a prefix, ``long_code`` if not."""
    format_matches = [
        F.when(value.rlike(f"^(?:{pattern})"), name)
        for name, pattern in KNOWN_FORMATS.items()
    ]
    return F.coalesce(
        *format_matches, F.when(prefix != "", "assigned_value"), F.lit("long_code")
    )


def features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a candidate's feature array: length, character transitions, dictionary coverage, path and context."""
    length = F.greatest(F.length(value), F.lit(1))
    in_dictionary = _build_word_lookup(dictionary)
    # Collapse spaces and tabs so that alignment padding does not add to the distance between a name and its value.
    before = F.regexp_replace(before, r"[ \t]+", " ")

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def add_known_word_length(acc: Column, part: Column) -> Column:
        return acc + F.when(in_dictionary(F.lower(part)), F.length(part)).otherwise(0)

    feature_cols = [
        length,
        match_rate(_CHAR_CLASS_RUN),
        match_rate("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        match_rate(r"(.)(?=\1)"),
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        match_rate("[-_./]"),
        value.rlike(r"[<>{}()\[\]]"),
        value.rlike("^[0-9a-fA-F-]+$"),
        value.rlike(f"(?<![A-Za-z0-9])(?:{_KNOWN_FORMAT_PATTERN})"),
        F.aggregate(
            F.regexp_extract_all(value, F.lit(_NAME_PART), 0),
            F.lit(0),
            add_known_word_length,
        )
        / length,
        value.rlike(f"(?i){PLACEHOLDERS}"),
        path.rlike(_SAMPLE_PATH),
        path.rlike(_SETTINGS_PATH),
        before.rlike(rf"(?i)(?:{SECRET_NAMES}|bearer)\W{{1,8}}$|{_URL_USER}$"),
        before.rlike(rf"(?i)(?<![a-z])(?:{HARMLESS_NAMES})(?![a-z]).{{0,12}}$"),
        F.concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![a-z.@])(?:{PLACEHOLDERS})(?![a-z])"
        ),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in feature_cols)
    )


def _build_word_lookup(words: Sequence[str]) -> Callable[[Column], Column]:
    """Build a hash-bucketed membership test from a single literal. ``Column.isin`` would call the JVM once per word."""
    buckets = [" "] * _N_BUCKETS
    for word in filter(str.isalpha, words):
        buckets[zlib.crc32(word.encode()) % _N_BUCKETS] += f"{word} "
    table = F.split(F.lit(",".join(buckets)), ",")
    return lambda word: table[F.crc32(word) % _N_BUCKETS].contains(
        F.concat(F.lit(" "), word, F.lit(" "))
    )
