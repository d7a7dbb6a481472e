"""Synthetic labelled findings for bootstrapping a secret model when no reviewed findings are available.

All values are generated from hashes of row numbers; none is a real credential. Context words and harmless identifiers
are drawn from the dictionary of the corpus to be scanned.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SECRET_PREFIXES = (
    "password=",
    'token = "',
    "api_key: ",
    'SECRET="',
    "db_passwd = '",
    "Bearer ",
    "://admin:",
    '"auth": "',
)
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'etag: "',
    "md5 ",
    "request id ",
    'integrity "',
    "revision ",
)
_PROSE_PREFIXES = ("", "(", '"')
_PATHS = (
    ".env",
    "config/settings.yml",
    "src/main.py",
    "docs/readme.md",
    "tests/login.js",
    "forum",
    "news",
    "",
)

# Each entry is (is_secret, possible prefixes, value template). In a template, <word> is a dictionary word, <Word> is a
# capitalised one, and <hex:8-12> is 8 to 12 random characters from the named alphabet.
_EXAMPLE_TEMPLATES = (
    (True, _SECRET_PREFIXES, "<hex:10-24>"),
    (True, _SECRET_PREFIXES, "<hex:24-64>"),
    (True, _SECRET_PREFIXES, "<mixed:8-48>"),
    (True, _SECRET_PREFIXES, "<hex:10-40><sign:1-3>"),
    (True, _SECRET_PREFIXES, "<mixed:4-10><sign:1-2><mixed:3-10>"),
    (True, _SECRET_PREFIXES, "<Word><digit:1-4><sign:0-1>"),
    (True, _PROSE_PREFIXES, "<mixed:28-60>"),
    (True, _PROSE_PREFIXES, "AKIA<upper:16-16>"),
    (True, _SECRET_PREFIXES + _PROSE_PREFIXES, "ASIA<upper:16-16>"),
    (True, _SECRET_PREFIXES + _PROSE_PREFIXES, "ghp_<mixed:36-36>"),
    (True, _PROSE_PREFIXES, "xoxb-<digit:10-12>-<digit:10-12>-<mixed:24-24>"),
    (True, _PROSE_PREFIXES, "sk_live_<mixed:24-32>"),
    (
        True,
        _SECRET_PREFIXES + _PROSE_PREFIXES,
        "eyJ<mixed:16-30>.eyJ<mixed:20-60>.<mixed:43-43>",
    ),
    (
        True,
        _PROSE_PREFIXES,
        "-----BEGIN PRIVATE KEY-----\n<mixed:64-64>\n<mixed:20-64>\n-----END PRIVATE KEY-----",
    ),
    (False, _SECRET_PREFIXES, "your_<word>_here"),
    (False, _SECRET_PREFIXES, "<filler:6-24>"),
    (False, _SECRET_PREFIXES, "changeme<digit:0-3>"),
    (False, _SECRET_PREFIXES, "<word><word>"),
    (False, _SECRET_PREFIXES, "${<word>_<word>}"),
    (False, _SECRET_PREFIXES, "[<word>]"),
    (False, _SECRET_PREFIXES, "<word>.<word>_<word>"),
    (False, _SECRET_PREFIXES, "<word><Word>()"),
    (False, _SECRET_PREFIXES + _PROSE_PREFIXES, "AKIA<upper:9-9>EXAMPLE"),
    (False, _DIGEST_PREFIXES + _PROSE_PREFIXES, "<hex:32-64>"),
    (False, _DIGEST_PREFIXES, "<mixed:27-60>="),
    (
        False,
        _DIGEST_PREFIXES + _PROSE_PREFIXES,
        "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    ),
    (False, _PROSE_PREFIXES, "<word><Word><Word><Word><digit:1-3>"),
    (False, _PROSE_PREFIXES, "<word>/<digit:2-4>/<word>-<word>-<word>"),
    (False, _PROSE_PREFIXES, "<digit:20-30>"),
)
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)(?::(\d+)-(\d+))?>")


def generate_example_findings(
    spark: SparkSession, dictionary: Sequence[str], rows_per_template: int = 150
) -> DataFrame:
    """Generate secrets and common false positives as ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    words = F.split(F.lit(" ".join(dictionary)), " ")
    templates = [
        F.struct(
            F.lit(is_secret).alias("is_secret"),
            F.lit(list(prefixes)).alias("leads"),
            _parts(template).alias("parts"),
        )
        for is_secret, prefixes, template in _EXAMPLE_TEMPLATES
    ]
    templates_df = spark.range(rows_per_template, numPartitions=1).select(
        "id", F.posexplode(F.array(*templates)).alias("kind_no", "kind")
    )
    value = F.array_join(
        F.transform(
            "kind.parts", lambda part, index: _fill_placeholder(part, index, words)
        ),
        "",
    )
    before = F.concat_ws(
        " ",
        _pick_by_hash(words, "first"),
        _pick_by_hash(words, "second"),
        _pick_by_hash(F.col("kind.leads"), "lead"),
    )
    # Uppercase some values to simulate all-caps texts.
    is_upper = _hash_to_index(8, "case") == 0
    return templates_df.select(
        F.when(is_upper, F.upper(value)).otherwise(value).alias("value"),
        before.alias("before"),
        F.concat_ws(
            " ",
            F.lit(""),
            _pick_by_hash(words, "third"),
            _pick_by_hash(words, "fourth"),
        ).alias("after"),
        _pick_by_hash(F.lit(list(_PATHS)), "path").alias("path"),
        "kind.is_secret",
    )


def _parts(template: str) -> Column:
    return F.lit([part for part in re.split("(<[^>]+>)", template) if part])


def _hash_to_index(n: Column | int, salt: Column | str) -> Column:
    return F.pmod(F.hash("id", "kind_no", F.lit(salt)), F.lit(n))


def _pick_by_hash(choices: Column, salt: Column | str) -> Column:
    return F.get(choices, _hash_to_index(F.size(choices), salt))


def _fill_placeholder(part: Column, index: Column, words: Column) -> Column:
    name, min_length, max_length = (
        F.regexp_extract(part, _PLACEHOLDER_PATTERN.pattern, group)
        for group in (1, 2, 3)
    )
    digest = F.sha2(F.concat_ws("-", "id", "kind_no", index), 512)
    alphanumeric = F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")
    alphabets = {
        "hex": digest,
        "mixed": alphanumeric,
        "upper": F.upper(alphanumeric),
        "digit": F.translate(digest, "abcdef", ""),
        "sign": F.translate(digest, "0123456789abcdef", "!#$%&*@?!#$%&*.^"),
        "filler": F.repeat(_pick_by_hash(F.lit(["x", "*", "0", "."]), index), 64),
    }
    length = min_length.cast("int") + _hash_to_index(
        max_length.cast("int") - min_length.cast("int") + 1, index
    )
    random_strings = [
        F.when(name == key, F.left(characters, length))
        for key, characters in alphabets.items()
    ]
    word = _pick_by_hash(words, index)
    return F.coalesce(
        *random_strings,
        F.when(name == "word", word),
        F.when(name == "Word", F.initcap(word)),
        part
    )
