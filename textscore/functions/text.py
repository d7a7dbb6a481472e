"""Cleaning and tokenization of message text. Training and scoring share these expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that cleaning removes or collapses, in the order applied. The classes \s, \S and \w are ASCII-only.
URL = r"http\S+"
MENTION = r"@\w+"
NON_LETTER = r"[^a-zA-Z\s]"
WHITESPACE = r"\s+"

# NON_LETTER for lower-cased text. Java matches it more than twice as fast.
_NON_LOWERCASE_LETTER = r"[^a-z\s]"

# A hashtag or mention. The lookbehind excludes email addresses.
TAG = r"(?<!\w)[#@]\w+"


def lowercase(text: Column | str) -> Column:
    """Convert text to lower case using Unicode rules."""
    return F.lower(text)


def strip_urls(text: Column | str) -> Column:
    """Remove everything from ``http`` up to the next whitespace."""
    return F.regexp_replace(text, URL, "")


def strip_mentions(text: Column | str) -> Column:
    """Remove ``@name`` anywhere in the text."""
    return F.regexp_replace(text, MENTION, "")


def strip_non_letters(text: Column | str) -> Column:
    """Keep only ASCII letters and whitespace. No space is inserted, so ``well-made`` becomes one word."""
    return F.regexp_replace(text, NON_LETTER, "")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(text, WHITESPACE, " ")


def normalize_letters(text: Column | str) -> Column:
    """Reduce raw text to lower-case letters and whitespace, removing URLs and mentions."""
    return F.regexp_replace(
        strip_mentions(strip_urls(lowercase(text))), _NON_LOWERCASE_LETTER, ""
    )


def clean_text(text: Column | str) -> Column:
    """Apply all five cleaning rules. The result contains only ``a`` to ``z`` and single spaces; null stays null."""
    return collapse_whitespace(normalize_letters(text))


def tokenize(text: Column | str) -> Column:
    """Split on whitespace, matching MLlib's ``Tokenizer`` on cleaned text.

    Leading whitespace produces an empty first token, which models use as a term: it marks a text that began with
    a URL or a mention. Trailing whitespace produces no token. An empty string therefore has one empty token, while
    whitespace-only or null text has none.
    """
    collapsed = F.nullif(collapse_whitespace(text), F.lit(" "))
    return F.coalesce(F.split(F.rtrim(collapsed), " "), F.array().cast("array<string>"))


def extract_words(text: Column | str) -> Column:
    """Extract lower-cased runs of letters, combining marks and digits from raw text in any script."""
    return F.regexp_extract_all(lowercase(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def extract_tags(text: Column | str) -> Column:
    """Extract distinct lower-cased hashtags and mentions from raw text, including the ``#`` or ``@`` prefix."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(TAG), 0), lambda tag: F.lower(tag))
    )


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or whitespace-only. Non-breaking spaces do not count as whitespace."""
    return text.isNull() | text.rlike(r"\A\p{javaWhitespace}*+\z")
