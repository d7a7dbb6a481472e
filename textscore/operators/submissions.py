"""Parsing and validation of message submissions: JSON request bodies like ``{"text": "...", "source": "web"}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscore.functions.json_values import bind, is_nested_member, parse_object
from textscore.functions.text import is_blank
from textscore.operators.events import MALFORMED
from textscore.operators.frames import with_column_evaluated_once

ACCEPTED = "accepted"
BLANK = "blank"

DEFAULT_SOURCE = "api"


def parse_submissions(
    submissions: DataFrame, default_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Add ``fields``: a struct of the body's ``text`` and ``source``, null if the body is malformed.

    Numbers and booleans are coerced to strings. ``default_source`` applies to a missing key, not an explicit null.
    """
    body = F.col("body")

    def extract_fields(parsed: Column) -> Column:
        text, source = parsed["text"], parsed["source"]
        is_flat = ~is_nested_member(body, "text", text) & ~is_nested_member(
            body, "source", source
        )
        default = F.when(
            ~F.array_contains(F.json_object_keys(body), "source"), default_source
        )
        fields = F.struct(
            text.alias("text"), F.coalesce(source, default).alias("source")
        )
        return F.when(parsed.isNotNull() & is_flat, fields)

    return with_column_evaluated_once(
        submissions,
        "fields",
        bind(parse_object(body, ["text", "source"]), extract_fields),
    )


def validate_submissions(
    submissions: DataFrame, default_source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Add ``status`` (``accepted``, ``blank`` or ``malformed``) and, for accepted rows, the raw ``text`` and ``source``."""
    fields = F.col("fields")
    status = (
        F.when(fields.isNull(), MALFORMED)
        .when(is_blank(fields["text"]), BLANK)
        .otherwise(ACCEPTED)
    )
    validated = parse_submissions(submissions, default_source).withColumn(
        "status", status
    )
    return validated.withColumns(
        {name: F.when(is_accepted(), fields[name]) for name in ("text", "source")}
    ).drop("fields")


def is_accepted() -> Column:
    """Return a predicate matching submissions that passed validation."""
    return F.col("status") == ACCEPTED


def without_accepted_bodies(validated: DataFrame) -> DataFrame:
    """Null out ``body`` except on rows to be quarantined, halving the row size before caching or writing."""
    return validated.withColumn("body", F.when(~is_accepted(), F.col("body")))


def rejected_submissions(validated: DataFrame) -> DataFrame:
    """Return rejected submissions with their raw body and their status as ``reason``."""
    return validated.filter(~is_accepted()).select(
        "request_id", "received_at", "body", F.col("status").alias("reason")
    )


def build_message_rows(accepted_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert accepted submissions with an assigned ``id`` to unscored rows of the message table."""
    return accepted_df.select(
        "id",
        F.struct("text", "source").alias("raw_data"),
        F.lit(None).cast("string").alias("processed_data"),
        F.col("received_at").alias("ingested_at"),
        *keep_cols,
    )
