"""Parse and update ``processed_data``, the schemaless JSON document that holds a message's label and confidence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textscore.functions.json_values import (
    STRING_LITERAL,
    bind,
    is_string_member,
    to_json_object,
    to_json_string,
    parse_object_members,
    parse_object_with_number,
    wrap_numbers,
    unwrap_numbers,
)

_SCORE_MEMBERS = ["sentiment", "score"]


def parse_processed_data(document: Column) -> Column:
    """Parse top-level ``sentiment`` (if a string) and ``score`` (if a number) into a struct; null for a non-object."""

    def nullify_non_string_sentiment(parsed: Column) -> Column:
        sentiment = parsed["sentiment"]
        return parsed.withField(
            "sentiment",
            F.when(is_string_member(document, "sentiment", sentiment), sentiment),
        )

    parsed = parse_object_with_number(
        document, ["sentiment"], "score double", tolerant=True
    )
    return bind(parsed, nullify_non_string_sentiment)


def update_processed_data(document: Column, sentiment: Column, score: Column) -> Column:
    """Set ``sentiment`` and ``score`` in the document. A null or non-object document is treated as an empty object.

    Other members keep their value and type, including nulls, nested values and numbers of any precision.
    """
    score_json = to_json_object(
        sentiment.alias("sentiment"), score.alias("score"), keep_nulls=True
    )
    # Very few documents have other members, and listing their keys is far cheaper than rebuilding them.
    has_other_members = (
        F.size(F.array_except(F.json_object_keys(document), F.lit(_SCORE_MEMBERS))) > 0
    )
    members = F.concat_ws(
        ",", _extract_non_score_members(document), F.substr(score_json, F.lit(2))
    )
    return F.when(has_other_members, F.concat(F.lit("{"), members)).otherwise(
        score_json
    )


def _extract_non_score_members(document: Column) -> Column:
    """Return each top-level member except ``sentiment`` and ``score`` as a ``"name":value`` string."""
    # Parsed as text, the string "1" and the number 1 are identical. A copy with all strings emptied tells them apart.
    blanked_members = parse_object_members(
        F.regexp_replace(document, STRING_LITERAL, '""')
    )

    def serialize_member(entry: Column, blanked: Column) -> Column:
        value = F.when(
            blanked["value"] != "", unwrap_numbers(entry["value"])
        ).otherwise(to_json_string(entry["value"]))
        return F.when(
            ~entry["key"].isin(_SCORE_MEMBERS),
            F.concat(to_json_string(entry["key"]), F.lit(":"), value),
        )

    return F.zip_with(
        parse_object_members(wrap_numbers(document)), blanked_members, serialize_member
    )
