"""Strict parsing of JSON objects, built on Spark's permissive ``from_json``."""

import secrets
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Marks content that this module inserts into a document. It is generated randomly per process and never appears in
# results, so a producer cannot inject it.
_SENTINEL = f"m{secrets.token_hex(12)}"

_NEXT_NUMBER = rf'\G((?:[^-"0-9]++|{STRING_LITERAL})*+)([-0-9][-+.0-9eE]*+)'

# Matches parsed values in which Spark may have round-tripped a number through a double, or dropped the sign of -0.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:[\[{]|-?[0-9]++\.[-0-9E]++\z|0\z|"-?Infinity"\z)'


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_object(document: Column, names: Sequence[str]) -> Column:
    """Parse the named members into a struct of strings; null unless the document is exactly one JSON object.

    Non-string values are returned as JSON text, with number literals preserved verbatim. Missing and null members
    are null. For duplicate keys, the last value is used.
    """
    return _restore_number_literals(_parse_struct(document, names), document, names)


def parse_object_with_number(
    document: Column, names: Sequence[str], number_ddl: str, tolerant: bool
) -> Column:
    """Parse like ``parse_object``, plus one numeric member declared as ``"<name> bigint"`` or ``"<name> double"``.

    On a type mismatch, only that member is null if ``tolerant`` is set; otherwise the whole result is null.
    """
    name, data_type = number_ddl.split()
    member = _parse_variant_member(document, name)
    json_types = (
        ["BIGINT"] if data_type == "bigint" else ["BIGINT", "DECIMAL", "DOUBLE"]
    )
    value = F.when(
        _get_variant_type(member).isin(json_types), member.try_cast(data_type)
    )

    def cast_numeric_member(parsed: Column) -> Column:
        is_valid = (
            F.lit(True) if tolerant else parsed[name].isNull() | value.isNotNull()
        )
        return F.when(is_valid, parsed.withField(name, value))

    fallback = bind(_parse_struct(document, [*names, name]), cast_numeric_member)
    return _restore_number_literals(
        F.coalesce(_parse_struct(document, names, number_ddl), fallback),
        document,
        names,
    )


def parse_object_members(document: Column) -> Column:
    """Return all top-level members as ``(key, value)`` strings; null unless the document is exactly one JSON object."""
    return F.map_entries(_parse_single_object(document, "map<string, string>"))


def wrap_numbers(document: Column) -> Column:
    """Wrap each number of a valid document in a sentinel-prefixed string, so that Spark does not reformat it."""
    return F.regexp_replace(document, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"')


def unwrap_numbers(text: Column) -> Column:
    """Restore the number literals in a member parsed from the output of ``wrap_numbers``."""
    return F.regexp_replace(text, f'"?{_SENTINEL}([^"]++)"?', "$1")


def _restore_number_literals(
    parsed: Column, document: Column, names: Sequence[str]
) -> Column:
    """Reparse the few documents in which Spark may have reformatted a member's numbers."""

    def restore(members: Column, wrapped: Column) -> Column:
        return reduce(
            lambda struct, name: struct.withField(name, unwrap_numbers(wrapped[name])),
            names,
            members,
        )

    def reparse_if_needed(members: Column) -> Column:
        needs_reparse = reduce(
            or_, [members[name].rlike(_MAYBE_REFORMATTED_PATTERN) for name in names]
        )
        reparsed = F.from_json(wrap_numbers(document), _build_fields_ddl(names))
        return F.when(
            needs_reparse, bind(reparsed, lambda wrapped: restore(members, wrapped))
        ).otherwise(members)

    return bind(parsed, reparse_if_needed)


def _build_fields_ddl(names: Sequence[str], *extra_fields: str) -> str:
    return ", ".join([*(f"{name} string" for name in names), *extra_fields])


def _parse_struct(document: Column, names: Sequence[str], *extra_fields: str) -> Column:
    return _parse_single_object(
        document, f"struct<{_build_fields_ddl([_SENTINEL, *names], *extra_fields)}>"
    )


def _parse_single_object(document: Column, object_type: str) -> Column:
    # from_json stops after the first value and ignores trailing content. To detect that, put the document in an array
    # followed by a sentinel: the sentinel is the second element only if the document was exactly one value.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), document, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )

    def extract_object(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        return F.when(
            parsed["damage"].isNull() & F.get(items, 1)[_SENTINEL].isNotNull(),
            F.get(items, 0),
        )

    return bind(
        F.from_json(
            envelope,
            f"{_SENTINEL} array<{object_type}>, damage string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_object,
    )


def is_string_member(document: Column, name: str, text: Column) -> Column:
    """Check whether a member that ``parse_object`` returned as ``text`` is a JSON string; null if ``text`` is null."""
    return ~text.rlike(r"\A(?:[-0-9\[{]|true\z|false\z)") | (
        _get_variant_type(_parse_variant_member(document, name)) == "STRING"
    )


def is_nested_member(document: Column, name: str, text: Column) -> Column:
    """Check whether a member that ``parse_object`` returned as ``text`` is a JSON object or array."""
    looks_nested = text.isNotNull() & (text.startswith("{") | text.startswith("["))
    return looks_nested & ~_get_variant_type(
        _parse_variant_member(document, name)
    ).eqNullSafe("STRING")


def _parse_variant_member(document: Column, name: str) -> Column:
    # Only a variant exposes a value's JSON type. Parsing one doubles the cost per record, so it is reserved for the
    # few members whose type is ambiguous.
    return F.from_json(document, f"{name} variant")[name]


def _get_variant_type(variant: Column) -> Column:
    return F.regexp_extract(F.schema_of_variant(variant), "[A-Z]+", 0)


def to_json_string(text: Column) -> Column:
    """Serialize text as a JSON string literal; null becomes ``null``."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def to_json_object(*members: Column, keep_nulls: bool) -> Column:
    """Serialize the named columns as one JSON object."""
    return F.to_json(
        F.struct(*members), {"ignoreNullFields": str(not keep_nulls).lower()}
    )
