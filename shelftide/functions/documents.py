"""Typed access to schemaless JSON, built on Spark's variant type.

A missing field is SQL null and an explicit JSON null is a variant null, so the two can be distinguished.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    create_map,
    greatest,
    lit,
    lower,
    map_concat,
    map_filter,
    map_keys,
    octet_length,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelftide.functions import ColumnOrName, column

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"
# Matches a JSON string literal.
STRING = r'"(?:[^"\\]++|\\.)*+"'

_NUMBER_TYPES = "BIGINT|DECIMAL|DOUBLE"
_NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_STRING_OR_BRACE = STRING + "|[{}]"
_STRING_NUMBER_OR_REST = STRING + '|[-0-9][-0-9.E]*+|[^-"0-9]++'
# Matches a number that exceeds decimal precision, or whose exponent may overflow or underflow a double.
_OVERSIZED_NUMBER = r"[:,\[]\s*+-?(?:[0-9.]{40}|[0-9.]++[eE][-+]?0*+(?:30[89]|3[1-9][0-9]|[4-9][0-9]{2}|[0-9]{4}))"
# Spark's parser rejects documents slightly deeper or larger than these limits.
_PARSER_LEVELS, _PARSER_BYTES = 990, 8_000_000
# Spark serializes a double as 100.0 or 1.0E7, but the equivalent decimal as 100 or 10000000.
_DOUBLE_TOKEN = r"^-?[0-9]+\.(0|[0-9]+E-?[0-9]+)$"
_CONTAINS_DOUBLE = r"\.(0|[0-9]+E-?[0-9]+)([,}\]]|$)"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def parse(text: ColumnOrName, as_type: str = "variant") -> Column:
    """Parse JSON text; return null if it is invalid or cannot be cast to `as_type`.

    Spark's parser stops after the first value and would read "404 Not Found" as 404. To detect trailing
    content, the text is wrapped in an array with its own hash, which must parse as the second element.
    """
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )

    def verify_and_unwrap(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "bigint") == checksum
        return when(checksum_matches, try_variant_get(pair, "$[0]", as_type))

    return bind_once(wrapped, verify_and_unwrap)


def nesting_depth(text: ColumnOrName, brackets: str = "{}[]") -> Column:
    """Return the maximum nesting depth of the given bracket pairs, ignoring JSON strings; 0 for null."""
    brackets_only = regexp_replace(text, f'{STRING}?|[^{re.escape(brackets)}"]++', "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin(*brackets[::2]), 1).otherwise(-1)
        return array(depth, greatest(acc[1], depth))

    return coalesce(
        aggregate(
            split(brackets_only, ""), lit([0, 0]).cast("array<int>"), update_depth
        )[1],
        lit(0),
    )


def exceeds_parser_limits(text: ColumnOrName) -> Column:
    """Check whether `parse` may reject valid JSON text or alter one of its numbers. Never returns null."""
    too_large = octet_length(text) > _PARSER_BYTES
    return coalesce(
        too_large | is_too_deep(text) | has_oversized_number(text), lit(False)
    )


def is_too_deep(text: ColumnOrName) -> Column:
    """Check whether the text may be too deeply nested for `parse`. Two cheap checks usually avoid the costly scan."""
    num_bytes = octet_length(text)
    num_open_brackets = num_bytes - octet_length(
        replace(replace(text, lit("[")), lit("{"))
    )
    return (
        (num_bytes > 2 * _PARSER_LEVELS)
        & (num_open_brackets > _PARSER_LEVELS)
        & (nesting_depth(text) > _PARSER_LEVELS)
    )


def has_oversized_number(text: ColumnOrName) -> Column:
    """Check whether the text contains a number that `parse` may not preserve."""
    return column(text).rlike(_OVERSIZED_NUMBER)


def to_text(value: ColumnOrName) -> Column:
    """Serialize to canonical JSON: compact, keys sorted, non-ASCII unescaped, 3.0 as 3 and 1e7 as 10000000.

    Numbers with an exponent are doubles. Those that do not fit in 38 digits keep their exponent, and
    those that overflow a double become the string "Infinity".
    """

    def normalize_token(token: Column) -> Column:
        number = when(token.rlike(_DOUBLE_TOKEN), token.try_cast("double"))
        decimals = (
            token.try_cast(dtype)
            for dtype in ("decimal(38,18)", "decimal(38,0)", "decimal(38,38)")
        )
        return coalesce(
            *(
                when(decimal == number, to_json(decimal.cast("variant")))
                for decimal in decimals
            ),
            token,
        )

    def normalize_doubles(text: Column) -> Column:
        tokens = regexp_extract_all(text, lit(_STRING_NUMBER_OR_REST), 0)
        return when(
            text.rlike(_CONTAINS_DOUBLE),
            array_join(transform(tokens, normalize_token), ""),
        ).otherwise(text)

    return bind_once(to_json(value), normalize_doubles)


def canonical(text: ColumnOrName) -> Column:
    """Canonicalize JSON text; return null if it is invalid."""
    return to_text(parse(text))


def members_to_text(members: ColumnOrName) -> Column:
    """Serialize a map of object members to canonical JSON."""
    return to_text(to_variant_object(members))


def to_variant_map(values: Mapping[str, Column]) -> Column:
    """Build a `map<string,variant>` from variant or scalar columns."""
    pairs = [
        expr
        for key, value in values.items()
        for expr in (lit(key), value.cast("variant"))
    ]
    return create_map(*pairs) if pairs else variant_literal({}).cast(OBJECT)


def variant_literal(value: Any) -> Column:
    """Convert a Python value to a variant literal."""
    return parse_json(lit(json.dumps(value)))


def at_path(value: ColumnOrName, path: str) -> Column:
    """Extract the value at a JSON path such as `$.origin."plant no"[0]`; null if the path does not exist."""
    return try_variant_get(value, re.sub(r'\."([^"]*)"', r'["\1"]', path), "variant")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""

    def to_json_type(dtype: Column) -> Column:
        return (
            when(dtype == "VOID", "null")
            .when(dtype.rlike(_NUMBER_TYPES), "number")
            .otherwise(lower(dtype))
        )

    return bind_once(
        regexp_extract(schema_of_variant(value), "^[A-Z]+", 0), to_json_type
    )


def _has_type(value: ColumnOrName, type_pattern: str) -> Column:
    return schema_of_variant(value).rlike(f"^(?:{type_pattern})")


def as_string(value: ColumnOrName) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(_has_type(value, "STRING"), column(value).cast("string"))


def as_boolean(value: ColumnOrName) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(_has_type(value, "BOOLEAN"), column(value).try_cast("boolean"))


def as_double(value: ColumnOrName) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(_has_type(value, _NUMBER_TYPES), column(value).try_cast("double"))


def as_identifier(value: ColumnOrName) -> Column:
    """Return a JSON string or integer as a string, or null for any other value, including 5.0."""
    integer_beyond_64_bits = r"DECIMAL\((?:19|[23][0-9]),0\)"
    return when(
        _has_type(value, f"STRING|BIGINT|{integer_beyond_64_bits}"),
        column(value).cast("string"),
    )


def as_numeric(value: ColumnOrName, as_type: str) -> Column:
    """Cast a number, or a digit string with optional sign and fraction, to `as_type`; null if it does not fit.

    Decimal types round the value as written, half away from zero.
    """
    text = column(value).cast("string")
    return when(
        _has_type(value, _NUMBER_TYPES) | text.rlike(_NUMERIC_TEXT),
        text.try_cast(as_type),
    )


def as_text(value: ColumnOrName) -> Column:
    """Return the content of a string, or the JSON text of any other value ("null" for a JSON null)."""
    return coalesce(as_string(value), to_text(value))


def as_scalar_text(value: ColumnOrName) -> Column:
    """Apply `as_text` to strings, numbers and booleans; return null for any other type."""
    return when(_has_type(value, f"STRING|BOOLEAN|{_NUMBER_TYPES}"), as_text(value))


def length(value: ColumnOrName) -> Column:
    """Return the number of object members or array elements, or 1 for a scalar."""
    value = column(value)
    return coalesce(
        array_size(map_keys(value.try_cast(OBJECT))),
        array_size(value.try_cast(ARRAY)),
        when(value.isNotNull(), 1),
    )


def contains_string(text: ColumnOrName, search_string: str) -> Column:
    """Check whether JSON text is `search_string`, or an array containing it at any depth outside of objects."""
    target = to_json(variant_literal(search_string))
    found_sentinel = -1

    def scan_token(object_depth: Column, token: Column) -> Column:
        return (
            when(
                (object_depth == found_sentinel)
                | ((object_depth == 0) & (token == target)),
                found_sentinel,
            )
            .when(token == "{", object_depth + 1)
            .when(token == "}", object_depth - 1)
            .otherwise(object_depth)
        )

    tokens = regexp_extract_all(text, lit(_STRING_OR_BRACE), 0)
    return aggregate(tokens, lit(0), scan_token) == found_sentinel


def merge_patch(value: ColumnOrName, patch: Any) -> Column:
    """Apply a constant RFC 7396 merge patch: objects merge, None deletes a key and anything else replaces."""
    if not isinstance(patch, Mapping):
        return variant_literal(patch)

    def apply_patch(members: Column) -> Column:
        unchanged = map_filter(members, lambda key, _: ~key.isin(*patch))
        updated = {
            key: merge_patch(members[key], subpatch)
            for key, subpatch in patch.items()
            if subpatch is not None
        }
        return to_variant_object(map_concat(unchanged, to_variant_map(updated)))

    return bind_once(
        coalesce(column(value).try_cast(OBJECT), to_variant_map({})), apply_patch
    )
