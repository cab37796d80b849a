"""Let variant expressions read documents that Spark's parser would reject or alter, without Python UDFs.

Deeply nested containers and numbers outside the decimal range are replaced with delimited placeholder strings
that encode their text. Queries then run unchanged, and `restore_placeholders` restores the original values in
the serialized output. Text with placeholders is valid JSON if and only if the original is.
"""

from __future__ import annotations

from functools import cache
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    least,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_parse_json,
    unhex,
    when,
)

from shelftide.functions import ColumnOrName, column, documents

# Overly deep documents are parsed in segments of this many levels. JSON paths resolve only in the outermost segment.
LEVELS_PER_PARSE = 100
_DECIMAL_RANGE = 1e38
# Random to avoid collisions with document content. Never appears in results.
_SENTINEL = uuid4().hex
_NUMBER_DELIMITERS = (f'"{_SENTINEL}<', f'>{_SENTINEL}"')
_CONTAINER_DELIMITERS = (f'["{_SENTINEL}(', f'){_SENTINEL}"]')
_DELIMITER_PATTERN = rf'"?{_SENTINEL}<|>{_SENTINEL}"?|\["{_SENTINEL}\(|\){_SENTINEL}"\]'

_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# A number token includes any trailing colon, so that masking cannot turn it into a valid object key.
_NUMBER_OR_REST = rf'[-0-9][-+0-9.eE]*+(?:\s*+:)?|(?:{documents.STRING}?|[^-"0-9]++)++'
_BRACKET_OR_REST = rf'[\[\]{{}}]|(?:{documents.STRING}?|[^"\[\]{{}}]++)++'


def parse_deep(text: ColumnOrName, as_type: str = "variant") -> Column:
    """Parse like `documents.parse`, at any depth. Serialized results must go through `restore_placeholders`."""
    masked = when(documents.is_too_deep(text), _mask_deep_containers(text)).otherwise(
        column(text)
    )
    return documents.bind_once(
        masked, lambda json_text: documents.parse(json_text, as_type)
    )


@cache
def parse(name: str) -> Column:
    """Apply `parse_deep` to a column, preserving oversized numbers. They act as strings until `restore_placeholders`."""
    text = col(name)
    masked = when(
        documents.has_oversized_number(text), _mask_oversized_numbers(text)
    ).otherwise(text)
    return documents.bind_once(masked, lambda json_text: parse_deep(json_text))


def restore_placeholders(text: ColumnOrName) -> Column:
    """Replace each placeholder in a serialized value with the text it encodes."""

    def decode_part(part: Column, index: Column) -> Column:
        return when(index % 2 == 1, unhex(part).cast("string")).otherwise(part)

    def restore(masked: Column) -> Column:
        parts = transform(split(masked, _DELIMITER_PATTERN), decode_part)
        return when(masked.contains(_SENTINEL), array_join(parts, "")).otherwise(masked)

    return documents.bind_once(column(text), restore)


@cache
def text_at(name: str, path: str) -> Column:
    """Extract the value at `path` from a JSON column using `documents.as_text`; null if the path does not exist."""
    return restore_placeholders(
        documents.bind_once(documents.at_path(parse(name), path), documents.as_text)
    )


def _make_placeholder(text: Column, delimiters: tuple[str, str]) -> Column:
    return concat(lit(delimiters[0]), F.hex(text), lit(delimiters[1]))


def _mask_oversized_numbers(text: Column) -> Column:
    def mask_token(token: Column) -> Column:
        is_oversized = token.rlike(_NUMBER) & (
            F.abs(token.try_cast("double")) > _DECIMAL_RANGE
        )
        return when(
            is_oversized, _make_placeholder(token, _NUMBER_DELIMITERS)
        ).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(_NUMBER_OR_REST), 0), mask_token), ""
    )


def _mask_deep_containers(text: ColumnOrName) -> Column:
    """Parse each nested segment as it closes and replace it with a placeholder in its parent; null if one is invalid."""

    def make_state(level: Column, segment: Column, parents: Column) -> Column:
        return struct(
            level.alias("level"), segment.alias("band"), parents.alias("above")
        )

    def scan_token(acc: Column, token: Column) -> Column:
        prev_level = acc["level"]
        parents = acc["above"]
        segment = concat(acc["band"], token)
        level = prev_level + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        outer_level = least(prev_level, level)
        at_boundary = (outer_level > 0) & (outer_level % LEVELS_PER_PARSE == 0)
        placeholder = _make_placeholder(
            restore_placeholders(documents.to_text(try_parse_json(segment))),
            _CONTAINER_DELIMITERS,
        )
        parent_state = make_state(
            level, concat(parents[0], placeholder), F.slice(parents, 2, size(parents))
        )
        return (
            when(
                at_boundary & (level > prev_level),
                make_state(level, token, array_prepend(parents, acc["band"])),
            )
            .when(at_boundary & (level < prev_level), parent_state)
            .otherwise(make_state(level, segment, parents))
        )

    initial_state = make_state(lit(0), lit(""), array().cast("array<string>"))
    tokens = regexp_extract_all(text, lit(_BRACKET_OR_REST), 0)
    return aggregate(
        tokens,
        initial_state,
        scan_token,
        lambda acc: when(acc["level"] == 0, acc["band"]),
    )
