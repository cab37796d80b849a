"""Pure-Python JSON, numeric and row helpers for the reference implementations."""

import json
import re
from decimal import ROUND_HALF_EVEN, Decimal

INVALID = object()


def _reject_constant(constant):
    raise ValueError(constant)


def loads(text, **options):
    try:
        return json.loads(text, parse_constant=_reject_constant, **options)
    except (TypeError, ValueError):
        return INVALID


def _int_if_whole(value):
    if isinstance(value, dict):
        return {key: _int_if_whole(child) for key, child in value.items()}
    if isinstance(value, list):
        return [_int_if_whole(child) for child in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def dumps(value):
    if value is INVALID:
        return None
    return json.dumps(
        _int_if_whole(value), separators=(",", ":"), sort_keys=True, ensure_ascii=False
    )


def as_exact_type(value, *allowed_types):
    """Return the value if its exact type is allowed, otherwise None, so that a bool does not count as an int."""
    return value if type(value) in allowed_types else None


def as_object(value):
    return as_exact_type(value, dict) or {}


def is_numeric(value):
    if isinstance(value, str):
        return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value))
    return type(value) in (int, float, Decimal)


def json_type(value):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


def round_to_cents(number):
    return Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def deduplicate(rows, key):
    """Return the last row for each value of the key column, sorted by that column."""
    return sorted({row[key]: row for row in rows}.values(), key=lambda row: row[key])


def select_columns(row, columns):
    return {name: row[name] for name in columns.split()}
