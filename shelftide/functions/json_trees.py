"""Parse and serialize arbitrarily nested JSON in Python, for the few cases column expressions cannot handle."""

from __future__ import annotations

import json
import re
from decimal import Context, Decimal, InvalidOperation
from typing import Any

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]|[^"\[\]{}]+|"', re.DOTALL)
_ESCAPE = re.compile(r"\\(?:u([0-9a-f]{4})|.)")


class Number(str):
    """A JSON number stored as its source text, since a float would lose precision."""


def load(text: str) -> Any:
    """Parse strict JSON; raise `ValueError` for invalid input, including NaN and duplicate keys."""
    try:
        return _decode(text)
    except RecursionError:
        return _load_by_levels(text)


def dump(document: Any, canonical: bool = False) -> str:
    """Serialize the result of `load` to compact JSON. If `canonical`, sort keys and normalize scalars."""
    serialize = (
        _canonicalize_scalar
        if canonical
        else lambda value: value if isinstance(value, Number) else json.dumps(value)
    )
    chunks, stack = [], [("", document)]
    while stack:
        prefix, *rest = stack.pop()
        chunks.append(prefix)
        for value in rest:
            if isinstance(value, dict):
                keys = sorted(value) if canonical else value
                brackets, children = "{}", [
                    (f"{serialize(key)}:", value[key]) for key in keys
                ]
            elif isinstance(value, list):
                brackets, children = "[]", [("", child) for child in value]
            else:
                chunks.append(serialize(value))
                continue
            delimited = [
                ("," * bool(index) + key_prefix, child)
                for index, (key_prefix, child) in enumerate(children)
            ]
            stack += [(brackets[1],), *reversed(delimited), (brackets[0],)]
    return "".join(chunks)


def replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates left by Unicode escapes with `?`, matching Spark's behavior."""
    return text.encode(errors="replace").decode()


def _canonicalize_scalar(scalar: Any) -> str:
    """Serialize a scalar with minimal escaping. Numbers that fit in 38 digits have no exponent or trailing zeros."""
    if not isinstance(scalar, Number):
        text = replace_lone_surrogates(json.dumps(scalar, ensure_ascii=False))
        # Spark escapes control characters with uppercase hex digits.
        return _ESCAPE.sub(
            lambda escape: f"\\u{escape[1].upper()}" if escape[1] else escape[0], text
        )
    try:
        exact = Decimal(scalar)
    except InvalidOperation:
        return scalar
    normalized = (
        Context(prec=38).normalize(exact) if abs(exact.adjusted()) < 38 else None
    )
    return f"{normalized:f}" if normalized == exact else scalar


def _decode(text: str) -> Any:
    return json.loads(
        text,
        parse_float=Number,
        parse_int=Number,
        parse_constant=_reject_constant,
        object_pairs_hook=_build_members,
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _build_members(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("An object has a key twice.")
    return members


def _load_by_levels(text: str) -> Any:
    """Parse one container at a time without recursion, using empty arrays as placeholders for nested containers."""
    stack: list[tuple[list[str], list]] = [([], [])]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, children = stack.pop()
            container = _decode("".join(tokens))
            children = iter(children)
            for key in (
                container if isinstance(container, dict) else range(len(container))
            ):
                if isinstance(container[key], list):
                    container[key] = next(children)
            stack[-1][1].append(container)
    if len(stack) > 1 or _decode("".join(stack[0][0])) != []:
        raise ValueError("The text is no whole JSON container.")
    return stack[0][1][0]
