"""PII span matching: validated rule-based matches, high-recall candidates, and candidate feature extraction.

No pattern matches across a line break, and each runs in time linear in the line length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "secret")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


# Patterns whose matches always count as PII if they pass validation. The email pattern also consumes words
# without a domain, which its validator then rejects; this avoids retrying the match from each character.
CERTAIN_MATCH_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        lambda value: all(map(_is_valid_octet, value.split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

# High-recall patterns that produce many false positives. Their spans may overlap.
# If a pattern has a capture group, only that group becomes the candidate span.
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_SECRET_CUE = r"""(?:(?:pass(?:word|wd|phrase)|pwd|secret|token|key)["']?(?: ?[=:] ?| is )|bearer )"""
CANDIDATE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT}(?:[\w-]{{1,63}}{_DOT}){{1,8}}[a-z]{{2,24}}\b"
        ),
    ),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}")),
    ("ip", re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])")),
    (
        "national_id",
        re.compile(r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    ),
    (
        "secret",
        re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}"),
    ),
    ("secret", re.compile(rf"""(?i){_SECRET_CUE}["']?([^\s"']+)""")),
]

# Only lines matching this pattern can contain a span. It is compatible with both Python's re and RE2.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[(]at[\])]|\bdot\b|:[a-f]{0,4}:| at [^ .]+\.|" + _SECRET_CUE
)

# Context keywords that indicate the type of a nearby value: one group per PII kind, then two for non-PII values.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "server", "login from"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "national id", "passport"),
    "secret": ("token", "secret", "password", "api_key", "api key", "bearer", "key"),
    "reference": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "item",
        "ref",
        "total",
        "population",
    ),
    "digest": (
        "commit",
        "sha",
        "sha256",
        "md5",
        "checksum",
        "build",
        "version",
        "uuid",
    ),
}
CUE_PATTERNS = [
    re.compile(rf"(?<![^\W_])(?:{'|'.join(words)})\b") for words in CUES.values()
]
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 16
_YEAR = r"(?:1\d|20)\d\d"
_DAY_AND_MONTH = r"\d\d?[./-]\d\d?"
DATE = re.compile(
    rf"{_YEAR}[./-]{_DAY_AND_MONTH}\b|{_DAY_AND_MONTH}[./-]{_YEAR}|{_YEAR} ?- ?{_YEAR}$"
)


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield the start offset and text of each line that matches the prefilter."""
    start = 0
    prefilter = re.compile(PREFILTER_PATTERN)
    for line in text.split("\n"):
        if prefilter.search(line):
            yield start, line
        start += len(line) + 1


def find_certain_spans(line: str, offset: int = 0) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding those that fail validation."""
    return [
        Span(kind, offset + match.start(), offset + match.end())
        for kind, (pattern, is_valid) in CERTAIN_MATCH_RULES.items()
        for match in pattern.finditer(line)
        if is_valid(match[0])
    ]


def candidates(line: str, offset: int = 0) -> Iterator[tuple[Span, list[float]]]:
    """Yield every span matched by a candidate pattern, with its feature vector."""
    for pattern_index, (kind, pattern) in enumerate(CANDIDATE_PATTERNS):
        one_hot = [index == pattern_index for index in range(len(CANDIDATE_PATTERNS))]
        for match in pattern.finditer(line):
            start, end = match.span(pattern.groups)
            before = line[max(start - CONTEXT_BEFORE, 0) : start]
            after = line[end : end + CONTEXT_AFTER]
            context = _context_features(kind, before, after)
            yield Span(kind, offset + start, offset + end), [
                *one_hot,
                *_format_features(line[start:end]),
                *context,
            ]


def _format_features(value: str) -> list[float]:
    groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(groups)
    return [
        len(value),
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        max(map(len, groups)),
        len(set(value)),
        sum(map(str.isalpha, value)) / len(value),
        value not in (value.lower(), value.upper()),
        re.fullmatch("[0-9a-fA-F:-]+", value) is not None,
        value[0] in "+(0",
        passes_luhn(digits),
        all(map(_is_valid_octet, groups)),
        DATE.match(value) is not None,
        " dot " in value.lower(),
        *map(value.count, " .-:/([@"),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    """Extract features from the text around a candidate.

    These are the distances to the nearest preceding cue of each group and of the candidate's own kind, and
    flags for whether the value extends past either end of the span or follows `=` or `:`.
    """
    before = before.lower()
    cue_ends = (
        max((match.end() for match in cue.finditer(before)), default=None)
        for cue in CUE_PATTERNS
    )
    distances = {
        group: CONTEXT_BEFORE if end is None else len(before) - end
        for group, end in zip(CUES, cue_ends)
    }
    return [
        *distances.values(),
        distances[kind],
        re.search(r"(?:\w|[0-9][ ()./:-]{1,2}|[+(])$", before) is not None,
        re.match(r"\w|[ ()./:-]{1,2}[0-9]|-\w", after) is not None,
        re.search(r"[=:] ?[\"']?$", before) is not None,
    ]
