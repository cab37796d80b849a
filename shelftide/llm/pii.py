"""PII detection and redaction: high-recall patterns generate candidate spans, and boosted trees classify them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from shelftide.llm.boosting import BoostedTrees, fit_boosted_trees
from shelftide.llm.frames import text_or_empty, with_text_measures
from shelftide.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    candidates,
    find_certain_spans,
    iter_candidate_lines,
)
from shelftide.llm.training import precision_threshold

CALIBRATION_EVERY = 4
CANDIDATES_PER_CALL = 10_000
SPANS_COLUMN = (
    "spans array<struct<kind: string, start: int, end: int, certain: boolean>>"
)


@dataclass(frozen=True)
class PiiModel:
    """A boosted tree classifier and the probability threshold for redacting each kind of PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def train_pii_model(
    annotated: DataFrame, max_rows: int = 20_000, precision: float = 0.98
) -> PiiModel:
    """Fit the classifier on candidates from at most `max_rows` examples with `text` and ground-truth `spans`.

    A candidate is positive if a ground-truth span has the same kind, start and end. Every fourth example is
    held out to calibrate each kind's threshold to the target `precision`. Null spans are treated as empty.
    A kind with no positive candidates is never predicted. Use `generate_surrogate_examples` if you have
    no annotated data.
    """
    sample = annotated.select(text_or_empty("text").alias("text"), "spans").orderBy(
        xxhash64("text"), "text", "spans"
    )
    labelled = [
        (span.kind, features, span in true_spans, index % CALIBRATION_EVERY == 0)
        for index, (text, spans) in enumerate(sample.limit(max_rows).collect())
        for true_spans in [
            {Span(span["kind"], span["start"], span["end"]) for span in spans or []}
        ]
        for offset, line in iter_candidate_lines(text)
        for span, features in candidates(line, offset)
    ]
    if not labelled:
        return PiiModel(BoostedTrees([]), {})
    kinds, feature_matrix, labels, is_holdout = map(np.array, zip(*labelled))
    trees = fit_boosted_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    scores = trees.probabilities(feature_matrix)
    masks = {kind: is_holdout & (kinds == kind) for kind in set(kinds[labels].tolist())}
    return PiiModel(
        trees,
        {
            kind: precision_threshold(scores[mask], labels[mask], precision)
            for kind, mask in masks.items()
        },
    )


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add the detected PII `spans` and `redacted_text`, which replaces them with placeholders such as `[EMAIL]`.

    Spans have a `kind` and `start` and `end` offsets in code points, and are sorted by start, then kind.
    Spans flagged `certain` match a validated format and are always kept, even if they overlap. The model
    adds candidates that meet their threshold, by descending probability and then length, skipping any
    that overlap an already selected span. Null and empty texts have no spans and are returned unchanged.

    Long texts are not truncated, duplicate rows each get a result, and empty input gives empty output.
    Existing columns with the output names are overwritten; all others are preserved.
    """

    def redact_batch(texts: pa.Array) -> dict:
        spans = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        prefiltered = {
            row: texts[row].as_py()
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, PREFILTER_PATTERN)
            )
        }
        lines = {
            row: list(iter_candidate_lines(text)) for row, text in prefiltered.items()
        }
        for row, predicted in _predict_spans(lines, model).items():
            certain = [
                span
                for offset, line in lines[row]
                for span in find_certain_spans(line, offset)
            ]
            spans[row] = _select_spans(certain, predicted, len(prefiltered[row]))
            redacted[row] = (
                _redact_spans(prefiltered[row], spans[row]) if spans[row] else None
            )
        return {"spans": spans, "redacted_text": redacted}

    result = with_text_measures(
        docs, text_col, redact_batch, f"{SPANS_COLUMN}, redacted_text string"
    )
    return result.withColumn("redacted_text", coalesce("redacted_text", text_col))


def _predict_spans(
    lines: Mapping[int, list[tuple[int, str]]], model: PiiModel
) -> dict[int, list[Span]]:
    """Return each row's candidate spans that meet their threshold, highest score first."""
    scored = {row: [] for row in lines}
    pending = (
        (row, *candidate)
        for row in lines
        for offset, line in lines[row]
        for candidate in candidates(line, offset)
    )
    while batch := list(islice(pending, CANDIDATES_PER_CALL)):
        rows, spans, features = zip(*batch)
        for row, span, score in zip(
            rows, spans, model.trees.probabilities(np.array(features))
        ):
            if score >= model.thresholds.get(span.kind, np.inf):
                scored[row].append((-score, span.start - span.end, span))
    return {
        row: [span for *_, span in sorted(predictions)]
        for row, predictions in scored.items()
    }


def _select_spans(
    certain: list[Span], predicted: list[Span], text_length: int
) -> list[tuple]:
    covered = np.zeros(text_length, bool)
    selected = []
    for spans, is_certain in ((certain, True), (predicted, False)):
        for span in spans:
            if is_certain or not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                selected.append((*span, is_certain))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
