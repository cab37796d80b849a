"""Shared classifier training utilities: bounded sampling and threshold selection for a target precision."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from shelftide.llm.frames import text_or_empty
from shelftide.sources.scratch import materialize


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1), derived from a hash of the columns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame | Column,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample the `id`, `label` and full `text` of at most `max_rows` documents, balancing classes where possible.

    `labels` is either a column of `docs` or a DataFrame of `id` and `label`. Rows with a null id or label are
    ignored, as are labels with no matching document. Duplicate (id, label) pairs keep the minimum text.
    Sampling uses only ids and labels, so the texts of unsampled documents are never shuffled.
    """
    label_cols = [labels.alias("label")] if isinstance(labels, Column) else []
    docs = docs.select(
        col(id_col).alias("id"), *label_cols, text_or_empty(text_col).alias("text")
    )
    labels = docs.drop("text") if label_cols else labels.join(docs, "id", "left_semi")
    labels = materialize(labels.dropna().distinct())
    class_counts = materialize(labels.groupBy("label").count())
    # A uniform value multiplied by the class size estimates the row's rank within its class.
    ranked = labels.join(class_counts, "label").withColumn(
        "rank", deterministic_uniform("id") * col("count")
    )
    sampled = (
        ranked.filter(col("rank") < 2 * max_rows)
        .orderBy("rank", "id", "label")
        .limit(max_rows)
    )
    texts = docs.join(broadcast(sampled.select("id", "label")), docs.columns[:-1])
    return texts.groupBy("id", "label").agg(F.min("text").alias("text"))


def precision_threshold(
    scores: np.ndarray,
    is_correct: np.ndarray,
    target_precision: float,
    min_threshold: float = 0.5,
) -> float:
    """Return the lowest score threshold that achieves `target_precision`, clamped to at least `min_threshold`."""
    order = np.argsort(-scores, kind="stable")
    scores, meets_target = scores[order], np.cumsum(
        is_correct[order]
    ) >= target_precision * np.arange(1, len(scores) + 1)
    # Tied scores are accepted or rejected together, so only the last of each tie is a candidate threshold.
    candidates = scores[
        meets_target & np.append(scores[1:] != scores[:-1], True)[: len(scores)]
    ]
    return (
        max(float(candidates[-1]), min_threshold)
        if len(candidates)
        else (1.0 if len(scores) else min_threshold)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
