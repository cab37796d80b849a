"""Language identification from averaged hashed subword embeddings, with calibrated rejection.

The model follows Joulin et al. (2016), "Bag of Tricks for Efficient Text Classification": a text is
represented by the mean of its subword embeddings, and a linear softmax classifier predicts the language.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    row_number,
    sequence,
    substr,
    transform,
)

from shelftide.llm.arrays import (
    RaggedArray,
    hashes_to_buckets,
    normalize_code_points,
    iter_text_chunks,
    lengths_to_offsets,
    ranges,
    collapse_separators,
    count_values,
    window_hashes,
)
from shelftide.llm.frames import with_text_measures
from shelftide.llm.training import labelled_sample, deterministic_uniform
from shelftide.sources.scratch import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SUBWORD_WIDTHS = (2, 3, 4)
BUCKET_BITS = 18
MAX_DIMENSIONS = 16
# A text's language is unknown if its out-of-vocabulary rate exceeds this fraction of the rate for random text.
UNFAMILIAR = 0.9

# Augment the data with spans in this character length range, so training and calibration cover short texts too.
SHORTEST_SPAN, LONGEST_SPAN = 8, 400
CALIBRATION_EVERY = 5
GROUP_ROWS = 1_250
# Candidate label noise rates for calibration: the fraction of spans not in their document's language, e.g. quotations.
LABEL_NOISE = np.geomspace(0.001, 0.5, 10)
BATCH_TEXTS, BATCH_SPANS = 8, 32
LEARNING_RATE = 1.0
# Embedding updates are sparse, whereas every span updates the output layer, so it needs a lower rate.
OUTPUT_LEARNING_RATE = 0.002


class SubwordBags(NamedTuple):
    """Sparse bag-of-subwords features: each text's distinct hash `buckets` and their `counts`."""

    buckets: RaggedArray
    counts: np.ndarray

    @staticmethod
    def of(texts: Sequence[str]) -> SubwordBags:
        packed_keys, counts = count_values(
            np.concatenate(
                [
                    (buckets.owners() + rows.start) << BUCKET_BITS | buckets.values
                    for buckets in _hash_subwords(chunks)
                ]
            )
            for rows, chunks in iter_text_chunks(texts)
        )
        offsets = np.searchsorted(packed_keys >> BUCKET_BITS, np.arange(len(texts) + 1))
        return SubwordBags(
            RaggedArray((packed_keys % (1 << BUCKET_BITS)).astype(np.int32), offsets),
            counts.astype(np.int32),
        )

    def take(self, rows: np.ndarray) -> SubwordBags:
        lengths = self.buckets.lengths[rows]
        indices = ranges(self.buckets.offsets[rows], lengths)
        return SubwordBags(
            RaggedArray(self.buckets.values[indices], lengths_to_offsets(lengths)),
            self.counts[indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with `embeddings` of shape (dimensions, buckets) and `output` of (dimensions, languages).

    Logits are scaled by `sharpness` and by the subword count raised to the power `growth`, since
    longer texts provide more evidence.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def embed(self, bags: SubwordBags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's mean embedding and its subword count, clamped to at least 1."""
        buckets, offsets = bags.buckets
        counts = np.maximum(RaggedArray(bags.counts, offsets).sums(), 1)
        sums = [
            RaggedArray(row.take(buckets) * bags.counts, offsets).sums()
            for row in self.embeddings
        ]
        return np.transpose(sums) / counts[:, None], counts

    def judge(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class probabilities and whether its out-of-vocabulary rate is near that of random text."""
        untrained = (self.embeddings[0] == 0).astype(np.float32)
        totals = np.zeros((len(self.embeddings) + 2, len(texts)))
        for rows, chunks in iter_text_chunks(texts):
            for buckets in _hash_subwords(chunks):
                sums = (
                    RaggedArray(row.take(buckets.values), buckets.offsets).sums()
                    for row in (*self.embeddings, untrained)
                )
                totals[:, rows] += [*sums, buckets.lengths]
        oov_counts = totals[-2]
        counts = np.maximum(totals[-1], 1)
        return (
            self.probabilities((totals[:-2] / counts).T, counts),
            oov_counts > UNFAMILIAR * untrained.mean() * counts,
        )

    def probabilities(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = (
            np.einsum("td,dl->tl", means, self.output)
            * (self.sharpness * counts**self.growth)[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 5_000,
    spans_per_row: int = 5,
    steps: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on at most `max_rows` documents, sampled evenly across languages.

    Four fifths of the documents are split into groups of about a thousand. Each group runs `steps` steps of SGD
    in one task from the same initial weights, on all its full texts and `spans_per_row` short spans of each.
    Only the weights are collected and averaged. The remaining documents are held out to calibrate the probabilities.

    Rows with a null id or label, or with no letters, are ignored. Rows that share an id keep their own labels.
    If no rows remain, the model has only the `und` class and rejects every text.
    """
    sample = labelled_sample(
        labelled_docs, col(label_col).cast("string"), max_rows, id_col, text_col
    )
    row_num = row_number().over(
        Window.partitionBy("label").orderBy(deterministic_uniform("id", "label"), "id")
    )
    sample = sample.filter(col("text").rlike(LETTER_PATTERN)).withColumns(
        {"turn": row_num, "spans": _sample_spans(spans_per_row)}
    )
    sample = materialize(sample)
    is_holdout = col("turn") % CALIBRATION_EVERY == 0
    label_counts = dict(sample.groupBy("label").count().collect())
    languages = tuple(sorted(label_counts)) or (UNDETERMINED,)
    if not label_counts:
        return _init_model(languages)
    group_id = floor(col("turn") / CALIBRATION_EVERY) % math.ceil(
        sum(label_counts.values()) / GROUP_ROWS
    )
    model = _train_in_groups(
        sample.filter(~is_holdout).withColumn("group", group_id), languages, steps
    )
    return _calibrate(model, sample.filter(is_holdout))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated probability `score`, and a `rejected` flag.

    A text is rejected if its score is below `min_score`, as happens with very short or evenly mixed-language
    texts. Text in a script not seen in training scores 0. Text that is null or has no letters also scores 0
    and is labelled `und`. Ties between languages are broken by code point order.

    Long texts are not truncated, duplicate rows each get a result, and empty input gives empty output.
    Existing columns with the output names are overwritten; all others pass through unchanged.
    """

    def predict_batch(texts: pa.Array) -> dict:
        probabilities, is_oov = model.judge(texts.to_pylist())
        has_letter = np.asarray(pc.match_substring_regex(texts, LETTER_PATTERN))
        languages = np.where(
            has_letter,
            np.array(model.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = probabilities.max(axis=1) * (has_letter & ~is_oov)
        return {
            "lang_pred": languages.tolist(),
            "score": scores,
            "rejected": (scores < min_score) | (scores == 0),
        }

    return with_text_measures(
        docs,
        text_col,
        predict_batch,
        "lang_pred string, score double, rejected boolean",
    )


def _sample_spans(num_spans: int) -> Column:
    """Sample up to `num_spans` spans from anywhere in each row's text, dropping those with no letters."""

    def sample_span(index: Column) -> Column:
        length = F.round(
            SHORTEST_SPAN
            * F.pow(
                lit(LONGEST_SPAN / SHORTEST_SPAN), deterministic_uniform(index, "id")
            )
        ).cast("int")
        start = (
            deterministic_uniform("id", index)
            * greatest(F.length("text") - length, lit(0))
        ).cast("int") + 1
        return make_valid_utf8(substr("text", start, length))

    return F.filter(
        transform(sequence(lit(1), lit(num_spans)), sample_span),
        lambda text: text.rlike(LETTER_PATTERN),
    )


def _init_model(languages: tuple[str, ...]) -> LanguageModel:
    """Initialize a model with zero embeddings, so that unseen subwords do not bias the prediction."""
    dimensions = min(MAX_DIMENSIONS, 2 * len(languages))
    output = np.random.default_rng(0).normal(size=(dimensions, len(languages)))
    return LanguageModel(
        languages, np.zeros((dimensions, 1 << BUCKET_BITS), np.float32), output
    )


def _train_in_groups(
    examples: DataFrame, languages: tuple[str, ...], steps: int
) -> LanguageModel:
    def count_subwords(texts: pa.Array) -> dict:
        buckets, counts = SubwordBags.of(texts.to_pylist())
        return {
            "buckets": buckets.to_arrow(),
            "counts": RaggedArray(counts, buckets.offsets).to_arrow(),
        }

    def train_group(group):
        local_model = _train(
            group.sort_by([("label", "ascending"), ("turn", "ascending")]),
            languages,
            steps,
        )
        buckets = np.flatnonzero(local_model.embeddings.any(axis=0))
        weights = dict(
            buckets=[buckets],
            embeddings=[local_model.embeddings[:, buckets].ravel()],
            output=[local_model.output.ravel()],
        )
        return pa.table({"group": group["group"][:1], **weights})

    features = with_text_measures(
        examples, "text", count_subwords, "buckets array<int>, counts array<int>"
    ).drop("text")
    schema = "group bigint, buckets array<bigint>, embeddings array<float>, output array<double>"
    group_weights = (
        features.groupBy("group")
        .applyInArrow(train_group, schema)
        .toArrow()
        .sort_by("group")
    )
    model = _init_model(languages)
    for weights in zip(group_weights["buckets"], group_weights["embeddings"]):
        buckets, embeddings = (np.asarray(field.values) for field in weights)
        model.embeddings[:, buckets] += embeddings.reshape(
            len(model.embeddings), len(buckets)
        ) / len(group_weights)
    return replace(
        model,
        output=np.mean(group_weights["output"].to_pylist(), axis=0).reshape(
            model.output.shape
        ),
    )


def _train(examples: pa.Table, languages: tuple[str, ...], steps: int) -> LanguageModel:
    """Train with SGD. Each step uses the next mini-batch of full texts, then a mini-batch of random spans."""
    model = _init_model(languages)
    rng = np.random.default_rng(0)
    bags = SubwordBags(
        RaggedArray.from_arrow(examples["buckets"]),
        RaggedArray.from_arrow(examples["counts"]).values,
    )
    targets = _encode_labels(examples, languages)
    spans = RaggedArray.from_arrow(examples["spans"])
    span_targets = targets[spans.owners()]
    batch_size = max(BATCH_TEXTS, math.ceil(len(targets) / steps))
    for step, rows in enumerate(
        np.resize(rng.permutation(len(targets)), (steps, batch_size))
    ):
        learning_rate = LEARNING_RATE * (1 - step / steps)
        _gradient_step(model, bags.take(rows), targets[rows], learning_rate)
        if len(span_targets):
            span_indices = rng.integers(len(span_targets), size=BATCH_SPANS)
            _gradient_step(
                model,
                SubwordBags.of(spans.values[span_indices]),
                span_targets[span_indices],
                learning_rate,
            )
    return model


def _encode_labels(examples: pa.Table, languages: tuple[str, ...]) -> np.ndarray:
    return np.asarray(pc.index_in(examples["label"], pa.array(languages)))


def _hash_subwords(texts: Sequence[str]) -> list[RaggedArray]:
    """Hash each word's character n-grams, including word boundaries, into buckets. Return one array per width."""
    code_points, offsets = collapse_separators(normalize_code_points(texts, "LM"))
    is_letter, buckets = code_points != 0, []
    for width in SUBWORD_WIDTHS:
        hashes = window_hashes(code_points, width)
        within_word = is_letter[: len(hashes)] | is_letter[1 : len(hashes) + 1]
        for shift in range(1, width - 1):
            within_word &= is_letter[shift : len(hashes) + shift]
        positions = np.flatnonzero(within_word)
        buckets.append(
            RaggedArray(
                hashes_to_buckets(hashes[positions], BUCKET_BITS),
                np.searchsorted(positions, offsets),
            )
        )
    return buckets


def _gradient_step(
    model: LanguageModel, bags: SubwordBags, targets: np.ndarray, learning_rate: float
) -> None:
    """Update the model in place with one gradient descent step on the batch's cross-entropy loss."""
    means, counts = model.embed(bags)
    errors = model.probabilities(means, counts)
    errors[np.arange(len(targets)), targets] -= 1
    updates = (learning_rate * errors @ model.output.T / counts[:, None]).astype(
        np.float32
    )
    model.output[:] -= learning_rate * OUTPUT_LEARNING_RATE * means.T @ errors
    bag_indices = bags.buckets.owners()
    bucket_counts = bags.counts.astype(np.float32)
    for row, update in zip(model.embeddings, updates.T):
        np.subtract.at(row, bags.buckets.values, update[bag_indices] * bucket_counts)


def _calibrate(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Grid search for the logit scaling that maximizes the likelihood of the labels, allowing for label noise.

    Without the noise term, mislabelled examples would make the model underconfident and reject unambiguous texts.
    """

    def embed_batch(texts: pa.Array) -> dict:
        means, counts = model.embed(SubwordBags.of(texts.to_pylist()))
        return {"mean": means.tolist(), "count": counts}

    texts = examples.select(
        "label",
        "turn",
        posexplode(array_append("spans", col("text"))).alias("at", "text"),
    )
    holdout = (
        with_text_measures(
            texts, "text", embed_batch, "mean array<double>, count bigint"
        )
        .drop("text")
        .toArrow()
    )
    if not holdout.num_rows:
        return model
    holdout = holdout.sort_by([(name, "ascending") for name in ("label", "turn", "at")])
    features = np.array(holdout["mean"].to_pylist()), holdout["count"].to_numpy()
    targets = _encode_labels(holdout, model.languages)

    def loss(candidate: LanguageModel) -> float:
        likelihoods = candidate.probabilities(*features)[
            np.arange(len(targets)), targets, None
        ]
        return (
            -np.log(
                (1 - LABEL_NOISE) * likelihoods + LABEL_NOISE / len(model.languages)
            )
            .sum(axis=0)
            .max()
        )

    param_grid = product(np.geomspace(0.05, 5, 21), np.linspace(0, 0.75, 7))
    return min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=loss,
    )
