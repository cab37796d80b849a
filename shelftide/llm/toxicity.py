"""A linear classifier on character n-gram features scaled by naive Bayes log-count ratios.

The method follows Wang and Manning (2012), "Baselines and Bigrams". Features are densities rather
than binary indicators, because a long text contains nearly every n-gram at least once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from shelftide.llm.arrays import (
    RaggedArray,
    hashes_to_buckets,
    normalize_code_points,
    iter_text_chunks,
    ngrams,
    collapse_separators,
    iter_text_slices,
    count_values,
)
from shelftide.llm.frames import with_text_measures
from shelftide.llm.training import labelled_sample, sigmoid
from shelftide.sources.scratch import materialize, create_scratch_folder

NGRAM_WIDTHS = (4, 6, 8)
# All n-grams are hashed into this many bits, which fixes the size of the count arrays and the model.
FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
# Densities are per thousand characters. Length padding avoids overweighting a word in a very short text.
DENSITY_UNIT, LENGTH_PADDING = 1_000, 200
COUNT_SMOOTHING = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        rows, features, values = _ngram_density_features(texts, self.weights != 0)
        return sigmoid(
            np.bincount(rows, values * self.weights[features], len(texts))
            + self.intercept
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    min_deviations: float = 3.0,
    reg_param: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on the full texts of at most `max_rows` labelled documents.

    `labels` contains ids and a label of 0 or 1; other labels, including null, are ignored. Class weights
    are balanced. An n-gram's log-count ratio is set to 0 unless its counts differ between the classes
    by more than `min_deviations` standard deviations. With only one class, the model always predicts
    that class; with no labels, it always predicts non-toxic.
    """
    label = col(label_col).cast("double")
    labels = labels.filter(label.isin(0, 1)).select(
        col(id_col).alias("id"), label.alias("label")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = materialize(
        labelled_sample(docs, labels, max_rows, id_col, text_col)
    ).coalesce(num_partitions)
    num_rows, num_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    if num_toxic in (0, num_rows):
        return ToxicityModel(
            np.zeros(NUM_FEATURES, np.float32),
            np.log(num_rows + 2) * (1 if num_toxic else -1),
        )
    ratios = _log_count_ratios(sample, min_deviations)
    class_weight = when(col("label") == 1, 1 / num_toxic).otherwise(
        1 / (num_rows - num_toxic)
    )
    return _fit_classifier(sample.withColumn("weight", class_weight), ratios, reg_param)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, between 0 and 1, and `predicted`, which is 1 if the score is at least 0.5 and 0 otherwise.

    The score depends only on the text. A null or empty text has no n-grams and is scored from the intercept alone.
    Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    Existing columns with the output names are replaced; others are preserved.
    """

    def score_batch(texts: pa.Array) -> dict:
        scores = model.probabilities(texts.to_pylist())
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_text_measures(
        docs, text_col, score_batch, "score double, predicted int"
    )


def _ngram_density_features(
    texts: Sequence[str], feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, feature, sqrt of density) arrays for the features in `feature_mask`, sorted by row and feature."""
    lengths = np.ones(len(texts), np.int64)

    def iter_packed_keys() -> Iterator[np.ndarray]:
        prev_chars = np.zeros(1, np.uint64)
        for rows, chunks in iter_text_chunks(texts):
            chars = collapse_separators(normalize_code_points(chunks))
            packed_keys = []
            lengths[rows] += chars.lengths - 1
            for width in NGRAM_WIDTHS:
                # Adjacent chunks share a separator; prepend the previous chunk's tail so n-grams can span it.
                prefix = prev_chars[1 - width : -1]
                extended = RaggedArray(
                    np.append(prefix, chars.values),
                    np.append(0, chars.offsets[1:] + len(prefix)),
                )
                hashes, offsets = ngrams(extended, width)
                features = hashes_to_buckets(hashes, FEATURE_BITS)
                positions = np.flatnonzero(feature_mask[features])
                row_indices = (
                    RaggedArray(positions, np.searchsorted(positions, offsets)).owners()
                    + rows.start
                )
                packed_keys.append(row_indices << FEATURE_BITS | features[positions])
            prev_chars = extended.row(len(chunks) - 1)
            yield np.concatenate(packed_keys)

    packed_keys, counts = count_values(iter_packed_keys())
    rows = packed_keys >> FEATURE_BITS
    return (
        rows,
        packed_keys % NUM_FEATURES,
        np.sqrt(counts * DENSITY_UNIT / (lengths[rows] + LENGTH_PADDING)),
    )


def _log_count_ratios(sample: DataFrame, min_deviations: float) -> np.ndarray:
    def aggregate_partition(batches):
        sums = np.zeros((3, NUM_FEATURES))
        all_features = np.ones(NUM_FEATURES, bool)
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_slices(
                    batch["text"].filter(np.asarray(batch["label"]) == label)
                ):
                    _, features, values = _ngram_density_features(
                        texts.to_pylist(), all_features
                    )
                    np.add.at(sums[label], features, values)
                    np.add.at(sums[2], features, values**2)
        observed = np.flatnonzero(sums[2])
        yield pa.record_batch(
            [observed, *(row[observed] for row in sums)],
            ["feature", "clean", "toxic", "squares"],
        )

    partial_sums = sample.mapInArrow(
        aggregate_partition,
        "feature bigint, clean double, toxic double, squares double",
    )
    totals = partial_sums.groupBy("feature").sum("clean", "toxic", "squares").toArrow()
    sums = np.zeros((3, NUM_FEATURES))
    sums[:, totals["feature"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    clean, toxic, sum_squares = sums
    toxic_fraction = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    ratios = np.log(
        (toxic / toxic_fraction + COUNT_SMOOTHING)
        / (clean / (1 - toxic_fraction) + COUNT_SMOOTHING)
    )
    z_scores = np.abs(toxic - toxic_fraction * (toxic + clean)) / np.sqrt(
        (sum_squares + 1) * toxic_fraction * (1 - toxic_fraction)
    )
    return np.where(z_scores > min_deviations, ratios, 0).astype(np.float32)


def _fit_classifier(
    sample: DataFrame, ratios: np.ndarray, reg_param: float
) -> ToxicityModel:
    selected_features = np.flatnonzero(ratios)
    weights = np.zeros(NUM_FEATURES, np.float32)
    if not len(selected_features):
        return ToxicityModel(weights, -1.0)

    def extract_scaled_features(texts: pa.Array) -> dict:
        rows, features, values = _ngram_density_features(texts.to_pylist(), ratios != 0)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return {
            "columns": RaggedArray(
                np.searchsorted(selected_features, features), offsets
            ).to_arrow(),
            "values": RaggedArray(values * ratios[features], offsets).to_arrow(),
        }

    training_data = with_text_measures(
        sample,
        "text",
        extract_scaled_features,
        "columns array<bigint>, values array<double>",
    )
    training_data = _to_sparse_vectors(training_data, len(selected_features))
    # Standardising the features would undo the log-count ratio scaling.
    lr_model = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, maxIter=50
    ).fit(training_data)
    weights[selected_features] = (
        lr_model.coefficients.toArray() * ratios[selected_features]
    )
    return ToxicityModel(weights, lr_model.intercept)


def _to_sparse_vectors(df: DataFrame, num_features: int) -> DataFrame:
    """Convert `columns` and `values` to a sparse `features` vector via a Parquet round trip in VectorUDT's layout."""
    spark = df.sparkSession
    vector_expr = f"struct(0Y AS type, {num_features} AS size, columns::array<int> AS indices, values)"
    path = create_scratch_folder(spark, "vectors")
    df.selectExpr("label", "weight", f"{vector_expr} AS features").write.mode(
        "append"
    ).parquet(path)
    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    return spark.read.schema(schema).parquet(path)
