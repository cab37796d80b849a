"""Pipeline that converts raw documents into training shards using the `shelftide.llm` operators.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
checkpointed as Parquet and read back, so losing an executor recomputes at most one stage. All stages
except the last preserve their input columns, including any extra ones. Every stage reads texts in full,
regardless of length, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shelftide.llm.decontamination import find_leaks
from shelftide.llm.frames import word_count
from shelftide.llm.language import (
    LETTER_PATTERN,
    UNDETERMINED,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from shelftide.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from shelftide.llm.near_duplicates import drop_near_duplicates
from shelftide.llm.queries import (
    BUDGET_RATIO,
    MAX_EPOCHS,
    SHARDS,
    WEIGHT_PATTERN,
    read_corpus_table,
    read_test_items,
)
from shelftide.llm.sharding import assign_shards, write_shards
from shelftide.session import build_session
from shelftide.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents rejected by the language model. If no model is given, train one on the documents' labels.

    Null texts and texts with no letters are dropped. Duplicate rows and rows with a null id or label are
    classified normally, and long texts are not truncated. If there is neither a model nor a label to train
    on, log a warning and keep every text that contains a letter.
    """
    model = model or train_language_model(docs)
    if model.languages == (UNDETERMINED,):
        log.warning(
            "No document has a language to learn from, so all texts with a letter are kept."
        )
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    identified = identify_languages(_pack_other_columns(docs, "text"), model)
    return identified.filter(~col("rejected")).transform(_unpack_other_columns, docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Null ids sort last, and null and empty texts form one cluster. Long texts are aligned over their full length.
    Ties on id and text are broken by a hash of the remaining columns.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir` anywhere in their text.

    Null and empty texts are kept. Rows with null or duplicate ids are checked independently.
    """
    checked = find_leaks(
        _pack_other_columns(docs, "doc_id", "text"), read_test_items(spark, sf_dir)
    )
    return checked.filter(~col("contaminated")).transform(_unpack_other_columns, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its word budget.

    Upsampled documents keep their id. A text is truncated if its source's budget runs out partway through it;
    this affects at most one row per source, and its `n_chars` is updated. Documents with no words are dropped,
    a null source is its own group, and duplicate rows are counted separately.
    """
    sized = _pack_other_columns(docs, "doc_id", "text", "source", "n_chars").withColumn(
        "size", word_count("text")
    )
    mixed = apply_mix_plan(
        plan_mix(
            sized, assign_cyclic_weights(docs, WEIGHT_PATTERN), BUDGET_RATIO, MAX_EPOCHS
        )
    )
    n_chars = when(col("taken") < col("size"), length("text")).otherwise(col("n_chars"))
    return mixed.withColumn("n_chars", n_chars).transform(_unpack_other_columns, docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, overwriting any input columns with those names.

    Identical texts, including upsampled copies, go to the same shard. Null text is treated as empty, null ids
    are assigned normally, and a text longer than the target shard size gets its own shard.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the shards and clean up intermediate checkpoints."""
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    with scratch_scope():
        write_shards(run(build_session("corpus-pipeline"), args.data_dir), args.output)


def _pack_other_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack the rest into a struct so operators cannot overwrite them."""
    other_cols = (
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name not in required_cols
    )
    return docs.select(*required_cols, struct(*other_cols).alias("others"))


def _unpack_other_columns(rows: DataFrame, like: DataFrame) -> DataFrame:
    packed_cols = rows.schema["others"].dataType.names
    return rows.select(
        *(
            col("others")[name].alias(name) if name in packed_cols else name
            for name in like.columns
        )
    )


if __name__ == "__main__":
    main()
