"""Predefined queries that run the corpus operators on a data directory with the team's default parameters.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url), `labels`
(doc_id, quality, toxic) and `benchmark` (item_id, text). Each query covers every row of its input table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from shelftide.llm.decontamination import find_leaks
from shelftide.llm.filter_audit import (
    audit_filter_orders,
    count_failure_masks,
    with_text_profile,
)
from shelftide.llm.frames import text_or_empty, word_count
from shelftide.llm.language import identify_languages, train_language_model
from shelftide.llm.lexical_search import search_documents
from shelftide.llm.mixing import assign_cyclic_weights, plan_mix
from shelftide.llm.near_duplicates import find_near_duplicates
from shelftide.llm.pii import redact_pii, train_pii_model
from shelftide.llm.pii_candidates import CERTAIN_MATCH_RULES
from shelftide.llm.pii_surrogates import generate_surrogate_examples
from shelftide.llm.quality import MEASURES, apply_quality_rules
from shelftide.llm.sharding import assign_shards
from shelftide.llm.token_counts import count_tokens
from shelftide.llm.token_files import read_token_files, write_token_files
from shelftide.llm.tokenizing import WordEncoder
from shelftide.llm.toxicity import score_toxicity, train_toxicity_model
from shelftide.llm.url_filter import ALLOW, BLOCK, filter_urls
from shelftide.sources.scratch import materialize, create_scratch_folder

# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
VOCABULARY, END_ID = "word_bpe_49k.json", 1
WEIGHT_PATTERN = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
SHARDS = 24
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Failure predicate for each audited filter. The last filter, E, removes exact duplicates.
FILTER_RULES = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "text RLIKE '[#$%&*|]'",
}
FILTER_NAMES = (*FILTER_RULES, "E")

# DuckDB SQL equivalent of `url_verdicts`. Evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses AS page
LEFT JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

# DuckDB SQL equivalent of `benchmark_matches`. Scores every document that shares a term with an item.
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, true AS is_document, text FROM documents UNION ALL SELECT item_id, false, text FROM benchmark
), uses AS (
    SELECT id, is_document,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM uses WHERE is_document GROUP BY ALL
), lengths AS (
    SELECT doc_id, 25 + 75 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS factor FROM postings GROUP BY doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
), scores AS (
    SELECT id AS item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * factor)))::BIGINT AS score
    FROM uses JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    WHERE NOT is_document GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# DuckDB SQL equivalent of `filter_interactions`. Enumerates every permutation of the filters.
FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, letter, strpos(filter_order, letter)::INTEGER AS step
    FROM orders JOIN letters ON length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
), walks AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM failures LEFT JOIN labels USING (doc_id), steps
), counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM walks GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley FROM counts
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, using each text as the question and leaving the answer empty."""
    return read_corpus_table(spark, data_dir, "benchmark").selectExpr(
        "item_id", "text AS question", "'' AS answer"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    fields = ("host", "path", "verdict")
    rule_structs = (
        struct(*(lit(value).alias(name) for name, value in zip(fields, rule)))
        for rule in URL_RULES
    )
    verdicts = filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        spark.tvf.inline(array(*rule_structs)),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures and whether it passes after per-source boilerplate removal."""
    verdicts = apply_quality_rules(read_corpus_table(spark, data_dir))
    n_removed_lines = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return verdicts.select(
        "doc_id", *MEASURES, "base_failed", "kept", n_removed_lines, "n_words_left"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a fifth of the ids from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts by kind and a digest of the spans marked `certain`."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span.certain)
    return redact_pii(docs, train_pii_model(generate_surrogate_examples(docs))).select(
        "doc_id",
        *map(count_certain_spans, CERTAIN_MATCH_RULES),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    tokenizer_json = _read_tokenizer(VOCABULARY, tokenizer_dir)
    path = f"{create_scratch_folder(spark, 'tokens')}/files"
    write_token_files(
        read_corpus_table(spark, data_dir), path, WordEncoder(tokenizer_json), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items, and maximum BM25 and overlap scores."""
    results = find_leaks(
        read_corpus_table(spark, data_dir), read_test_items(spark, data_dir)
    )
    score_fields = ("bm25", "question_overlap", "answer_overlap")
    max_scores = (
        coalesce(array_max(col("leaks")[name]), lit(0.0)).alias(name)
        for name in score_fields
    )
    item_ids = array_join(col("leaks.item_id").cast("array<string>"), ",").alias(
        "items"
    )
    return results.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), *max_scores, item_ids
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the corpus size."""
    sizes = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mix_plan = plan_mix(
        sizes, assign_cyclic_weights(sizes, WEIGHT_PATTERN), BUDGET_RATIO, MAX_EPOCHS
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so changing their count reassigns documents."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty("text").cast("binary"))
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its lowest document id."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.select("doc_id", "class_id", "class_size", "is_duplicate")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return search_documents(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents removed per language for every ordering of the five filters."""
    docs = with_text_profile(read_corpus_table(spark, data_dir))
    labels = read_corpus_table(spark, data_dir, "labels")
    label_flags = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filter_orders(
        count_failure_masks(docs, [*map(expr, FILTER_RULES.values())], label_flags),
        FILTER_NAMES,
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        _read_tokenizer(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _read_tokenizer(filename: str, tokenizer_dir: str | None) -> str:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
