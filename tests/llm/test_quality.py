"""Tests for quality metrics against a pure Python reference, and for per-host boilerplate removal."""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq

from shelftide.llm.quality import MEASURES, QualityLimits, apply_quality_rules
from shelftide.llm.queries import quality_verdicts
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def assert_quality_metrics(row, text):
    n_words, *_, n_repeated_words = expected = measures(text or "")
    assert [row[name] for name in MEASURES] == expected
    assert row["base_failed"] == (n_words < 20 or 100 * n_repeated_words > 30 * n_words)
    assert not (row["kept"] and row["base_failed"])


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng = Random(2)
    fragments = [
        "a",
        "b",
        "é😀",
        "#<",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\xa0",
        "\x00",
        "a b a b a b a b ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    rows = [
        *enumerate([*texts, None, "", " \n ", prose(rng, 100_000) * 2]),
        (None, "x"),
        (None, "y z"),
        (1, "q"),
        (1, "q"),
    ]
    actual = collect_rows(
        apply_quality_rules(
            with_colliding_columns(documents(spark, rows), "kept", "n_words", "line")
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert_quality_metrics(row, row["text"])
    assert colliding_columns_preserved(actual)
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    corrupt_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text, 'a' AS source"
    )
    assert apply_quality_rules(corrupt_df).select("n_words", "word_chars").first() == (
        2,
        3,
    )


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    rng = Random(3)
    boilerplate = prose(rng, 80)
    bodies = [prose(rng, 40) for _ in range(8)]
    rows = [
        (0, f"Page 1 of 20\n{bodies[0]}\n---", None, None),
        (1, f"{bodies[1]}\nPAGE 7,  of 9!\n---\n{boilerplate}", None, None),
        (2, f"page 3 of 4\n{boilerplate}\n---\n{bodies[2]}", None, None),
        (3, f"{boilerplate}\n{prose(rng, 25)}", None, None),
        (4, f"Page 1 of 20\n{boilerplate}", None, "other"),
        (5, f"Once\nOnce\nOnce\n{bodies[5]}", None, None),
        *[(6, bodies[6], None, None)] * 3,
    ]
    actual = collect_rows(
        apply_quality_rules(
            documents(spark, rows), QualityLimits(max_line_documents=2)
        ).orderBy("doc_id")
    )
    assert [row["removed_lines"] for row in actual] == [
        [0],
        [1, 3],
        [0, 1],
        [0],
        [],
        [],
        [],
        [],
        [],
    ]
    assert [row["doc_id"] for row in actual if not row["kept"]] == [3]
    assert [actual[i]["clean_text"] for i in (1, 4)] == [
        f"{bodies[1]}\n---",
        rows[4][1],
    ]
    assert actual[3]["n_words_left"] == 25


def test_line_percent_threshold_scales_with_host_size(spark):
    rng = Random(4)
    hosts = ["small"] * 10 + ["large"] * 40
    rows = [
        (i, prose(rng, 30) + "\nHome" * (i % 10 < 5 and i < 20), None, host)
        for i, host in enumerate(hosts)
    ]
    result_df = apply_quality_rules(
        documents(spark, rows), QualityLimits(max_line_percent=20)
    )
    assert sorted(
        row["doc_id"] for row in collect_rows(result_df) if row["removed_lines"]
    ) == [0, 1, 2, 3, 4]


def test_query_metrics_match_reference_for_all_sample_documents(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    }
    for row in collect_rows(quality_verdicts(spark, str(data_root / "sf0.001"))):
        assert_quality_metrics(row, texts.pop(row["doc_id"]))
    assert not texts
