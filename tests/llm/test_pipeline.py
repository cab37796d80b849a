"""End-to-end tests from raw documents to shards, including edge-case rows and empty input."""

from random import Random

import corpus_pipeline
from shelftide.llm.language import train_language_model
from shelftide.sources.scratch import materialize
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    create_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "ijklmnop"}


def write_corpus_folder(spark, folder, docs, benchmark_items):
    docs.write.parquet(str(folder / "documents.parquet"))
    create_df(
        spark, "item_id bigint, text string", enumerate(benchmark_items)
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(17)
    benchmark_item = prose(rng, 30, ALPHABETS["aa"])
    clean = [
        (i, prose(rng, 100, ALPHABETS[lang]), lang, "xy"[i // 20], 0)
        for i, lang in enumerate([*ALPHABETS] * 20)
    ]
    clean += [
        (None, prose(rng, 100, ALPHABETS["bb"])),
        (41, prose(rng, 20_000, ALPHABETS["bb"]), None, "y"),
    ]
    invalid = [(50, None, "aa", "x"), (51, "", "aa", "x"), (52, "12 34", "bb", "x")]
    duplicates = [
        clean[0],
        (60, clean[1][1], "bb", "y"),
        (61, f"{clean[2][1]} abc", "aa", "y"),
    ]
    contaminated = [
        (70, f"{prose(rng, 90, ALPHABETS['aa'])} {benchmark_item}", "aa", "x")
    ]
    docs = with_colliding_columns(
        documents(spark, clean + invalid + duplicates + contaminated),
        "rejected",
        "leaks",
        "size",
        "taken",
    )
    folder = write_corpus_folder(spark, tmp_path, docs, [benchmark_item, None])
    input_dtypes = docs.dtypes
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        results.append(collect_rows(docs))
        assert colliding_columns_preserved(results[-1])

    for actual, expected in zip(
        results, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert sorted(str(row["doc_id"]) for row in actual) == sorted(
            str(row[0]) for row in expected
        )
    filtered, mixed, sharded = (
        [row["text"] for row in stage_rows] for stage_rows in results[2:]
    )
    assert (
        abs(len(" ".join(mixed).split()) - 1.5 * len(" ".join(filtered).split())) <= 1
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in results[3]
        if row["text"] not in filtered
    )
    assert all(row["size"] == row["rejected"] == "mine" for row in results[3])
    assert sorted(sharded) == sorted(mixed) and len(
        {(row["shard"], row["slot"]) for row in results[4]}
    ) == len(mixed)


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    corpus_pipeline.main(
        [
            write_corpus_folder(spark, tmp_path, documents(spark, []), []),
            str(tmp_path / "shards"),
        ]
    )
    assert [path.name for path in (tmp_path / "shards").glob("[!.]*")] == ["_SUCCESS"]


def test_unlabelled_corpus_is_filtered_by_supplied_model_or_kept_with_warning(
    spark, caplog
):
    rng = Random(18)
    docs = documents(
        spark, [prose(rng, 50, ALPHABETS["aa"]), prose(rng, 50, "αβγδεζηθ"), "12", None]
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ) == [0, 1]
    assert "No document has a language" in caplog.text
    labelled_df = documents(
        spark,
        [
            (i, prose(rng, 99, ALPHABETS[lang]), lang)
            for i, lang in enumerate(ALPHABETS)
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs, "", train_language_model(labelled_df, steps=300)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]
