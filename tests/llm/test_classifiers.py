"""Tests for the toxicity and language models: held-out accuracy, edge cases and label leakage."""

import re
import tracemalloc
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from shelftide.llm import arrays, language, toxicity
from shelftide.llm.arrays import hashes_to_buckets, hashed_words, window_hashes
from shelftide.llm.language import (
    SubwordBags,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from shelftide.llm.queries import document_languages, read_corpus_table, toxicity_scores
from shelftide.llm.toxicity import score_toxicity, train_toxicity_model
from shelftide.llm.training import labelled_sample, precision_threshold
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    create_df,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}


def insulting(chance, count):
    # "grumblewit" is a placeholder for an insult.
    return " ".join(
        "Grumblewit!" if i % 25 == 3 else word
        for i, word in enumerate(words(chance, count))
    )


def bucket(ngram, bits):
    return hashes_to_buckets(
        window_hashes(np.array([*map(ord, ngram)], np.uint64), len(ngram)), bits
    )[0]


def reference_densities(text):
    normalized = re.sub(r"[\W_]+", "\0", f" {text.lower()} ")
    ngrams = (
        normalized[i : i + width]
        for width in (4, 6, 8)
        for i in range(len(normalized) - width + 1)
    )
    counts = np.bincount(
        [bucket(ngram, toxicity.FEATURE_BITS) for ngram in ngrams],
        minlength=toxicity.NUM_FEATURES,
    )
    return np.sqrt(counts * 1_000 / (len(normalized) + 200))


@pytest.fixture(params=[arrays.SLICE_BYTES, 7], ids=["whole", "in pieces"])
def texts(request, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", request.param)
    return [
        insulting(Random(1), 40),
        "a b, c  ...            d. Ée f g h i j k",
        "",
        prose(Random(2), 30),
    ]


def test_toxicity_scores_match_reference_ngram_sum(texts):
    model = toxicity.ToxicityModel(
        np.random.default_rng(0).normal(0, 0.02, toxicity.NUM_FEATURES), -0.5
    )
    expected = [
        1 / (1 + np.exp(0.5 - reference_densities(text) @ model.weights))
        for text in texts
    ]
    assert model.probabilities(texts) == pytest.approx(expected)


def test_language_probabilities_match_reference_subword_mean(texts):
    rng = np.random.default_rng(0)
    model = LanguageModel(
        ("aa", "bb"),
        rng.normal(size=(3, 1 << language.BUCKET_BITS)),
        rng.normal(size=(3, 2)),
    )
    expected = []
    for text in texts:
        padded = [f"\0{word}\0" for word in re.findall(r"\w+", text.lower())]
        subwords = [
            word[i : i + size]
            for word in padded
            for size in (2, 3, 4)
            for i in range(len(word) - size + 1)
        ]
        total = model.embeddings[
            :, [bucket(subword, language.BUCKET_BITS) for subword in subwords]
        ].sum(axis=1)
        exp_logits = np.exp(total / max(len(subwords), 1) @ model.output)
        expected.append(exp_logits / exp_logits.sum())
    assert model.judge(texts)[0] == pytest.approx(np.array(expected))
    assert model.probabilities(*model.embed(SubwordBags.of(texts))) == pytest.approx(
        np.array(expected)
    )


def test_word_hashes_are_independent_of_position(texts):
    hashed = hashed_words(texts)
    for row, text in enumerate(texts):
        assert hashed.row(row).tolist() == [
            hashed_words([word]).values[0] for word in re.findall(r"\w+", text)
        ]


def test_long_text_is_chunked_to_limit_peak_memory(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 20_000)
    text = f"{prose(Random(9), 300)}\n" * 2_500
    scorer = toxicity.ToxicityModel(np.ones(toxicity.NUM_FEATURES, np.float32), 0.0)
    for func in (
        hashed_words,
        SubwordBags.of,
        language._init_model(("aa", "bb")).judge,
        scorer.probabilities,
    ):
        tracemalloc.start()
        func([text])
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < 4 * len(text)


def test_language_tie_predicts_first_language_and_is_rejected(spark):
    uniform_model = LanguageModel(
        ("aa", "bb"),
        np.ones((1, 1 << language.BUCKET_BITS), np.float32),
        np.ones((1, 2)),
    )
    assert identify_languages(documents(spark, ["abc"]), uniform_model).first()[
        -3:
    ] == ("aa", 0.5, True)


def test_log_count_ratios_match_reference(spark):
    rng = Random(3)
    rows = [(float(i % 2), (prose, insulting)[i % 2](rng, 10)) for i in range(8)]
    clean, toxic = (
        sum(reference_densities(text) for label, text in rows if label == target)
        for target in (0, 1)
    )
    share = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    actual = toxicity._log_count_ratios(
        create_df(spark, "label double, text string", rows), min_deviations=0
    )
    np.testing.assert_allclose(
        actual, np.log((toxic / share + 2) / (clean / (1 - share) + 2)), atol=1e-5
    )


@pytest.mark.parametrize(
    ("query", "held_out"),
    [(toxicity_scores, "% 5 = 0"), (document_languages, "% 4 = 2")],
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query, held_out):
    rng = Random(4)
    is_held_out = expr(f"crc32(binary(string(doc_id))) {held_out}")
    docs = documents(spark, [(prose, insulting)[i % 2](rng, 30) for i in range(60)])
    scores = []
    for flipped in (lit(False), is_held_out):
        label = (col("doc_id") + flipped.cast("int")) % 2
        data_dir = tmp_path / str(len(scores))
        docs.withColumn("lang", label.cast("string")).coalesce(1).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        docs.select("doc_id", label.alias("toxic")).coalesce(1).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        scores.append(
            dict(query(spark, str(data_dir)).select("doc_id", "score").collect())
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_language_training_uses_full_text_and_per_row_labels_for_duplicate_ids(spark):
    rng = Random(8)
    rows = [
        (1, f"{prose(rng, 3_000, ALPHABETS['aa'])} щука", "aa"),
        (1, prose(rng, 80, ALPHABETS["cc"]), "cc"),
    ]
    model = train_language_model(documents(spark, rows), steps=100)
    probabilities, unseen = model.judge([prose(rng, 20, ALPHABETS["cc"]), "щука"])
    assert probabilities.argmax(axis=1).tolist() == [1, 0] and not unseen.any()


def test_toxicity_model_handles_invalid_training_rows_and_long_texts(spark):
    rng = Random(5)
    texts = [
        insulting(rng, 60) if i % 5 == 0 else prose(rng, 60) for i in range(150)
    ] + [None, ""]
    labels = [(i, int(i % 5 == 0 and i < 150)) for i in range(152)]
    labels += [(0, 1), (1, None), (None, 1), (999, 1), (2, 7)]
    model = train_toxicity_model(
        with_colliding_columns(documents(spark, texts), "label"),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    mixed_text = f"{prose(rng, 5_000)} {insulting(rng, 50_000)}"
    rows = [
        *enumerate([None, "", prose(rng, 50_000), prose(rng, 9), mixed_text]),
        *[(5, insulting(rng, 40))] * 2,
    ]
    actual = collect_rows(
        score_toxicity(
            with_colliding_columns(documents(spark, rows), "score"), model
        ).orderBy("doc_id")
    )
    assert [row["predicted"] for row in actual] == [0, 0, 0, 0, 1, 1, 1]
    assert actual[0]["score"] == actual[1]["score"] and all(
        0 <= row["score"] <= 1 for row in actual
    )
    assert colliding_columns_preserved(actual)


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0)]
)
def test_toxicity_model_handles_degenerate_training_data(spark, labels, predicted):
    docs = documents(spark, ["same words", "same words"])
    model = train_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert [row.predicted for row in score_toxicity(docs, model).collect()] == [
        predicted
    ] * 2
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_toxicity_precision_and_recall_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 19 * confusion[0, 1]
    )


def test_identifies_languages_and_rejects_uncertain_predictions(spark):
    rng = Random(6)
    rows = [
        (i, prose(rng, 80, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 60)
    ]
    rows += [
        (None, "abc", "zz"),
        (900, None, "zz"),
        (901, "12 !", "zz"),
        (902, "abc", None),
        rows[0],
    ]
    model = train_language_model(
        with_colliding_columns(documents(spark, rows), "label", "span"), steps=400
    )
    assert model.languages == tuple(ALPHABETS)
    mixed_text = f"{prose(rng, 5_000, ALPHABETS['aa'])} {prose(rng, 50_000, ALPHABETS['cc']).upper()}"
    texts = [
        None,
        "",
        "12 + 3",
        prose(rng, 30, ALPHABETS["bb"]),
        mixed_text,
        prose(rng, 300, "бвгджзик"),
    ]
    docs = with_colliding_columns(
        documents(spark, [*texts, (9, texts[3]), (9, texts[3])]), "score", "rejected"
    )
    actual = collect_rows(identify_languages(docs, model).orderBy("doc_id"))
    assert [row["lang_pred"] for row in actual[:5]] == ["und", "und", "und", "bb", "cc"]
    assert [row["rejected"] for row in actual] == [
        True,
        True,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert [row["score"] for row in actual[:3]] == [0, 0, 0] and actual[3][
        "score"
    ] == pytest.approx(actual[7]["score"])
    assert colliding_columns_preserved(actual)


def test_language_model_is_robust_to_mixed_languages_and_label_noise(spark):
    rng, languages = Random(7), [*ALPHABETS] * 100
    texts = [
        f"{prose(rng, 20, ALPHABETS['aa'])} {prose(rng, 80, ALPHABETS[lang])}"
        for lang in languages
    ]
    labels = [
        rng.choice(languages) if i % 10 == 0 else lang
        for i, lang in enumerate(languages)
    ]
    docs = documents(spark, zip(range(300), texts, labels))
    actual = (
        identify_languages(docs, train_language_model(docs, steps=400))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        (lang, False) for lang in languages
    ]


def test_language_model_without_training_data_rejects_all_documents(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, ["abc"]), model).first()[-3:] == (
        "und",
        0,
        True,
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_language_accuracy_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        document_languages(spark, data_dir)
        .join(read_corpus_table(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == row.lang and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_labelled_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [(i, "text", "rare" if i % 100 == 0 else "common") for i in range(1_000)]
    )
    labels = docs.selectExpr("doc_id AS id", "lang AS label")
    first, second = (
        set(labelled_sample(df, labels, 50, "doc_id", "text").collect())
        for df in (docs, docs.repartition(3))
    )
    assert first == second and Counter(row.label for row in first) == {
        "rare": 10,
        "common": 40,
    }


def test_threshold_meets_target_precision_without_splitting_ties():
    scores = np.array([0.9, 0.8, 0.7, 0.7, 0.2])
    correct = np.array([True, True, True, False, True])
    assert [
        precision_threshold(scores, correct, precision) for precision in (0.9, 0.75)
    ] == [0.8, 0.5]
    assert (
        precision_threshold(scores, ~correct, 0.9) == 1
        and precision_threshold(scores[:0], correct[:0], 0.9) == 0.5
    )
