"""Lossless round-trip tests for the range coder, token blocks and token files."""

import os
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelftide.llm import range_coder, tokenizing
from shelftide.llm.arrays import RaggedArray
from shelftide.llm.queries import VOCABULARY, token_file_contents
from shelftide.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from shelftide.llm.tokenizing import TextEncoder, WordEncoder
from tests.llm.corpus import documents, prose, with_colliding_columns
from tests.support import settings


def read_tokenizer_definition(name=VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(texts, name=VOCABULARY):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [1, 2, 255, 513, 70_001])
@pytest.mark.parametrize("alphabet", [1, 2, 300, range_coder.MAX_ALPHABET >> 4])
def test_range_coder_round_trip(count, alphabet):
    symbols = (
        alphabet - 1 - (np.random.default_rng(count).zipf(1.3, count) - 1) % alphabet
    )
    assert np.array_equal(
        range_coder.decode(range_coder.encode(symbols, alphabet), count, alphabet),
        symbols,
    )


@pytest.mark.parametrize("order", [1, 2])
def test_symbols_predictable_from_context_compress_below_one_bit_each(order):
    symbols = [0, 1]
    for _ in range(100_000):
        symbols.append((symbols[-1] + (symbols[-2] if order == 2 else 1)) % 64)
    # Without a context model, a full 64-symbol alphabet would need about six bits per symbol.
    assert 8 * len(range_coder.encode(np.array(symbols), 64)) < len(symbols)


def test_rejects_corrupt_blocks():
    block = pack_block(
        pa.array([5, None]),
        RaggedArray(np.arange(900, dtype=np.int32) % 77, np.array([0, 1, 900])),
    )
    assert unpack_block(block)[0].to_pylist() == [5, None]
    # Intentionally corrupt blocks: empty, truncated, or with a single bit flipped.
    for corrupt_block in (
        b"",
        block[:-1],
        *(block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (0, 9, 30, 200)),
    ):
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupt_block)


def test_word_encoder_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 500)
    rng = Random(8)
    encoder = WordEncoder(read_tokenizer_definition())
    fragments = [
        *"~aeZİΣé\u0301.,!?'19 \n\t\r\x0b\x1c\x85\xa0\u2003\x00😀中",
        "'s",
        "'LL",
        "the ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(4):
        texts = [
            None,
            "",
            " ",
            *(
                "".join(rng.choices(fragments, k=rng.randint(1, 25)))
                for _ in range(400)
            ),
        ]
        assert encoder.encode(
            pa.array(texts)
        ).to_arrow().to_pylist() == reference_token_ids(texts)


@pytest.mark.parametrize(
    "encoder, name", [(WordEncoder, VOCABULARY), (TextEncoder, "byte_bpe_50k.json")]
)
def test_edge_case_rows_round_trip_in_order_across_blocks_and_files(
    spark, tmp_path, encoder, name
):
    rng = Random(9)
    rows = [
        (None, "no id"),
        (-4, None),
        (-3, ""),
        (0, "twice"),
        (0, "twice"),
        (1, prose(rng, 30_000)),
    ]
    rows += [(doc_id, prose(rng, 20)) for doc_id in (*range(2, 60), 2**62)]
    docs = with_colliding_columns(
        documents(spark, rng.sample(rows, len(rows))), "part", "block"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            docs,
            str(tmp_path / "ids"),
            encoder(read_tokenizer_definition(name)),
            end_id=1,
            block_bytes=500,
        )
    actual = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = [
        [*ids, 1] for ids in reference_token_ids([text for _, text in rows], name)
    ]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    partition_ids = pq.read_table(tmp_path / "ids")["part"].to_pylist()
    assert len(partition_ids) > len(set(partition_ids)) > 1


def test_texts_with_duplicate_ids_are_all_written_in_deterministic_order(
    spark, tmp_path
):
    texts = [prose(Random(seed), 6) for seed in range(12)]
    results = []
    for name, input_texts in {"forward": texts, "backward": texts[::-1]}.items():
        docs = documents(spark, [(7, text) for text in input_texts])
        write_token_files(
            docs,
            str(tmp_path / name),
            WordEncoder(read_tokenizer_definition()),
            end_id=1,
        )
        actual = (
            read_token_files(spark, str(tmp_path / name)).orderBy("start").collect()
        )
        results.append([np.frombuffer(row.ids, "<u4").tolist()[:-1] for row in actual])
    assert results[0] == results[1] and sorted(results[0]) == sorted(
        reference_token_ids(texts)
    )


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "ids"),
        WordEncoder(read_tokenizer_definition()),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()


def test_query_matches_reference_tokenizer(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").sort_by("doc_id")
    ids = [
        np.array([*row, 1], "<u4")
        for row in reference_token_ids(docs["text"].to_pylist())
    ]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
    )
    assert sorted(
        token_file_contents(spark, str(data_root / "sf0.001")).collect()
    ) == list(expected)
