"""Compressed token id files, sorted by document id.

A dataset is a directory of Parquet files with one row per block: `part` (the partition index), `offset`
(the number of preceding token ids in the partition), `n_ids` and the `block` itself. This lets Spark's
writer commit the files on any storage, regardless of task retries. A block contains whole documents
and can be decoded independently. Its layout, in little-endian byte order, is:

    "STK1", CRC-32 of the remaining bytes
    number of documents, number of distinct ids, metadata length, CRC-32 of the decoded ids
    zlib-compressed metadata: 64-bit document ids, null flags, document lengths, and the distinct ids
    the range-coded ranks of the ids among the distinct ids
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from shelftide.llm.arrays import RaggedArray, lengths_to_offsets, iter_row_slices
from shelftide.llm.frames import (
    broadcast_by_value,
    valid_utf8_text,
    exclusive_running_sum,
)
from shelftide.llm.range_coder import decode, encode
from shelftide.llm.tokenizing import TextEncoder
from shelftide.sources.scratch import materialize

MAGIC = b"STK1"
SEAL, HEADER = "<4sI", "<4I"
SEAL_SIZE = struct.calcsize(SEAL)
HEADER_SIZE = struct.calcsize(HEADER)
BLOCK_SCHEMA = "part int, offset bigint, n_ids bigint, block binary"
# Blocks are already compressed, and large enough that Parquet must check the row group size after every row.
PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    block_bytes: int = 5 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the tokens to a new directory, sorted by integer document id.

    A block covers about `block_bytes` of text, or one longer document. A null or empty text produces
    only `end_id`. Null ids sort first; rows with duplicate ids are all written, ordered by a hash of
    their text. Other columns are ignored. Empty input produces a directory with no blocks.
    """
    # A vocabulary file is a few megabytes, so broadcast the encoder to reuse it across tasks.
    broadcast_encoder = broadcast_by_value(docs.sparkSession, encoder)

    def encode_partition(batches):
        offset = 0
        for rows in _rebatch_by_size(batches, block_bytes):
            tokens = broadcast_encoder.value.encode(rows["text"].combine_chunks())
            tokens_with_eos = RaggedArray(
                np.insert(tokens.values, tokens.offsets[1:], end_id),
                lengths_to_offsets(tokens.lengths + 1),
            )
            block = pack_block(rows["doc_id"].combine_chunks(), tokens_with_eos)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_ids": [len(tokens_with_eos.values)],
                    "block": [block],
                }
            )
            offset += len(tokens_with_eos.values)

    rows = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        valid_utf8_text(text_col).alias("text"),
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = sorted_docs.mapInArrow(
        encode_partition, BLOCK_SCHEMA.removeprefix("part int, ")
    )
    blocks.select(spark_partition_id().alias("part"), "*").write.options(
        **PARQUET_OPTIONS
    ).parquet(path)
    broadcast_encoder.unpersist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` contains little-endian unsigned 32-bit integers, suitable for `numpy.frombuffer`. A corrupt block
    fails the read with `CorruptBlockError`.
    """

    def decode_blocks(batches):
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                doc_ids, (token_ids, offsets) = unpack_block(block.as_py())
                buffers = [
                    None,
                    pa.py_buffer((4 * offsets).astype(np.int32)),
                    pa.py_buffer(token_ids),
                ]
                packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
                starts = start + offsets[:-1]
                lengths = np.diff(offsets)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": lengths,
                        "ids": packed_ids,
                    }
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    partitions = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    # There is one row per writer task, which bounds the size of both the window and the broadcast.
    partitions = materialize(
        partitions.select(
            "part", exclusive_running_sum("n_ids", [], ["part"]).alias("before")
        )
    )
    blocks_with_offsets = blocks.join(broadcast(partitions), "part").selectExpr(
        "before + offset AS start", "block"
    )
    return blocks_with_offsets.mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack_block(doc_ids: pa.Array, tokens: RaggedArray) -> bytes:
    """Serialize documents into one block. They must contain at least one token id in total."""
    is_used = np.bincount(tokens.values) > 0
    alphabet = np.flatnonzero(is_used)
    ranks = (np.cumsum(is_used, dtype=np.int32) - 1)[tokens.values]
    columns = [
        np.asarray(doc_ids.fill_null(0)),
        np.asarray(doc_ids.is_null()),
        tokens.lengths,
        alphabet,
    ]
    metadata = zlib.compress(np.concatenate(columns, dtype="<i8").tobytes())
    header = struct.pack(
        HEADER,
        len(doc_ids),
        len(alphabet),
        len(metadata),
        zlib.crc32(tokens.values.astype("<u4")),
    )
    body = header + metadata + encode(ranks, len(alphabet))
    return struct.pack(SEAL, MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, RaggedArray]:
    """Validate and deserialize a block, returning its document ids and token ids."""
    body = memoryview(block)[SEAL_SIZE:]
    if len(body) < HEADER_SIZE or struct.unpack_from(SEAL, block) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("A token block is damaged or of another format.")
    num_docs, alphabet_size, metadata_size, checksum = struct.unpack_from(HEADER, body)
    metadata = np.frombuffer(
        zlib.decompress(body[HEADER_SIZE : HEADER_SIZE + metadata_size]), "<i8"
    )
    doc_ids, null_flags, lengths, alphabet = np.split(
        metadata, [num_docs, 2 * num_docs, 3 * num_docs]
    )
    ranks = decode(
        body[HEADER_SIZE + metadata_size :], int(lengths.sum()), alphabet_size
    )
    token_ids = alphabet.astype("<u4")[ranks]
    if zlib.crc32(token_ids) != checksum:
        raise CorruptBlockError(
            "A token block does not decode to the ids that were written."
        )
    return pa.array(doc_ids, mask=null_flags != 0), RaggedArray(
        token_ids, lengths_to_offsets(lengths)
    )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about `block_bytes`, regardless of the input batch sizes."""
    buffer, buffered_bytes = [], 0
    for row_slice in (
        row_slice
        for batch in batches
        for row_slice in iter_row_slices(batch, "text", max(block_bytes // 8, 1))
    ):
        buffer.append(row_slice)
        buffered_bytes += row_slice.nbytes
        if buffered_bytes >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
