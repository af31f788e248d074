"""Read and write compressed token id files, sorted by ascending ``doc_id``.

A token dataset is a directory with two Parquet tables, so it works on any storage Spark can write to. ``blocks`` has
one file per shard and one row per block of whole documents. ``manifest`` lists every shard's size and is written last.
Each block can be validated and decoded independently. The block layout is little-endian:

    "TWRC", version (1 byte), vocabulary size (4), number of documents (4), CRC-32 of the token ids (4)
    per document: doc_id (8), doc_id validity flag (1), number of tokens (4)
    range coder payload
    CRC-32 of all preceding bytes (4)
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import arrays, range_coder
from tillwatch.llm.batches import iter_slices, ship_library, sanitise_text
from tillwatch.llm.tokenizing import TextEncoder

_MAGIC_BYTES = b"TWRC\x01"
_HEADER = struct.Struct("<5sIII")
_CHECKSUM = struct.Struct("<I")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCKS_SCHEMA = "shard bigint, offset bigint, n_tokens bigint, block binary"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENIZE_BATCH_BYTES = 4 * 2**20
# Blocks are already compressed. Small row groups bound the memory use of writers and readers.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class CorruptTokensError(ValueError):
    """Raised when a token dataset is corrupt or incomplete."""


class TokenBatch(NamedTuple):
    """One metadata entry per document, and the documents' concatenated token ids."""

    entries: np.ndarray
    ids: np.ndarray


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    block_ids: int = 2**21,
) -> None:
    """Tokenize each ``text`` in ``docs``, append ``end_id``, and write a new token dataset to ``path``.

    A block is flushed after the document that brings it to ``block_ids`` tokens, so a long text makes a larger block.
    A null or empty text produces only ``end_id``. Null ids sort first. Rows with duplicate ids are all written, ordered
    by a hash of their text. Other columns are ignored, and an empty table produces an empty dataset. An existing
    dataset is never overwritten. Spark commits each shard's file exactly once, even if its task is retried.
    """
    spark = docs.sparkSession
    ship_library(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for tokens in _group_into_blocks(
            _tokenize_batches(batches, broadcast_encoder.value, end_id), block_ids
        ):
            row = {
                "shard": shard,
                "offset": offset,
                "n_tokens": len(tokens.ids),
                "block": pack_block(tokens),
            }
            yield pa.RecordBatch.from_pylist([row])
            offset += len(tokens.ids)

    # Break ties on the input partition id so that heavily duplicated rows spread across shards, avoiding skew.
    tiebreakers = {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    ).withColumns(tiebreakers)
    sorted_df = keyed_df.orderBy("doc_id", *tiebreakers).select("doc_id", "text")
    sorted_df.mapInArrow(write_shard, _BLOCKS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")
    _compute_shard_sizes(_read_blocks(spark, path)).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. A missing shard or a block
    that fails either checksum raises :class:`CorruptTokensError`.
    """
    ship_library(spark)
    blocks_df = _read_blocks(spark, path)
    # Both tables have one row per shard (one write task's output), so they are small enough to collect.
    manifest = sorted(spark.read.parquet(f"{path}/manifest").collect())
    if manifest != sorted(_compute_shard_sizes(blocks_df).collect()):
        raise CorruptTokensError(f"the blocks in {path} are not those of its manifest")
    starts = dict(
        zip(
            (row.shard for row in manifest),
            arrays.bounds_from_sizes([row.n_tokens for row in manifest]).tolist(),
        )
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, offset, block in zip(*batch.columns):
                yield _to_record_batch(
                    unpack_block(block.as_py()), starts[shard.as_py()] + offset.as_py()
                )

    return blocks_df.select("shard", "offset", "block").mapInArrow(
        read_shards, _DOCUMENTS_SCHEMA
    )


def pack_block(tokens: TokenBatch) -> bytes:
    """Serialise one block in the format described in the module docstring."""
    vocab_size = int(tokens.ids.max()) + 1
    header = _HEADER.pack(
        _MAGIC_BYTES,
        vocab_size,
        len(tokens.entries),
        zlib.crc32(tokens.ids.astype("<u4")),
    )
    body = (
        header + tokens.entries.tobytes() + range_coder.encode(tokens.ids, vocab_size)
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def unpack_block(block: bytes) -> TokenBatch:
    """Validate and decode one block."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC_BYTES) or checksum != _CHECKSUM.pack(
        zlib.crc32(body)
    ):
        raise CorruptTokensError("a block is damaged or of an unknown format")
    _, vocab_size, n_docs, ids_checksum = _HEADER.unpack_from(body)
    entries = np.frombuffer(body, _ENTRY_DTYPE, n_docs, _HEADER.size)
    payload = body[_HEADER.size + entries.nbytes :]
    ids = range_coder.decode(
        payload, int(entries["n_tokens"].sum()), vocab_size
    ).astype("<u4")
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptTokensError(
            "a block does not decode to the ids that it was made from"
        )
    return TokenBatch(entries, ids)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[TokenBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
            slice_doc_ids = doc_ids[: len(texts)]
            doc_ids = doc_ids[len(texts) :]
            ids, bounds = encoder.encode(texts)
            entries = np.empty(len(texts), _ENTRY_DTYPE)
            entries["doc_id"], entries["has_id"] = (
                slice_doc_ids.fill_null(0),
                slice_doc_ids.is_valid(),
            )
            entries["n_tokens"] = np.diff(bounds) + 1
            yield TokenBatch(entries, np.insert(ids, bounds[1:], end_id))


def _group_into_blocks(
    batches: Iterable[TokenBatch], block_ids: int
) -> Iterator[TokenBatch]:
    entries = np.empty(0, _ENTRY_DTYPE)
    ids = np.empty(0, np.int32)
    for batch in batches:
        entries = np.concatenate([entries, batch.entries])
        ids = np.concatenate([ids, batch.ids])
        while len(ids) >= block_ids:
            bounds = arrays.bounds_from_sizes(entries["n_tokens"])
            split_index = np.searchsorted(bounds, block_ids)
            yield TokenBatch(entries[:split_index], ids[: bounds[split_index]])
            entries = entries[split_index:]
            ids = ids[bounds[split_index] :]
    if len(entries):
        yield TokenBatch(entries, ids)


def _to_record_batch(tokens: TokenBatch, start: int) -> pa.RecordBatch:
    bounds = arrays.bounds_from_sizes(tokens.entries["n_tokens"])
    buffers = [
        None,
        pa.py_buffer((bounds * tokens.ids.itemsize).astype(np.int32)),
        pa.py_buffer(tokens.ids),
    ]
    columns = {
        "doc_id": pa.array(
            tokens.entries["doc_id"].copy(), mask=~tokens.entries["has_id"]
        ),
        "start": start + bounds[:-1],
        "n_tokens": np.diff(bounds),
        "ids": pa.Array.from_buffers(pa.binary(), len(tokens.entries), buffers),
    }
    return pa.record_batch(columns)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _compute_shard_sizes(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_blocks")
    )
