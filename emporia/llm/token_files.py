"""Bit-packed token files with block offsets and random access.

Every id takes the fewest bits that hold the vocabulary.  Ids are packed in
groups of eight, so a group fills ``bits`` whole bytes: packing and unpacking
are a few shifts over columns of a byte matrix, and any span of a block can
be unpacked from the group it starts in.

A token folder holds two tables:

``blocks``  part, block, bits, n_ids, doc_ids, lengths, packed — some whole
            documents; parts and blocks follow the order of doc_id.
``index``   part, block, start, n_ids — ids stored before the block.

Spark writes both, so they work on any file system it reaches, and a lost
executor's files are written again by another.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.tokens import shared_encoder, text_blocks
from emporia.session import scratch_path

BLOCK_IDS = 262_144  # A block ends with the document that reaches this many ids.

BLOCK_SCHEMA = (
    "part int, block int, bits int, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"
)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, padded with zeros to a multiple of eight."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = groups[:, i] << np.uint64(shift)
        for byte in range(-(-(shift + bits) // 8)):
            out[:, first + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return out.tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` on; reads only the groups they lie in."""
    first = start // 8
    last = -(-(start + count) // 8)
    raw = np.frombuffer(packed, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    out = np.zeros((len(raw), 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = np.zeros(len(raw), np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= raw[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * first :][:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into ``path``.

    Rows are dealt to tasks by ranges of doc_id; equal ids are ordered by a
    hash of their text and may lie in several ranges, so a repeated id does
    not gather in one task.  A null text holds only the end id; null ids
    come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, end_id)
        bits = (encoder.tokenizer.get_vocab_size() - 1).bit_length()
        part = TaskContext.get().partitionId()
        block = 0

        def packed(data: np.ndarray, doc_ids: list, lengths: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([block], pa.int32()),
                    pa.array([bits], pa.int32()),
                    pa.array([len(data)], pa.int64()),
                    pa.array([doc_ids], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([pack_ids(data, bits)], pa.binary()),
                ],
                names=["part", "block", "bits", "n_ids", "doc_ids", "lengths", "packed"],
            )

        for batch in batches:
            for rows in text_blocks(batch):
                ids, lengths = encoder.encode(rows.column("text"))
                ends = np.cumsum(lengths)
                doc_ids = rows.column("doc_id").to_pylist()
                first = 0
                while first < len(lengths):
                    begin = ends[first] - lengths[first]
                    last = min(int(np.searchsorted(ends, begin + BLOCK_IDS)) + 1, len(lengths))
                    yield packed(ids[begin : ends[last - 1]], doc_ids[first:last], lengths[first:last].tolist())
                    block += 1
                    first = last

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")

    # One row per part suffices to place the parts; blocks are placed within their part.
    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        sizes.groupBy("part")
        .agg(F.sum("n_ids").alias("part_ids"))
        .select("part", F.coalesce(F.sum("part_ids").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    )
    in_part = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("block")), F.lit(0))
    (
        sizes.withColumn("in_part", in_part)
        .join(parts, "part")
        .select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start"), "n_ids")
        .write.parquet(f"{path}/index")
    )


def read_blocks(spark: SparkSession, path: str, first: int = 0, count: int | None = None) -> DataFrame:
    """Blocks of a token folder with their ``start``; with ``count``, only those
    that hold ids from place ``first`` to ``first + count``."""
    index = spark.read.parquet(f"{path}/index")
    if count is not None:
        index = index.where((F.col("start") < first + count) & (F.col("start") + F.col("n_ids") > first))
    return spark.read.parquet(f"{path}/blocks").join(index.drop("n_ids"), ["part", "block"])


def read_ids(spark: SparkSession, path: str, first: int, count: int) -> np.ndarray:
    """The ids at places ``first`` to ``first + count`` of the whole folder."""
    found = []
    for row in read_blocks(spark, path, first, count).orderBy("start").toLocalIterator():
        begin = max(first - row.start, 0)
        end = min(first + count - row.start, row.n_ids)
        found.append(unpack_ids(row.packed, row.bits, begin, end - begin))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every stored document, read from its files:
    (doc_id, start, n_tokens, ids_crc32)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["packed"], row["bits"], 0, row["n_ids"]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[e - n : e]) for n, e in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(checks, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return read_blocks(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as byte-level token files and read them back."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id=0)
    return token_digests(spark, path)
