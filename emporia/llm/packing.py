"""Best-fit packing of documents into training sequences of fixed length.

Which documents share a sequence depends only on their lengths, so the
packing is planned over the histogram of lengths — at most ``capacity``
counts, however many documents there are — and documents then take the
planned slots by their rank among the documents of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.scratch import saved
from emporia.llm.tokens import shared_encoder, text_blocks

CAPACITY = 4096
MAX_WORDS = 400_000  # Remembered by a worker, whose executor may still hold the memory of earlier steps.

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, part int, part_rank long"
)


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut those longer than ``capacity``.

    ``part`` and ``part_rank`` number the pieces of equal length within a task,
    so that ranks over the whole table need no gathering of equal lengths.
    They hold only for a written copy of the result.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, end_id, MAX_WORDS)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in text_blocks(batch):
                ids, lengths = encoder.encode(rows.column("text"))
                ids = ids.astype("<u4")
                counts = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                place = (np.cumsum(lengths) - lengths)[row] + start
                checks = [zlib.crc32(ids[p : p + n]) for p, n in zip(place, length)]
                order = np.argsort(length, kind="stable")
                firsts = np.searchsorted(length[order], length[order])
                rank = np.empty(len(row), np.int64)
                rank[order] = np.arange(len(row)) - firsts + seen[length[order]]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(checks, pa.int64()),
                        pa.array(np.full(len(row), part), pa.int32()),
                        pa.array(rank, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "part_rank"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first_rank, last_rank, first_sequence, per_sequence,
    first_offset): the pieces of a length with these ranks fill sequences from
    ``first_sequence`` on, ``per_sequence`` in each, from ``first_offset``.
    Sequences with equal room are handled together, so there are a few runs
    per length, not one per piece.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free ids -> (first sequence, number of sequences)
    sizes: list[int] = []  # keys of room in ascending order
    runs = []
    sequences = 0

    def free(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in room:
                room[left] = []
                insort(sizes, left)
            room[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            tightest = bisect_left(sizes, length)
            if tightest < len(sizes):
                left = sizes[tightest]
                first, count = room[left].pop()
                if not room[left]:
                    del room[left], sizes[tightest]
            else:
                left, first, count = capacity, sequences, -(-(total - rank) // (capacity // length))
                sequences += count
            each = left // length
            full = min(count, (total - rank) // each)
            if full:
                runs.append((length, rank, rank + full * each - 1, first, each, capacity - left))
                rank += full * each
                free(left - each * length, first, full)
            if full < count and rank < total:
                rest = total - rank
                runs.append((length, rank, total - 1, first + full, rest, capacity - left))
                rank = total
                free(left - rest * length, first + full, 1)
                full += 1
            free(left, first + full, count - full)
    return runs


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in a sequence.

    Returns a row per piece: doc_id, piece, start (ids of the document before
    it), length, ids_crc32, sequence_id, offset.  A null or empty text is a
    piece that holds only the end id; repeated rows are packed as often as
    they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(cut_into_pieces(docs, tokenizer, end_id, capacity), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_first"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long",
    )
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("part_first") + F.col("part_rank"))
    # The plan's size is bounded by the number of lengths, not by the documents.
    taken = ranked.join(F.broadcast(runs), "length").where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return taken.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.expr("(rank - first_rank) div per_sequence")).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, end_id=1)
