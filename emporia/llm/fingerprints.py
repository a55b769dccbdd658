"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most ``max_distance`` bits
differ in at most half of those in one of their halves.  Meeting in the
middle, each side emits all variants of that half within half of *its*
distance, and the shuffle brings equal variants together: 2 x 33 rows per
fingerprint for a distance of 4, where the ball over all 64 bits has 2081.
Pairs that meet are checked bit by bit.

Where more than ``CROWD`` fingerprints share a variant, pairs would grow with
the square of their number.  These fingerprints emit the ball over all 64
bits instead: whatever shares one of its variants is within ``max_distance``,
so linking each to the smallest there is exact without looking at pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.components import components
from emporia.llm.filtering import keep_rows, text_key
from emporia.llm.scratch import saved
from emporia.llm.tokens import text_column

CROWD = 64


def simhash(words: list[bytes], shingle: int) -> int:
    """Fingerprint of the shingles of ``words``: XXH64 (seed 42) of each, a bit
    set if over half the hashes have it.  No words give zero."""
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    count = len(words) - width + 1
    spans = zip(starts[:count].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.fromiter((xxh64_intdigest(text[a:b], 42) for a, b in spans), np.uint64, count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_key, fp) of every row; words are split at ASCII white
    space after lower-casing A-Z, null texts have none."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, places = text_column(batch.column("text"))
            text = raw.tobytes()
            fps = [simhash(text[a:b].lower().split(), shingle) for a, b in zip(places[:-1], places[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(fps, pa.int64())],
                names=["doc_id", "text_key", "fp"],
            )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]).alias("text_key"), F.col("text").cast("string").alias("text")
    )
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fp long")


def ball(bits: int, radius: int) -> list[int]:
    """Masks of all changes of at most ``radius`` of ``bits`` bits, as signed longs."""
    masks = [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``distinct`` (fp) within
    ``max_distance`` bits, directly or through others within it."""
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that both sides can go half the way")
    spark = distinct.sparkSession
    masks = F.explode(F.array(*map(F.lit, ball(32, -(-(max_distance // 2) // 2))))).alias("mask")
    low = F.col("fp").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("fp", 32)
    variants = distinct.select("fp", masks).select(
        "fp",
        F.explode(
            F.array(low.bitwiseXOR(F.col("mask")), high.bitwiseXOR(F.col("mask")).bitwiseOR(F.lit(1 << 32)))
        ).alias("variant"),
    )
    size = F.count(F.lit(1)).over(Window.partitionBy("variant"))
    met = saved(variants.withColumn("size", size).where("size > 1"), "variants")
    few = met.where(F.col("size") <= CROWD)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = few.select("variant", F.col("fp").alias("a")).join(few.select("variant", F.col("fp").alias("b")), "variant")
    pairs = pairs.where((F.col("a") < F.col("b")) & near).select("a", "b")
    crowd = met.where(F.col("size") > CROWD).select("fp").distinct()
    whole = spark.createDataFrame([(m,) for m in ball(64, max_distance // 2)], "mask long")
    # A fixed table of 2081 masks for a distance of 4; crowded fingerprints only.
    spread = crowd.join(F.broadcast(whole)).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    centre = F.min("fp").over(Window.partitionBy("variant"))
    stars = spread.select(F.col("fp").alias("a"), centre.alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def _grouped(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    # A null id never names a group that has another id.
    first = rows.groupBy("fp").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    )
    first = saved(first, "distinct-fingerprints")
    labels = components(near_links(first.select("fp"), max_distance))
    known = first.join(labels, first["fp"] == labels["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    known = saved(known, "labels")
    names = known.groupBy("component").agg(F.min("first").alias("keeper"))
    return rows.join(known.join(names, "component").select("fp", "keeper"), "fp")


def near_copies(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text):
    doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable over fingerprints at most ``max_distance`` bits apart.

    Texts without words share fingerprint zero and are linked like others.
    Repeated rows are returned as often as they occur; a group of null ids
    only has a null component_id; an empty table gives no rows.
    """
    return _grouped(docs, shingle, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def without_near_copies(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """``docs`` with the row of smallest doc_id of each near-duplicate group."""
    chosen = (F.col("keeper.doc_id").eqNullSafe(F.col("doc_id"))) & (F.col("keeper.text_key") == F.col("text_key"))
    decisions = (
        _grouped(docs, shingle, max_distance)
        .withColumn("kept", chosen)
        .groupBy("doc_id", "text_key", "kept")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return keep_rows(docs, saved(decisions, "near-copies"))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles, 4 bits apart."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, max_distance=4)
