"""Exact duplicates by merging runs of digests in a tree.

Every input partition gives a run: its distinct digests with the document to
keep and the number of copies.  Each round merges ``fan_in`` neighbouring
runs; equal digests meet in order and become one entry.  However many copies
a text has, a merge sees at most ``fan_in`` entries of it, and no text leaves
the task that read it.  Only DataFrame functions run on the rows.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.filtering import keep_rows, text_key
from emporia.llm.scratch import saved

FAN_IN = 8

# What makes two texts equal: the digest, checked by length and a second hash.
SAME = ["text_sha256", "n_bytes", "second_hash"]


def digests(docs: DataFrame) -> DataFrame:
    """Digest of every text after lower-casing A-Z: doc_id, text_key, SAME and
    the partition the row was read in.  Null texts count as empty."""
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]).alias("text_key"), text.alias("text")).select(
        "doc_id",
        "text_key",
        F.sha2("text", 256).alias("text_sha256"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("second_hash"),
        F.spark_partition_id().alias("run"),
    )


def merge_runs(rows: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Per distinct text: SAME, ``keeper`` (largest doc_id, text_key) and
    ``group_size``.  ``rows`` is a written result of :func:`digests`."""
    last = rows.agg(F.max("run")).first()[0] or 0
    merged = rows.groupBy("run", *SAME).agg(
        F.max(F.struct("doc_id", "text_key")).alias("keeper"), F.count(F.lit(1)).alias("group_size")
    )
    while last:
        last //= fan_in
        merged = (
            merged.withColumn("run", F.expr(f"run div {fan_in}"))
            .repartition("run", "text_sha256")
            .sortWithinPartitions("run", *SAME)
            .groupBy("run", *SAME)
            .agg(F.max("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
        )
    return merged.drop("run")


def _decided(docs: DataFrame) -> DataFrame:
    rows = saved(digests(docs), "digests")
    groups = merge_runs(rows)
    pairs = rows.groupBy("doc_id", "text_key", *SAME).agg(F.count(F.lit(1)).alias("copies"))
    kept = F.struct("doc_id", "text_key").eqNullSafe(F.col("keeper"))
    return pairs.join(groups, SAME).withColumn("kept", kept)


def exact_copies(docs: DataFrame) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text):
    doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null is empty.  The
    row with the largest doc_id stays (null is smallest); of rows that also
    share the doc_id one stays.  An empty table gives no rows.
    """
    nth = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("nth")
    return _decided(docs).select("*", nth).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("kept") & (F.col("nth") == 1)).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts and all its columns."""
    return keep_rows(docs, saved(_decided(docs).select("doc_id", "text_key", "kept", "copies"), "copies"))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
