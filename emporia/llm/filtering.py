"""Removal of chosen rows from a table of documents.

Operators decide about documents through a narrow table and leave the texts
where they are.  A row is known by its doc_id and a hash of its text, as ids
may be null or repeated; added columns of ``docs`` are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """Hash that tells rows of equal doc_id apart."""
    return F.xxhash64(text.cast("string"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as make it differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decisions`` drops.

    ``decisions`` holds (doc_id, text_key, kept, copies), one row per distinct
    pair; rows of ``docs`` without a decision stay.  Of ``copies`` equal pairs
    that are kept, one row stays.
    """
    doc_id, key = free_name(docs, "kept_id"), free_name(docs, "kept_key")
    same = docs["doc_id"].eqNullSafe(F.col(doc_id)) & (text_key(docs["text"]) == F.col(key))

    def pairs(which: Column) -> DataFrame:
        return decisions.where(which).select(F.col("doc_id").alias(doc_id), F.col("text_key").alias(key))

    repeated = pairs(F.col("kept") & (F.col("copies") > 1))
    rest = docs.join(pairs(~F.col("kept") | (F.col("copies") > 1)), same, "left_anti")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
