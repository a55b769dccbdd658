"""Preparation of a training corpus from raw documents, step by step.

Each stage takes what the one before kept; its result is written as Parquet
and reread.  ``run(spark, folder)`` applies all stages to the documents of a
folder and returns the packed sequences.

Every stage but the last returns all columns of its input, whatever their names.
Rows with a null ``doc_id`` and repeated rows are documents like others; an empty
table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.contamination import without_contamination
from emporia.llm.copies import without_copies
from emporia.llm.filtering import free_name
from emporia.llm.fingerprints import without_near_copies
from emporia.llm.language import UNKNOWN, fit_language_model, identify_language
from emporia.llm.packing import pack_documents
from emporia.llm.scratch import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; drops null texts and those without any letter.

    Documents without ``lang`` get the predicted one.  If no document has a language
    to learn from, none can be told and all documents stay as they are.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    predicted = free_name(docs, "lang_pred")
    found = identify_language(docs, model, predicted, free_name(docs, "score"))
    lang = F.coalesce("lang", predicted).alias("lang")
    return found.where(found[predicted] != UNKNOWN).select(*(lang if c == "lang" else c for c in docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs, shingle=4, max_distance=4)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 4096 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_fingerprints),
    ("benchmark", free_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
