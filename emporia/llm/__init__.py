"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
conversations, and a ``run_…(spark, folder)`` entry that applies it to the
tables of a folder:

tokens         Token ids of whole texts, each distinct word encoded once.
subwords       Byte-pair encoding by speculation, and decoding.
token_files    Bit-packed token files with block offsets and random access.
packing        Best-fit packing of documents into fixed-length sequences.
wrappers       Main text of web pages by per-host wrapper induction.
lines          Removal of repeated and near-repeated lines.
language       Language identification by cross-parsing.
copies         Exact duplicates by tree-merged digest runs.
ngram_model    Compact n-gram language model and document scores.
tool_calls     Tool calls linked to results and written as canonical JSON.
contamination  Documents that contain benchmark passages.
fingerprints   Near-duplicates by SimHash fingerprints.
spelling       Spelling variants of words.
whitening      Uncorrelated components of embeddings.
components     Connected components of large link tables.
"""
