"""Encoding and decoding against the ``tokenizers`` library itself."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporia.llm import subwords
from emporia.llm.tokens import TextEncoder

VOCABULARIES = [os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k")]
SIGNS = [
    " ", " ", "\n", "\t", "\xa0", "　", "a", "b", "é", "É", "×", "²", "1", ".", ",", "'s", "…", "日", "\x1c", "́", "_", "ΑΣ", "İ",
    "th", "in", "ing", "er", "!", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end",
]


def made_up_texts():
    """Made-up texts: odd characters, special tokens, and words of few letters,
    whose longest known prefixes are often not what merging gives."""
    rng = random.Random(1)
    mixed = ["".join(rng.choices(SIGNS, k=rng.randint(0, 25))) for _ in range(2000)]
    words = ["".join(rng.choices(rng.sample("abcdeinorst", 3), k=rng.randint(5, 90))) for _ in range(2000)]
    return ["", None, "a" * 3000, "ab" * 999, "!" * 2000, *mixed, *words]


@pytest.mark.parametrize("path", VOCABULARIES)
@pytest.mark.parametrize("kind", [subwords.SpeculativeEncoder, TextEncoder])
def test_ids_are_those_of_the_library(path, kind):
    library, encoder, decoder, texts = Tokenizer.from_file(path), kind(path), subwords.Decoder(path), made_up_texts()
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found.tolist() == expected, text
        assert decoder.decode(found) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("path", VOCABULARIES)
def test_borders_hold_exactly_where_merging_keeps_them(path):
    merges = subwords.SpeculativeEncoder(path).merges
    rng = np.random.default_rng(2)
    inner = np.array([t for t in np.flatnonzero(merges.rank >= 0) if t not in set(merges.last)])
    a, b = rng.choice(inner[:3000], 3000), rng.choice(inner[:3000], 3000)

    def symbols(token):
        if merges.rank[token] < 0:
            return [int(token)]
        return symbols(merges.left[token]) + symbols(merges.right[token])

    whole = [symbols(x) + symbols(y) for x, y in zip(a, b)]
    expected = [merges.merge_long(s) == [x, y] for s, x, y in zip(whole, a, b)]
    assert merges.separate(a, b).tolist() == expected
    assert 0 < sum(expected) < 3000
    together = merges.merge(np.concatenate(whole), np.repeat(np.arange(3000), [len(s) for s in whole]))
    order = np.argsort(together[1], kind="stable")
    assert together[0][order].tolist() == [t for s in whole for t in merges.merge_long(s)]


def test_documents_round_trip(spark):
    words, symbols = (Tokenizer.from_file(path) for path in VOCABULARIES)
    texts = ["Hello  world's end", "", None, " \n", "Ünïcode 日本語 " * 5000, "Hello  world's end"]
    rows = [(k if k % 4 else None, t, b"clash", 1.5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, n_tokens double").repartition(2)
    for path, library in zip(VOCABULARIES, (words, symbols)):
        encoded = subwords.encode_documents(docs, path)
        assert encoded.columns == ["doc_id", "n_tokens", "ids"]
        expected = sorted(
            (-1 if k is None else k, library.decode(ids, skip_special_tokens=False), len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest())
            for k, ids in ((r[0], library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)
        )
        found = subwords.decode_documents(encoded.withColumn("digest", F.sha2("ids", 256)), path).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_tokens, r.digest) for r in found) == expected
    assert subwords.encode_documents(docs.limit(0), VOCABULARIES[0]).count() == 0
    missing = spark.createDataFrame([(1, None, "old")], "doc_id long, ids binary, text string")
    assert [tuple(r) for r in subwords.decode_documents(missing, VOCABULARIES[0]).collect()] == [(1, None)]
