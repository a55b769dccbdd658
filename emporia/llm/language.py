"""Language identification by cross-parsing.

A text is parsed into the longest phrases that occur in sample text of a
language, greedily from left to right.  Text of the same language needs few,
long phrases.  The number of phrases times the logarithm of the sample's
length, per character, estimates the cross entropy; the language with the
lowest estimate wins.

The phrases come from a suffix automaton of the sample.  It is stored as one
dense table, so a task parses thousands of stretches of text in step with
array look-ups instead of walking one text after another.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.tokens import text_blocks, text_column

# Sample per language: at most so many documents, and of each at most so many characters.
SAMPLE_DOCUMENTS = 16
SAMPLE_CHARS = 4000

# A phrase ends where a stretch of this length ends; whole texts are parsed.
STRETCH = 512
LETTERS = 62  # Most frequent letters of the samples that have a code of their own.

UNKNOWN = "und"


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that reads exactly the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for code in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            target = moves[state][code]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = link[state]
        last = new
    return moves


@dataclass
class LanguageModel:
    """Parsing tables of all languages; ``steps[place + code]`` is the next
    place, doubled, plus one where a new phrase begins."""

    languages: list[str]
    codes: np.ndarray  # Code of every code point: 0 no letter, 1 any other letter.
    steps: np.ndarray
    roots: np.ndarray
    weights: np.ndarray  # Bits per phrase.

    @classmethod
    def fit(cls, samples: dict[str, list[str]]) -> LanguageModel:
        """Learn from whole sample texts by language."""
        joined = {lang: "\n".join(texts).lower() for lang, texts in sorted(samples.items())}
        letters = Counter(c for text in joined.values() for c in text if c.isalpha())
        own = {c: k + 2 for k, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])}
        codes = np.fromiter(
            (own.get(chr(i).lower()[:1], 1) if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint8, 0x110000
        )
        width = len(own) + 2
        tables, roots, weights, base = [], [], [], 0
        for text in joined.values():
            sample = codes[np.array([ord(c) for c in text], np.int64)].tolist()
            moves = suffix_automaton(sample)
            table = np.full((len(moves), width), -1, np.int64)
            for state, targets in enumerate(moves):
                table[state, list(targets)] = list(targets.values())
            # A character that ends the phrase begins the next one.
            root = np.where(table[0] < 0, 0, table[0])
            table = np.where(table < 0, 2 * (base + root * width) + 1, 2 * (base + table * width))
            tables.append(table.reshape(-1))
            roots.append(base)
            weights.append(math.log2(len(sample) + 2))
            base += table.size
        if base >= 1 << 30:
            raise ValueError("The samples are too large; take fewer or shorter documents")
        steps = np.concatenate(tables).astype(np.int32) if tables else np.zeros(0, np.int32)
        return cls(list(joined), codes, steps, np.array(roots, np.int32), np.array(weights))

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Estimated bits per character of every text in every language, and
        the number of letters of every text."""
        raw, places = text_column(texts)
        chars = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        heads = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        places = heads[places]
        codes = self.codes[chars]
        sizes = np.diff(places)
        letters = np.diff(np.concatenate([[0], np.cumsum(codes > 0)])[places])
        counts = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), counts)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH
        length = np.minimum(sizes[text] - start, STRETCH)
        order = np.argsort(-length, kind="stable")
        at = (places[:-1][text] + start)[order]
        left = -length[order]
        state = np.repeat(self.roots[:, None], len(text), axis=1)
        phrases = np.ones(state.shape, np.int32)
        for step in range(int(-left[0]) if len(left) else 0):
            active = int(np.searchsorted(left, -step))  # Stretches longer than ``step``.
            found = self.steps[state[:, :active] + codes[at[:active] + step]]
            phrases[:, :active] += found & 1
            state[:, :active] = found >> 1
        total = np.array([np.bincount(text[order], p, len(sizes)) for p in phrases]).reshape(len(self.languages), len(sizes))
        return total * self.weights[:, None] / np.maximum(sizes, 1), letters


def fit_language_model(docs: DataFrame, labelled: Column | None = None) -> LanguageModel:
    """Learn from a bounded sample of the labelled rows of ``docs`` (text, lang).

    Takes up to SAMPLE_DOCUMENTS documents of each language, those of at most
    SAMPLE_CHARS characters first, in the order of a hash of their text.  Of
    longer ones it takes SAMPLE_CHARS characters from the first letter on.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if labelled is not None:
        known = known.where(labelled)
    known = known.select(F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("key"), F.length("text").alias("size"), "text")
    order = Window.partitionBy("lang").orderBy(F.col("size") > SAMPLE_CHARS, "key")
    chosen = (
        known.select("lang", "key", "size").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE_DOCUMENTS)
    )
    keys = [r.key for r in chosen.select("key").collect()]
    samples: dict[str, dict[int, str]] = {}
    stretch = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, SAMPLE_CHARS)
    stretch = F.when(F.col("size") <= SAMPLE_CHARS, F.col("text")).otherwise(stretch).alias("text")
    for row in known.where(F.col("key").isin(keys)).select("lang", "key", stretch).dropDuplicates(["lang", "key"]).collect():
        samples.setdefault(row.lang, {})[row.key] = row.text
    return LanguageModel.fit({lang: [texts[k] for k in sorted(texts)] for lang, texts in samples.items()})


def identify_language(
    docs: DataFrame, model: LanguageModel, lang_pred: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` added, which can be given
    other names; earlier columns of these names are replaced.

    The score is the share by which the runner-up needs more bits, 0 to 1 (1
    if only one language is known).  Texts that are null or have no letter
    are ``und`` with score 0.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # Plain arrays: workers need no copy of this package.
    docs = docs.drop(lang_pred, score)
    names = [*docs.columns, lang_pred, score]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            for rows in text_blocks(batch):
                bits, letters = known.bits(rows.column("text"))
                lang, sure = [UNKNOWN] * len(letters), np.zeros(len(letters))
                if known.languages:
                    ranked = np.sort(bits, axis=0)
                    sure = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(len(letters))
                    sure = np.where(letters > 0, np.clip(sure, 0, 1), 0.0)
                    lang = [known.languages[k] if n else UNKNOWN for k, n in zip(bits.argmin(0), letters)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(lang, pa.string()), pa.array(sure, pa.float64())], names=names
                )

    schema = docs.select("*", F.lit("").alias(lang_pred), F.lit(0.0).alias(score)).schema
    return docs.mapInArrow(predict, schema)


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds == fold


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learnt from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs, ~held_out(1, 3))
    rows = docs.select("doc_id", held_out(1, 3).alias("held_out"), "text")
    return identify_language(rows, model).drop("text")
