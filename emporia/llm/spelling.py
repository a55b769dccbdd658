"""Spelling variants: rare words that are one edit away from a frequent one.

Two words are one edit apart if their common beginning and common end together
reach the longer length minus one.  That is tested densely: words stand in
matrices of code points, and blocks of them are compared with each other.

Only words that can match meet.  The edit lies at one place of the longer word,
so outside the half that holds the place both words are equal: a word is filed
under its beginning and under its end, once as the longer and once as the shorter
word of a pair.  A *cell* is such a file.  Where many words share one, it is
filed again under the halves of the half, which ends with a single open place
and thus with no more words than there are letters.  No pair is lost or found twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.scratch import saved

LETTERS = "A-Za-zÀ-ÿ"
CROWD = 512  # Cells with more words are divided.
BLOCK = 64  # Words on each side of a dense comparison.
COMPARED = 1 << 24  # Code points that are compared at once.


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Every run of letters of whole texts with at least ``min_length`` letters:
    (doc_id, word), A to Z in lower case.  A null text has none."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", capitals, capitals.lower()).alias("word")
    )


def _filed(words: DataFrame, places: Column) -> DataFrame:
    """``words`` (word, n) under a cell for each of ``places``: an array of structs
    (size, low, high), the longer length and where the edit may lie in it."""
    rows = words.select("word", "n", F.inline(places).alias("size", "low", "high"))
    same = (F.substring("word", F.lit(1), F.col("low")), F.right("word", F.col("size") - F.col("high")))
    return rows.withColumn("cell", F.xxhash64("size", "low", "high", *same))


def _places(*spans: tuple[Column, Column, Column]) -> Column:
    return F.array(*(F.struct(*(c.cast("int").alias(k) for c, k in zip(span, ("size", "low", "high")))) for span in spans))


def cells(words: DataFrame) -> DataFrame:
    """Cells of all ``words`` (word, n); any two words one edit apart share exactly
    one in which their first difference lies between ``low`` and ``high``."""
    length = F.length("word")
    sizes = [length, length + 1]
    halves = [(s, low, high) for s in sizes for low, high in ((F.lit(0), F.floor(s / 2)), (F.floor(s / 2), s))]
    waiting, done = _filed(words, _places(*halves)), None
    while True:
        crowded = saved(
            waiting.where("high - low > 1").groupBy("cell").count().where(F.col("count") > CROWD).select("cell"), "crowds"
        )
        if crowded.isEmpty():
            return waiting if done is None else done.unionByName(waiting)
        rest = waiting.join(crowded, "cell", "left_anti").select(waiting.columns)
        done = rest if done is None else done.unionByName(rest)
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        inner = _places((F.col("size"), F.col("low"), middle), (F.col("size"), middle, F.col("high")))
        waiting = saved(_filed(waiting.join(crowded, "cell", "left_semi"), inner), "cells")


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of ``words``, padded with zeros."""
    return np.array(words, "U").view(np.uint32).reshape(len(words), -1)


def near_in_cells(words: list[str], cell: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places (i, j) of words one edit apart; words of a cell follow each other."""
    ahead, back = _matrix(words), _matrix([w[::-1] for w in words])
    width = ahead.shape[1]
    block = int(np.clip(np.sqrt(COMPARED / width), 1, BLOCK))
    count = -(-len(words) // block)
    fill = count * block - len(words)

    def tiled(values: np.ndarray) -> np.ndarray:
        return np.concatenate([values, np.zeros((fill, *values.shape[1:]), values.dtype)]).reshape(count, block, *values.shape[1:])

    group = np.cumsum(np.append(1, cell[1:] != cell[:-1]))
    ahead, back, group, size, low, high = map(tiled, (ahead, back, group, size, low, high))
    found = []
    for apart in range(count):
        left = np.arange(count - apart)
        if apart:  # A cell that ends in a later block.
            left = left[group[left, -1] == group[left + apart, 0]]
            if not len(left):
                break
        step = max(1, COMPARED // (block * block * width))
        for some in (left[k : k + step] for k in range(0, len(left), step)):
            other = some + apart
            same = (group[some][:, :, None] == group[other][:, None, :]) & (group[some] > 0)[:, :, None]
            if not apart:
                same &= np.arange(block)[:, None] < np.arange(block)
            begin = (ahead[some][:, :, None] != ahead[other][:, None, :]).argmax(-1)
            end = (back[some][:, :, None] != back[other][:, None, :]).argmax(-1)
            reach = begin + end >= size[some][:, :, None] - 1
            inside = (begin >= low[some][:, :, None]) & (begin < high[some][:, :, None])
            tile, i, j = np.nonzero(same & reach & inside)
            found.append(np.stack([some[tile] * block + i, other[tile] * block + j], 1))
    return np.concatenate(found)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with no cell cut apart, and few rows where words are long."""
    held = None
    for batch in chain(batches, [None]):
        if batch is None and held is None:
            return
        rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
        cell, size = rows.column("cell").to_numpy(), rows.column("size").to_numpy()
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(1, int)
        # The last cell may go on in the next batch.
        ends = np.append(starts[1:], len(cell)) if batch is None else starts[1:]
        first = 0
        while len(ends) and first < ends[-1]:
            fitting = ends[(ends > first) & ((ends - first) * size[ends - 1] <= COMPARED)]
            last = int(fitting[-1] if len(fitting) else ends[ends > first][0])
            yield rows.slice(first, last - first)
            first = last
        held = rows.slice(first)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``words`` (word, n), each once, that differ by one
    inserted, deleted or replaced code point: (word, near, near_n)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            places = (rows.column(c).to_numpy() for c in ("cell", "size", "low", "high"))
            pairs = near_in_cells(rows.column("word").to_pylist(), *places)
            a, b = pa.array(np.append(pairs[:, 0], pairs[:, 1])), pa.array(np.append(pairs[:, 1], pairs[:, 0]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("word").take(a), rows.column("word").take(b), rows.column("n").take(b)],
                names=["word", "near", "near_n"],
            )

    dealt = cells(words).repartition("cell").sortWithinPartitions("size", "cell")
    return dealt.mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to: (word, root).
    Paths double in every round."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        longer = saved(longer, "roots")
        if longer.where("next is not null").isEmpty():
            return longer.drop("next")
        roots = longer.drop("next")


def spelling_variants(runs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of a word under its most frequent one.

    ``runs`` has a row with ``word`` for every occurrence.  Distinct words of at
    least ``min_length`` code points and ``min_count`` occurrences (n) are compared.
    A word's ``form`` is its near word of largest n (ties: the smallest in code-point
    order) if that n is at least ``ratio`` times its own; ``root`` is where its forms
    end, or the word itself.  Returns (word, form, root, n, n_near, form_n); null
    words and other columns are ignored, an empty table gives no rows.
    """
    words = saved(
        runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
        "words",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    strong = -F.col("best.order") >= ratio * F.col("n")
    found = saved(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, F.col("best.near")).alias("form"),
            F.when(strong, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
