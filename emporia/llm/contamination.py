"""Documents that contain passages of a benchmark, also edited ones.

The n-grams of the benchmark items are the seeds: where a document has one,
the words around it are aligned with the item (Smith-Waterman), which scores
copies with changed, added and missing words.  Places that hold too few of the
item's words for any alignment to reach the asked similarity are passed over,
so frequent seeds cost little.  All documents are read whole;
the benchmark is taken in blocks of bounded size, each held against every
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.filtering import keep_rows, text_key
from emporia.llm.scratch import saved
from emporia.llm.tokens import text_blocks
from emporia.llm.words import ALPHANUMERIC, ngram_hashes, word_hashes

SEED_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCK_ITEMS = 20_000  # Benchmark items held against the documents at once.


def align(item: np.ndarray, window: np.ndarray) -> float:
    """Share of the item's words that the best local alignment matches.

    A match scores 2, a changed, added or missing word -1.  The matrix is
    filled by diagonals, whose cells do not depend on each other.
    """
    m, n = len(item), len(window)
    # Score and matched words of a cell travel together: score * 2**20 + matches.
    gap, change, match = -(1 << 20), -(1 << 20), (2 << 20) + 1
    before, last = np.zeros(m + 1, np.int64), np.zeros(m + 1, np.int64)
    best = 0
    for diagonal in range(2, m + n + 1):
        low, high = max(1, diagonal - n), min(m, diagonal - 1)
        rows = slice(low, high + 1)
        above = slice(low - 1, high)
        same = item[above] == window[diagonal - high - 1 : diagonal - low][::-1]
        cells = np.maximum(before[above] + np.where(same, match, change), np.maximum(last[above], last[rows]) + gap)
        now = np.zeros(m + 1, np.int64)
        now[rows] = np.where(cells < 1 << 20, 0, cells)
        best = max(best, int(now[rows].max()))
        before, last = last, now
    return (best & 0xFFFFF) / m


class Seeds:
    """Seed look-up for a block of benchmark items."""

    def __init__(self, items: list[np.ndarray]):
        """``items`` are word hashes."""
        grams = [ngram_hashes(words, SEED_WORDS) for words in items]
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        values = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.items, self.values, self.owner, self.place = items, values[order], owner[order], place[order]
        self.distinct = np.unique(self.values)
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.distinct & np.uint64((1 << 22) - 1)] = True

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes and text bounds of a column; places of seeds in it and
        their numbers among the distinct seeds."""
        words, bounds = word_hashes(texts, ALPHANUMERIC)
        grams = ngram_hashes(words, SEED_WORDS)
        at = np.flatnonzero(self.likely[grams & np.uint64((1 << 22) - 1)])
        if not len(self.distinct):
            at = at[:0]
        number = np.searchsorted(self.distinct, grams[at])
        hit = number < len(self.distinct)
        at, number = at[hit], number[hit]
        hit = self.distinct[number] == grams[at]
        at, number = at[hit], number[hit]
        inside = at + SEED_WORDS <= bounds[np.searchsorted(bounds, at, "right")]
        return words, bounds, at[inside], number[inside]

    def matches(self, texts: pa.Array, min_similarity: float) -> Iterator[tuple]:
        """(text, item, similarity) of every text and item that share a seed and
        are at least so similar."""
        words, bounds, at, number = self.found(texts)
        text = np.searchsorted(bounds, at, "right") - 1
        # Text by text, as a seed of many items gives an entry for each of them.
        for hits in np.split(np.arange(len(at)), np.flatnonzero(np.diff(text)) + 1) if len(at) else []:
            t = int(text[hits[0]])
            first = np.searchsorted(self.values, self.distinct[number[hits]], "left")
            count = np.searchsorted(self.values, self.distinct[number[hits]], "right") - first
            entry = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(at[hits], count) - self.place[entry]
            order = np.lexsort((begin, self.owner[entry]))
            item, begin = self.owner[entry][order], begin[order]
            for group in np.split(np.arange(len(item)), np.flatnonzero(np.diff(item)) + 1):
                i = int(item[group[0]])
                best = self.similarity(self.items[i], begin[group], words, int(bounds[t]), int(bounds[t + 1]), min_similarity)
                if best >= min_similarity:
                    yield t, i, best

    @staticmethod
    def similarity(
        item: np.ndarray, begin: np.ndarray, words: np.ndarray, low: int, high: int, min_similarity: float
    ) -> float:
        """Best alignment of ``item`` with the text ``words[low:high]`` near the
        sorted places ``begin``; 0 if none can reach ``min_similarity``."""
        slack = len(item) // 4 + 1
        best, reach = 0.0, None
        for start in begin.tolist():
            if reach is not None and start <= reach:  # The last window still covers this place.
                continue
            reach = start + slack
            window = words[max(start - slack, low) : min(reach + len(item) + slack, high)]
            if np.isin(item, window).sum() / len(item) >= min_similarity:  # No alignment matches more words.
                best = max(best, align(item, window))
        return best


def contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold a passage of ``benchmark``
    (item_id, text): doc_id, text_key, item_id, similarity.

    The similarity is the share of the item's words found in order in the best
    local alignment.  Words are runs of letters and digits without regard to
    the case of A-Z.  Every document that shares five words in a row with an item
    is compared with it.  Items of fewer than five words are too short to tell
    from chance and match nothing; null texts are empty; repeated rows are
    reported as often as they occur.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]).alias("text_key"), F.col("text").cast("string").alias("text")
    )
    items = saved(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .where("text is not null")
        .distinct(),
        "benchmark",
    )
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        result = _one_block(rows, [r.item_id for r in some], [r.text for r in some], min_similarity)
        found = result if found is None else found.union(result)
    return found


def _one_block(rows: DataFrame, item_ids: list[int], texts: list[str], min_similarity: float) -> DataFrame:
    words, bounds = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
    items = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds(items)
        for batch in batches:
            for some in text_blocks(batch):
                hits = list(seeds.matches(some.column("text"), min_similarity))
                at = pa.array([h[0] for h in hits], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id").take(at),
                        some.column("text_key").take(at),
                        pa.array([item_ids[h[1]] for h in hits], pa.int64()),
                        pa.array([h[2] for h in hits], pa.float64()),
                    ],
                    names=["doc_id", "text_key", "item_id", "similarity"],
                )

    return rows.mapInArrow(match, "doc_id long, text_key long, item_id long, similarity double")


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    dropped = contaminated(docs, benchmark).select("doc_id", "text_key").distinct()
    return keep_rows(docs, saved(dropped.select("*", F.lit(False).alias("kept"), F.lit(1).alias("copies")), "contaminated"))


def run_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents: doc_id, item_id, similarity."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark).drop("text_key")
