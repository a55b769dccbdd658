"""Word-pair language model in a compact trie, and scores of documents.

Counting, building and scoring are Spark jobs.  Tasks count the word pairs of
their documents and send them by the first word to ``shards``; each shard
becomes one file with the levels of the trie below its words:

words       Hashes of the words, Elias-Fano coded, with their counts.
pointers    Where the successors of each word begin, Elias-Fano coded.
successors  Hashes of the following words relative to their context's base,
            so the whole level ascends and is Elias-Fano coded too.
weights     Discounted probability of each successor in one byte.

Workers map the files of the shared folder into memory and read only the
places they look up, so workers of one machine share the pages.  A text's
probability mixes the pair model with the plain word model, half each: known
passages gain from the pairs, and new text never scores much below the words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.elias_fano import EliasFano, encode
from emporia.llm.language import held_out
from emporia.llm.scratch import saved, worker_state
from emporia.llm.tokens import text_blocks
from emporia.llm.words import NOT_SPACE, word_hashes
from emporia.session import scratch_path

SHARD_BITS = 9  # 512 shards; more of them for corpora beyond some terabytes.
DISCOUNT = 0.75  # Taken from every pair count and given to unseen pairs.
STEP = 10 / 255  # Of the decimal logarithms in ``weights``.
TASK_PAIRS = 4_000_000  # Pairs that a task counts before it sends them on.

END = np.uint64(0x5851F42D4C957F2D)  # Ends each text and is the context of its first word.
OWN = np.uint64(0)  # In place of a successor: the count of the word itself.


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens with the end of each text, of the tokens before
    them, and the number of tokens per text."""
    words, bounds = word_hashes(texts, NOT_SPACE)
    counts = np.diff(bounds) + 1
    ends = np.cumsum(counts) - 1
    tokens = np.full(int(counts.sum()), END, np.uint64)
    body = np.ones(len(tokens), bool)
    body[ends] = False
    tokens[body] = words
    return tokens, np.concatenate([[END], tokens[:-1]]), counts


def successor_key(words: np.ndarray) -> np.ndarray:
    """32 bits of a word's hash, never OWN."""
    return np.maximum(words & np.uint64(0xFFFFFFFF), np.uint64(1))


def summed(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order with their total counts."""
    order = np.lexsort((second, first))
    first, second, counts = first[order], second[order], counts[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    at = np.flatnonzero(new)
    return first[at], second[at], np.add.reduceat(counts, at) if len(at) else counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and pair counts of the texts, one row per shard and flush."""
    held: list[tuple] = []

    def flush() -> pa.RecordBatch:
        first, second, counts = summed(*(np.concatenate(x) for x in zip(*held)))
        held.clear()
        shard = (first >> np.uint64(64 - SHARD_BITS)).astype(np.int64)
        at = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
        rows = []
        for a, b in zip(at[:-1], at[1:]):
            begin = np.flatnonzero(np.append(True, first[a + 1 : b] != first[a : b - 1]))
            parts = (first[a:b][begin], np.diff(np.append(begin, b - a)).astype(np.uint32))
            parts += (second[a:b].astype(np.uint32), counts[a:b].astype(np.uint32))
            rows.append([int(shard[a]), *(x.tobytes() for x in parts)])
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "first", "runs", "second", "counts"])

    for batch in batches:
        for rows in text_blocks(batch):
            tokens, before, _ = token_pairs(rows.column("text"))
            ones = np.ones(len(tokens), np.int64)
            held.append(summed(before, successor_key(tokens), ones))
            held.append(summed(tokens, np.full(len(tokens), OWN), ones))
            if sum(len(h[0]) for h in held) > TASK_PAIRS:
                yield flush()
    if held:
        yield flush()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_arrays(path: str, arrays: list[np.ndarray]) -> None:
    """All arrays in one file, written aside and then moved into place, so a
    repeated task leaves one whole file."""
    system, name = _open(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    aside = f"{name}.{TaskContext.get().taskAttemptId()}"
    with system.open_output_stream(aside) as out:
        out.write(np.array([len(arrays), *(a.nbytes for a in arrays)], np.int64).tobytes())
        for array in arrays:
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
    system.move(aside, name)


def map_arrays(path: str, types: list[str]) -> list[np.ndarray]:
    """The arrays of a file: mapped where the folder is mounted, else read."""
    system, name = _open(path)
    if isinstance(system, fs.LocalFileSystem):
        raw = np.memmap(name, np.uint8, "r")
    else:
        with system.open_input_file(name) as file:
            raw = np.frombuffer(file.read(), np.uint8)
    sizes = raw[8 : 8 + 8 * int(raw[:8].view(np.int64)[0])].view(np.int64)
    at, found = 8 + 8 * len(sizes), []
    for size, kind in zip(sizes.tolist(), types):
        found.append(raw[at : at + size].view(kind))
        at += size + -size % 8
    return found


EF_TYPES = ["i8", "u8", "i8", "u1"]


class Shard:
    """The trie below the words of one shard."""

    def __init__(self, path: str):
        arrays = map_arrays(path, EF_TYPES * 3 + ["u4", "u1"])
        self.words, self.pointers, self.successors = (EliasFano(*arrays[4 * k : 4 * k + 4]) for k in range(3))
        self.counts, self.weights = arrays[12:]

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each word was seen."""
        place = self.words.find(words & LOCAL)
        return np.where(place >= 0, self.counts[np.maximum(place, 0)], 0)

    def follow(self, contexts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Discounted probability of each successor in its context, and the
        share of the context that is left to the plain word model."""
        place = self.words.find(contexts & LOCAL)
        seen, rest = np.zeros(len(place)), np.ones(len(place))
        known = np.flatnonzero(place >= 0)
        context = place[known]
        distinct = (self.pointers.values(context + 1) - self.pointers.values(context)).astype(np.int64)
        rest[known] = np.where(distinct > 0, DISCOUNT * distinct / self.counts[context], 1.0)
        found = self.successors.find(context.astype(np.uint64) << np.uint64(32) | keys[known])
        hit = found >= 0
        seen[known[hit]] = 10.0 ** (-STEP * self.weights[found[hit]])
        return seen, rest


LOCAL = np.uint64((1 << (64 - SHARD_BITS)) - 1)  # Bits of a hash that vary within a shard.


def build_model(docs: DataFrame, path: str) -> dict[str, int]:
    """Write the trie of all texts of ``docs`` to ``path``; a file per shard.

    Returns ``tokens`` (all, with the ends) and ``distinct``.  Null texts are
    empty and hold only the end.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []

        def write() -> pa.RecordBatch:
            first, second, counts = summed(*(np.concatenate(x) for x in zip(*held)))
            own = second == OWN
            words, totals = first[own] & LOCAL, counts[own]
            context = np.cumsum(own) - 1  # The word's own entry comes first.
            context, follower, pairs = context[~own], second[~own], counts[~own]
            starts = np.searchsorted(context, np.arange(len(words) + 1)).astype(np.uint64)
            chance = (pairs - DISCOUNT) / totals[context]
            weights = np.clip(np.rint(-np.log10(chance) / STEP), 0, 255).astype(np.uint8)
            ascending = context.astype(np.uint64) << np.uint64(32) | follower
            levels = [*encode(words), *encode(starts), *encode(ascending), totals.astype(np.uint32), weights]
            write_arrays(f"{path}/{shard}", levels)
            return pa.RecordBatch.from_pydict({"shard": [shard], "tokens": [int(totals.sum())], "distinct": [len(words)]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if held:
                        yield write()
                    shard, held = row["shard"], []
                first = np.repeat(np.frombuffer(row["first"], np.uint64), np.frombuffer(row["runs"], np.uint32))
                second, counts = (np.frombuffer(row[k], np.uint32) for k in ("second", "counts"))
                held.append((first, second.astype(np.uint64), counts.astype(np.int64)))
        if held:
            yield write()

    sent = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _counted, "shard int, first binary, runs binary, second binary, counts binary"
    )
    shards = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(build, "shard long, tokens long, distinct long")
    total = saved(shards, "shards").agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    return {"tokens": total.tokens or 0, "distinct": total.distinct or 0}


def _look_up(path: str, words: np.ndarray, read: str, *more: np.ndarray) -> list[np.ndarray]:
    """Results of ``Shard.<read>`` for words of all shards; ``words`` ascend."""
    shards = worker_state()
    edges = np.searchsorted(words >> np.uint64(64 - SHARD_BITS), np.arange((1 << SHARD_BITS) + 1))
    found = []
    for shard in np.flatnonzero(np.diff(edges)).tolist():
        if (path, shard) not in shards:
            try:
                shards[path, shard] = Shard(f"{path}/{shard}")
            except FileNotFoundError:  # No training text had a word of this shard.
                shards[path, shard] = None
        part = slice(edges[shard], edges[shard + 1])
        count = part.stop - part.start
        empty = (np.zeros(count), np.ones(count)) if more else np.zeros(count, np.int64)
        known = shards[path, shard]
        found.append(getattr(known, read)(words[part], *(x[part] for x in more)) if known else empty)
    return [np.concatenate(x) for x in (zip(*found) if more else [found])]


def score_documents(docs: DataFrame, path: str, totals: dict[str, int]) -> DataFrame:
    """``docs`` without its text but with n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (plain words, one added to each count)
    and score, both decimal logarithms of the whole text's probability.  Earlier
    columns of these names are replaced."""
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in ("text", *added)]
    tokens, distinct = totals["tokens"], totals["distinct"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch):
                words, before, counts = token_pairs(rows.column("text"))
                text = np.repeat(np.arange(len(counts)), counts)
                each, place = np.unique(words, return_inverse=True)
                seen = _look_up(path, each, "count")[0]
                chance = (seen + 1) / (tokens + distinct + 1)
                context, key, number = before, successor_key(words), np.arange(len(words))
                order = np.lexsort((key, context))
                context, key, number = context[order], key[order], number[order]
                new = np.ones(len(order), bool)
                new[1:] = (context[1:] != context[:-1]) | (key[1:] != key[:-1])
                pair, rest = _look_up(path, context[new], "follow", key[new])
                which = np.empty(len(order), np.int64)
                which[number] = np.cumsum(new) - 1
                plain = np.bincount(text, np.log10(chance)[place], len(counts))
                paired = np.bincount(text, np.log10(pair[which] + rest[which] * chance[place]), len(counts))
                mixed = np.logaddexp(plain * math.log(10), paired * math.log(10)) / math.log(10) - math.log10(2)
                known = np.bincount(text, seen[place] > 0, len(counts)).astype(np.int64)
                columns = [counts, known, np.full(len(counts), tokens), plain, mixed]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), *map(pa.array, columns)], names=[*kept, *added]
                )

    kinds = dict(zip(added, ["long", "long", "long", "double", "double"]))
    schema = docs.select(*kept, *(F.lit(0).cast(kind).alias(name) for name, kind in kinds.items())).schema
    return docs.select(*kept, F.col("text").cast("string").alias("text")).mapInArrow(score, schema)


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = scratch_path(spark, "ngrams")
    totals = build_model(docs.where(~held_out(2, 7)), path)
    return score_documents(docs.select("doc_id", held_out(2, 7).alias("held_out"), "text"), path, totals)
