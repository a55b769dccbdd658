"""Byte-pair encoding by speculation, and decoding.

A word's longest known prefix, then the longest one of the rest, and so on is
a cheap guess at its tokens.  The guess is what merging would give exactly if
no two neighbours would have merged across the border between them, and that
can be read from the merge lists of the two tokens alone.  So all words that
are new to a worker are guessed at once, all their neighbours are checked at
once, and only words with a failed border are merged step by step.

``encode_documents`` and ``decode_documents`` turn texts into ids and back.
Vocabularies are ``tokenizers`` files with a BPE model over byte-level
symbols, with or without a suffix at the end of words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporia.llm.scratch import worker_state
from emporia.llm.tokens import TextEncoder, text_blocks

NEVER = np.iinfo(np.int64).max  # Rank of a pair that does not merge.
LONG_WORD = 64  # Symbols; longer words are merged one by one.

# Bytes that a byte-level vocabulary writes as themselves; all others are
# written as the characters from U+0100 on, in order.
PRINTABLE = frozenset([*range(33, 127), *range(161, 173), *range(174, 256)])
BYTE_OF_SYMBOL = {chr(b): b for b in PRINTABLE} | {
    chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)
}


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """Values of ``wanted`` among the ascending ``keys``."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class Merges:
    """The merge list of a vocabulary as arrays over token ids."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self.size = max(vocab.values()) + 1
        self.suffix = model.get("end_of_word_suffix") or ""
        self.left = np.full(self.size, -1)
        self.right = np.full(self.size, -1)
        self.rank = np.full(self.size, -1)  # When a token is made; single symbols are there from the start.
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        for rank, (a, b) in enumerate(pairs):
            made = vocab[a + b]
            if self.rank[made] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.left[made], self.right[made], self.rank[made] = vocab[a], vocab[b], rank
        made = np.flatnonzero(self.rank >= 0)
        keys = self.left[made] * self.size + self.right[made]
        order = np.argsort(keys)
        self.pair_keys, self.pair_tokens = keys[order], made[order]
        self.by_pair = dict(zip(self.pair_keys.tolist(), self.pair_tokens.tolist()))
        # Symbols by code point, inside a word and at its end.
        self.inside = np.full(512, -1)
        self.last = np.full(512, -1)
        for token, number in vocab.items():
            if self.rank[number] < 0:
                if self.suffix and len(token) > 1 and token.endswith(self.suffix):
                    self.last[ord(token[: -len(self.suffix)])] = number
                elif len(token) == 1:
                    self.inside[ord(token)] = number
        if not self.suffix:
            self.last = self.inside
        self._build_trie(made)

    def _build_trie(self, made: np.ndarray) -> None:
        symbols: dict[int, tuple] = {}
        children: dict[int, int] = {}
        ends = {0: -1}
        for token in made[np.argsort(self.rank[made])].tolist():
            left, right = int(self.left[token]), int(self.right[token])
            symbols[token] = symbols.get(left, (left,)) + symbols.get(right, (right,))
        for token, path in [*symbols.items(), *((s, (s,)) for s in np.flatnonzero(self.rank < 0).tolist())]:
            node = 0
            for symbol in path:
                node = children.setdefault(node * self.size + symbol, len(children) + 1)
            ends[node] = token
        keys = np.fromiter(children.keys(), np.int64)
        order = np.argsort(keys)
        self.trie_keys = keys[order]
        self.trie_nodes = np.fromiter(children.values(), np.int64)[order]
        self.trie_tokens = np.fromiter((ends.get(k, -1) for k in range(len(children) + 1)), np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When the tokens ``a`` and ``b`` merge, NEVER if they do not."""
        made = _look_up(self.pair_keys, self.pair_tokens, a * self.size + b, -1)
        return np.where(made < 0, NEVER, self.rank[made])

    def propose(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest-match tokens of all words, and the place where each begins.

        ``starts`` are the places of the words in ``symbols``."""
        count = len(symbols)
        ends = np.repeat(np.append(starts[1:], count), np.diff(np.append(starts, count)))
        tokens, following = symbols.copy(), np.arange(1, count + 2)
        following[-1] = count
        active, node, depth = np.arange(count), np.zeros(count, np.int64), 0
        while len(active):
            node = _look_up(self.trie_keys, self.trie_nodes, node * self.size + symbols[active + depth], -1)
            depth += 1
            found = (node >= 0) & (self.trie_tokens[node] >= 0)
            tokens[active[found]] = self.trie_tokens[node[found]]
            following[active[found]] = active[found] + depth
            more = (node >= 0) & (active + depth < ends[active])
            active, node = active[more], node[more]
        # From the first place of each word, follow the tokens; jumps double in
        # length, so a word of any length takes a few steps.
        reached = np.zeros(count + 1, bool)
        reached[starts] = True
        inside = following.copy()
        inside[:-1][following[:-1] >= ends] = count
        while (inside[:-1] < count).any():
            reached[inside[reached]] = True
            inside = inside[inside]
        places = np.flatnonzero(reached[:-1])
        return tokens[places], places

    def separate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between ``a`` and its successor ``b``.

        Goes back in time: undoes the later of the merges that made the two
        tokens at the border, and asks whether they would have merged with
        each other before those merges took place."""
        out = np.ones(len(a), bool)
        row, x, y = np.arange(len(a)), a, b
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(row):
            rank = self.ranks(x, y)
            # Of equal pairs the left one merges first.
            crossed = (rank < x_until) & (rank <= y_until) & (rank < NEVER)
            out[row[crossed]] = False
            made_x, made_y = self.rank[x], self.rank[y]
            undo_x = made_x > made_y
            more = ~crossed & ((made_x >= 0) | (made_y >= 0))
            x_until, y_until = np.where(undo_x, made_x, x_until), np.where(undo_x, y_until, made_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            row, x, y, x_until, y_until = row[more], x[more], y[more], x_until[more], y_until[more]
        return out

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the earliest pair of every word until none is left.

        ``word`` numbers the word of each symbol.  Every step makes one merge
        in each unfinished word."""
        tokens, done = symbols, []
        ranks = np.append(np.where(word[1:] == word[:-1], self.ranks(tokens[:-1], tokens[1:]), NEVER), NEVER)
        while len(tokens):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(tokens)))
            earliest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            busy = earliest < NEVER
            done.append((tokens[~busy], word[~busy]))
            tokens, word, ranks, earliest = tokens[busy], word[busy], ranks[busy], earliest[busy]
            at = np.flatnonzero(ranks == earliest)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]]
            tokens[at] = _look_up(self.pair_keys, self.pair_tokens, tokens[at] * self.size + tokens[at + 1], -1)
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            tokens, word, ranks = tokens[kept], word[kept], ranks[kept]
            for first in (at, at[at > 0] - 1):  # The new token's pairs with its neighbours.
                second = np.minimum(first + 1, len(tokens) - 1)
                same = (word[first] == word[second]) & (second > first)
                ranks[first] = np.where(same, self.ranks(tokens[first], tokens[second]), NEVER)
        return tuple(np.concatenate(part) for part in zip(*done))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Tokens of one word by the same merges, taken from a queue: its time
        hardly grows faster than the word."""
        tokens, queue = list(symbols), []
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))

        def offer(i: int, j: int) -> None:
            token = self.by_pair.get(tokens[i] * self.size + tokens[j])
            if token is not None:
                heappush(queue, (int(self.rank[token]), i, j, tokens[i], tokens[j], token))

        for i in range(len(tokens) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, a, b, token = heappop(queue)
            if tokens[i] != a or tokens[j] != b or after[i] != j:
                continue
            tokens[i], tokens[j] = token, -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [t for t in tokens if t >= 0]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of ``words`` in a row, and the number of tokens of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        symbols = self.inside[points]
        symbols[starts + lengths - 1] = self.last[points[starts + lengths - 1]]
        tokens, places = self.propose(symbols, starts)
        word = np.searchsorted(starts, places, "right") - 1
        border = np.flatnonzero(word[1:] == word[:-1])
        failed = np.zeros(len(words), bool)
        failed[word[border[~self.separate(tokens[border], tokens[border + 1])]]] = True
        if failed.any():
            kept = ~failed[word]
            found = [(tokens[kept], word[kept])]
            of_word = np.repeat(np.arange(len(words)), lengths)
            short = (failed & (lengths <= LONG_WORD))[of_word]
            if short.any():
                found.append(self.merge(symbols[short], of_word[short]))
            for w in np.flatnonzero(failed & (lengths > LONG_WORD)).tolist():
                merged = self.merge_long(symbols[starts[w] : starts[w] + lengths[w]].tolist())
                found.append((np.array(merged), np.full(len(merged), w)))
            tokens, word = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(word, kind="stable")
            tokens, word = tokens[order], word[order]
        return tokens, np.bincount(word, minlength=len(words))


def _spec(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class SpeculativeEncoder(TextEncoder):
    """Encodes columns of texts with one vocabulary file."""

    def __init__(self, path: str):
        super().__init__(path, max_words=150_000)
        spec = _spec(path)
        self.merges = Merges(spec["model"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that depend on the text around them are not supported")
        self.split = re.compile("|".join(sorted(map(re.escape, self.added), key=len, reverse=True)) or r"(?!)")

    def _words(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if word]

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks of text in a row, and the number of ids of each."""
        parts: list[str] = []  # What the chunks consist of; special tokens stay whole.
        counts = np.zeros(len(words), np.int64)
        for k, chunk in enumerate(words):
            before, first = len(parts), 0
            if self.split.search(chunk):
                for special in self.split.finditer(chunk):
                    parts += self._words(chunk[first : special.start()])
                    parts.append(special.group())
                    first = special.end()
            parts += self._words(chunk[first:])
            counts[k] = len(parts) - before
        distinct = dict.fromkeys(parts)
        special = [self.added[p] for p in distinct if p in self.added]
        plain = [p for p in distinct if p not in self.added]
        ids, lengths = self.merges.encode(plain)
        ids, lengths = np.append(ids, special), np.append(lengths, np.ones(len(special), np.int64))
        number = dict(zip([*plain, *(p for p in distinct if p in self.added)], range(len(distinct))))
        row = np.fromiter(map(number.__getitem__, parts), np.int64, len(parts))
        starts = np.cumsum(lengths) - lengths
        before = np.cumsum(lengths[row]) - lengths[row]
        out = ids[np.repeat(starts[row] - before, lengths[row]) + np.arange(lengths[row].sum())]
        sums = np.concatenate([[0], np.cumsum(lengths[row])])
        ends = np.cumsum(counts)
        return out.astype(np.int32), sums[ends] - sums[ends - counts]


class Decoder:
    """Texts of ids: tokens joined by blanks or, if the vocabulary file names a
    byte-level decoder, the bytes they stand for.  Special tokens are written out."""

    def __init__(self, path: str):
        spec = _spec(path)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        decoder = spec.get("decoder")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"decoder {decoder['type']} is not supported")
        self.separator = b"" if decoder else b" "
        self.pieces = np.full(max(names) + 1, b"", object)
        self.pieces[list(names)] = [bytes(map(BYTE_OF_SYMBOL.get, t)) if decoder else t.encode() for t in names.values()]

    def decode(self, ids: np.ndarray) -> str:
        return self.separator.join(self.pieces[ids].tolist()).decode("utf-8", "replace")


def _kept(kind: type, path: str) -> SpeculativeEncoder | Decoder:
    """The encoder or decoder of this Python worker, with what it learnt in earlier tasks."""
    state = worker_state()
    if (kind.__name__, path) not in state:
        state[kind.__name__, path] = kind(path)
    return state[kind.__name__, path]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text).

    Returns (doc_id, n_tokens, ids); ``ids`` holds little-endian unsigned
    32-bit integers.  A null text counts as empty and has no ids; repeated
    rows, rows without doc_id and empty tables give as many rows as they have;
    other columns of ``docs`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _kept(SpeculativeEncoder, tokenizer)
        for batch in batches:
            for rows in text_blocks(batch):
                ids, counts = encoder.encode(rows.column("text"))
                places = np.concatenate([[0], np.cumsum(counts)])
                data = ids.astype("<u4").tobytes()
                packed = [data[4 * a : 4 * b] for a, b in zip(places[:-1], places[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                    names=["doc_id", "n_tokens", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the column ``text`` instead of ``ids``.

    ``ids`` is as ``encode_documents`` writes it; null ids give a null text.
    All other columns stay; an earlier column ``text`` is replaced.
    """
    others = [f for f in encoded.schema if f.name not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _kept(Decoder, tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = [
                    None if ids is None else decoder.decode(np.frombuffer(ids, "<u4")) for ids in rows.column("ids").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in others), pa.array(texts, pa.string())],
                    names=[*(f.name for f in others), "text"],
                )

    return encoded.select("ids", *(f.name for f in others)).mapInArrow(
        decode, StructType([*others, StructField("text", StringType())])
    )


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again: digests of the ids and of
    the decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    decoded = decode_documents(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
