"""Token ids of whole texts with a ``tokenizers`` vocabulary file.

A subword tokenizer never merges across the start of the white space between
two words, so the ids of a text are the ids of its words one after another.
Words repeat far more often than texts do: :class:`TextEncoder` finds the word
boundaries of a whole Arrow column at once, encodes every distinct word once
and builds the texts from those ids by array look-ups.  The result is what the
library returns for the whole text, at a fraction of its time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa

from emporia.llm.scratch import worker_state

# Bytes of text that are split at once; bounds the memory of a task, not the
# length of a text.  Arrays over a block take dozens of times its size.
BLOCK_BYTES = 2_000_000

MAX_WORDS = 800_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True
_LETTER = np.zeros(256, bool)
_LETTER[list(range(65, 91)) + list(range(97, 123))] = True


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the place where each text starts, with
    the end as last entry.  A null text is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[: places[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw[places[0] :], places - places[0]


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about BLOCK_BYTES bytes of text."""
    _, places = text_column(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(places, places[row] + BLOCK_BYTES, "left"))
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def word_starts(raw: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Places where the texts can be cut without changing their token ids.

    A cut lies before white space or a stop that follows a plain character.
    After characters whose class takes more than two bytes to tell there is
    none; such words are just encoded together.
    """
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw) > 1:
        before, here = raw[:-1], raw[1:]
        accented = np.zeros(len(before), bool)  # À to ÿ but for the signs × and ÷
        accented[1:] = (raw[:-2] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
        letter = _LETTER[before] | accented
        plain = letter | ((before > 32) & (before < 127))
        cut[1:-1] = (_SPACE[here] & plain) | (_STOP[here] & letter)
    cut[places] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes Arrow columns of texts; ``end_id``, if any, is appended to each text.

    ``max_words`` bounds the remembered words: beyond it those not met again
    are forgotten, and encoded anew if they do return, so only time depends on
    it.  The strings of special tokens become their ids, as in the library.
    """

    def __init__(self, path: str, end_id: int | None = None, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.end_id = end_id
        self.max_words = max_words
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)  # Words met in a later column than the one that brought them.

    def _forget(self) -> None:
        """Keep the words met again since the last time, if they leave room for others."""
        kept = np.flatnonzero(self.again)
        if len(kept) > self.max_words // 2:
            kept = kept[:0]
        words = list(self.numbers)
        self.numbers = {words[k]: n for n, k in enumerate(kept.tolist())}
        lengths = self.lengths[kept]
        starts = np.cumsum(lengths, dtype=np.int32) - lengths
        self.ids = self.ids[np.repeat(self.starts[kept] - starts, lengths) + np.arange(lengths.sum())]
        self.starts, self.lengths, self.again = starts, lengths, np.zeros(len(kept), bool)

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row, and the number of ids of each."""
        found = self.tokenizer.encode_batch([words], is_pretokenized=True, add_special_tokens=False)[0]
        return np.array(found.ids, np.int32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def _learn(self, words: list[str]) -> None:
        for first in range(0, len(words), 50_000):
            ids, lengths = self.tokens(words[first : first + 50_000])
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.starts = np.concatenate([self.starts, starts.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
            self.ids = np.concatenate([self.ids, ids])

    def _number(self, words: list[str]) -> np.ndarray:
        if len(self.numbers) > self.max_words:
            self._forget()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.flatnonzero(found < 0)
        self.again[found[found >= 0]] = True
        found[unknown] = np.arange(known, known + len(unknown))
        new = [words[k] for k in unknown.tolist()]
        self.numbers.update(zip(new, range(known, known + len(new))))
        self._learn(new)
        self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        raw, places = text_column(texts)
        starts = word_starts(raw, places)
        offsets = np.append(starts, len(raw))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw)).dictionary_encode()
        # Far quicker than to_pylist.
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = self._number(distinct)[words.indices.to_numpy()]
        lengths = self.lengths[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])
        per_text = np.diff(before[np.searchsorted(starts, places)])
        # Each id's place in the table of known words.
        shifts = (self.starts[numbers] - before[:-1]).astype(np.int32)
        from_table = np.repeat(shifts, lengths) + np.arange(before[-1], dtype=np.int32)
        if self.end_id is None:
            return self.ids[from_table], per_text
        body = np.ones(int(before[-1]) + len(texts), bool)
        body[np.cumsum(per_text + 1) - 1] = False
        out = np.full(len(body), self.end_id, np.int32)
        out[body] = self.ids[from_table]
        return out, per_text + 1


def shared_encoder(path: str, end_id: int, max_words: int = MAX_WORDS) -> TextEncoder:
    """The encoder of this Python worker, with the words of its earlier tasks."""
    state = worker_state()
    key = ("encoder", path, end_id, max_words)
    if key not in state:
        state[key] = TextEncoder(path, end_id, max_words)
    return state[key]
