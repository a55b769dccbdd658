"""Word and n-gram hashes of whole Arrow columns of texts.

A word's hash is a polynomial of its bytes, taken from running sums over the
whole column, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from emporia.llm.tokens import text_column

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Word characters by byte: anything but ASCII white space, or letters, digits
# and all characters beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15  # Odd, so it has an inverse modulo 2**64.
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with all bits depending on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words after lower-casing A-Z, and the number of words
    before each text with the total as last entry."""
    raw, places = text_column(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(places), np.int64)
    inside = word_bytes[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[places] = True
    edges = np.flatnonzero(edge)
    is_word = inside[edges[:-1]]
    starts, ends = edges[:-1][is_word], edges[1:][is_word]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[LOWER[raw]] * _powers(_BASE, len(raw) - 1), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts])
    return hashes, np.searchsorted(starts, places)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on; n - 1 fewer than words."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mixed(out * np.uint64(_BASE) + words[k : k + count])
    return out
