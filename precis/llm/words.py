"""Words and word shingles of many texts at once, as 64-bit hashes.

Words are the longest runs without a blank, tab, line break, vertical tab,
form feed or carriage return; A-Z count as a-z.  All texts of a record batch
are hashed together with a polynomial over their bytes, so no step loops over
words in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from precis.functions.shipping import ship_by_value
from precis.llm.frames import once_per_process

ship_by_value(__name__)

SHINGLE = 5
BASE = 0x9E3779B97F4A7C15 | 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


def _blanks() -> np.ndarray:
    blank = np.zeros(256, dtype=bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    return blank


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    size = 1 << max(20, int(n).bit_length())

    def make():
        inverse = pow(BASE, -1, 1 << 64)
        tables = []
        for factor in (BASE, inverse):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        return tuple(tables)
    return once_per_process(("powers", size), make)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and ends in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the position of its first word (one more entry at the end)."""
    data, at = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    values, blank = once_per_process("byte values", _byte_values), once_per_process("blanks", _blanks)
    inside = ~blank[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words of a text, and where each text's runs start.

    A text of fewer words has one run, its whole sequence; a text without words has none.
    """
    n_words = np.diff(first)
    n_runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    starts = np.concatenate([[0], np.cumsum(n_runs)])
    begin = np.repeat(first[:-1] - starts[:-1], n_runs) + np.arange(starts[-1])
    length = np.repeat(np.minimum(n_words, size), n_runs)
    out = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * np.uint64(BASE) + np.where(k < length, padded[begin + k], np.uint64(0))
    return mixed(out), starts


def distinct_in_each(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text; ``starts`` as before."""
    values = values.copy()
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[starts[:-1][starts[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[starts]


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    return distinct_in_each(*shingle_hashes(*word_hashes(texts), size))
