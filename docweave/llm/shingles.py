"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of characters other than space and the control characters from
tab to carriage return; A-Z count as a-z.  All of these are single bytes in
UTF-8, so words are found and hashed on the raw bytes of a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BATCH_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)

#: One more than the lower-cased byte; 0 for a byte that separates words.
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[65:91] += 32
_CODES[[9, 10, 11, 12, 13, 32]] = 0

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts ``data[bounds[i]:bounds[i + 1]]``; also
    return where each text's words begin and end in the list of hashes."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    up, down = _powers_to(len(data) + 1)
    codes = _CODES[data]
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def word_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the texts in batches of about a megabyte: their bytes, each text's
    bounds in them, the hashes of all words and each text's bounds in those.
    A null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BATCH_BYTES, "right")) - 1)
        bounds = offsets[row : stop + 1]
        here = data[bounds[0] : bounds[-1]]
        yield here, bounds - bounds[0], *_hash_words(here, bounds - bounds[0])
        row = stop


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingles.

    A text of fewer than five words is one shingle; one without words, or a
    null, has none.
    """
    for _, _, words, at in word_batches(texts):
        windows = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k, step in enumerate(_STEPS):
            windows += words[k : k + len(windows)] * step
        windows = mix(windows)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _STEPS[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
