"""Hashes of word shingles, computed for a whole batch of texts at once.

Words are runs of bytes other than space and the ASCII controls 9 to 13, after lower-casing
A to Z. A text's shingles are its distinct runs of k words; a text with fewer words has one
shingle, all of them. Everything is done on one byte buffer with numpy: no Python loop over
words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multipliers for 64-bit mixing; any odd constants with well spread bits would do.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

#: Texts are hashed in groups of about this many bytes, which bounds the memory of a task.
CHUNK_BYTES = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(1 << 16)


def word_hashes(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in a buffer of joined texts, and the number of words before each text.

    `text_starts` has the start of every text and the buffer's length at its end. Words
    never cross from one text into the next.
    """
    space = _IS_SPACE[data]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[text_starts] = True
    begins = ~space
    begins[1:] &= space[:-1] | starts_text[1:-1]
    begin = np.flatnonzero(begins)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(text_starts), np.int64)
    # A word's hash is a polynomial in its bytes, taken from the start of the word. Spaces count as 0.
    letters = np.where(space, np.uint8(0), _LOWER[data] + np.uint8(1)).astype(np.uint64)
    last_begin = np.zeros(len(data), np.int64)
    last_begin[begin] = begin
    place = np.arange(len(data)) - np.maximum.accumulate(last_begin)
    powers = _POWERS if place.max() < len(_POWERS) else _powers(int(place.max()) + 1)
    hashes = np.add.reduceat(letters * powers[place], begin)
    return mixed(hashes), np.searchsorted(begin, text_starts)


def _shingled(words: np.ndarray, first: np.ndarray, k: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, given the word hashes of all."""
    n = len(words)
    runs = np.zeros(n, np.uint64)
    for i in range(k):
        part = np.zeros(n, np.uint64)
        part[: n - i] = words[i:]
        runs = mixed(runs * _STEP + part + np.uint64(i + 1))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= k:
            out.append(np.unique(runs[a : b - k + 1]))
        elif b > a:
            short = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for word in words[a:b]:
                    short = mixed(np.array([short * _STEP + word]))[0]
            out.append(np.array([short]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and the start of each with the end of the last; null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None and len(starts) else np.zeros(0, np.uint8)
    return joined, starts - starts[0]


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct k-word shingles."""
    data, starts = text_buffer(texts)
    sets: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES, side="right")) - 1)
        words, first = word_hashes(data[starts[at] : starts[to]], starts[at : to + 1] - starts[at])
        sets += _shingled(words, first, k)
        at = to
    return sets
