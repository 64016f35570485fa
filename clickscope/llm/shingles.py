"""Word shingles of whole texts as 64-bit hashes, many texts at a time.

Words are maximal runs of bytes other than space and 0x09-0x0D, with A-Z
lower-cased. A text's set holds the hashes of its distinct k-word shingles; a
text with fewer than k words has its whole sequence as its one shingle, and a
text without words has none. Hashing runs on the UTF-8 bytes of a slice of
texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240304))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_PLACE = _rng.integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64 | int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end position of every word of a slice of texts, and each text's first word number.

    breaks tells for each byte value whether it separates words; so does the end of a text.
    """
    word = ~breaks[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = np.unique(offsets)
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes data[a:b] for arrays of positions a and b, in constant time each."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    shift = _powers(_BASE_INVERSE, len(data) + 1)
    return lambda a, b: mix((sums[b] - sums[a]) * shift[a])


def _slice_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> Iterator[np.ndarray]:
    first, last, starts = word_spans(data, offsets)
    words = span_hasher(data)(first, last)
    grams = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
    for j in range(k):
        grams += words[j:j + len(grams)] * _PLACE[j]
    grams = mix(grams + np.uint64(k))
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= k:
            yield np.unique(grams[a:b - k + 1])
        elif b > a:
            yield mix((words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64, keepdims=True)
                      + np.uint64(b - a))
        else:
            yield np.empty(0, dtype=np.uint64)


def byte_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts (null: none) and the offsets of each text in them."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(at + 1, to), len(texts))
        part = offsets[at:to + 1]
        yield data[part[0]:part[-1]], part - part[0]
        at = to


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text (null: none), in order."""
    for data, offsets in byte_slices(texts):
        yield from _slice_sets(data, offsets, k)
