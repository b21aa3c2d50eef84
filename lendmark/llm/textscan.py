"""Word scanning and hashing over whole Arrow batches of text.

Words are runs of bytes other than space and tab to carriage return, so a word
never splits a UTF-8 character.  Everything works on the UTF-8 bytes of many
texts at once; texts are taken in blocks of about a megabyte so that memory
does not depend on the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_draw = np.random.default_rng(20240229)
_BYTE_VALUE = _draw.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_VALUE = _draw.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


@dataclass
class Words:
    """The words of a block of texts."""

    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # one past its last byte
    first: np.ndarray  # text i has words first[i]:first[i + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the bounds of each; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``BLOCK_BYTES`` (one text at least) and where they start."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, texts.slice(at, to - at)
        at = to
    # Arrow keeps freed buffers; a worker that stays alive gives them back after each batch.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    word = ~_IS_SPACE[data]
    joined = np.zeros(len(data) + 1, dtype=bool)  # byte i continues the word of byte i - 1
    joined[1:-1] = word[1:] & word[:-1]
    joined[bounds] = False
    start = np.flatnonzero(word & ~joined[:-1])
    end = np.flatnonzero(word & ~joined[1:]) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = _powers(_BASE, BLOCK_BYTES)
_INVERSES = _powers(_BASE_INVERSE, BLOCK_BYTES)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from running sums of a polynomial."""
    out = np.empty(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        base = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, base + BLOCK_BYTES, "right")))
        piece = words.data[base : words.end[to - 1]]
        powers, inverses = _POWERS, _INVERSES
        if len(piece) > BLOCK_BYTES:
            powers, inverses = _powers(_BASE, len(piece)), _powers(_BASE_INVERSE, len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * powers[: len(piece)], out=total[1:])
        start = words.start[at:to] - base
        out[at:to] = mix((total[words.end[at:to] - base] - total[start]) * inverses[start])
        at = to
    return out


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row within one text, and the place of each one's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text_end = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= text_end)
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        total += hashes[at + j] * _PLACE_VALUE[j]
    return mix(total), at


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text of one block, the sorted distinct hashes of its ``size``-word shingles.

    ASCII letters are lower-cased.  A text with fewer words has one shingle, its
    whole word sequence; a text without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = word_hashes(words)
    grams, at = window_hashes(hashes, words.first, size)
    cuts = np.searchsorted(at, words.first)
    for i in range(len(texts)):
        n = words.first[i + 1] - words.first[i]
        if n >= size:
            yield np.unique(grams[cuts[i] : cuts[i + 1]])
        elif n:
            few = np.append(hashes[words.first[i] : words.first[i + 1]], np.uint64(n)) * _PLACE_VALUE[-n - 1 :]
            yield mix(few.sum(dtype=np.uint64, keepdims=True))
        else:
            yield np.zeros(0, np.uint64)
