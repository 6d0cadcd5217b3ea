"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed together up to about so many bytes, which bounds the memory.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_MODULUS = 1 << 64


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the 64 bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def byte_codes(fold_case: bool) -> np.ndarray:
    """A random number for each byte; with ``fold_case``, A-Z have those of a-z."""
    byte = np.arange(256, dtype=np.uint64)
    if fold_case:
        byte[ord("A"):ord("Z") + 1] += np.uint64(32)
    return _mixed(byte + np.uint64(_BASE))


@functools.lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``codes``, one random number per byte.

    Prefix sums of a polynomial over the bytes give all hashes without a loop.
    """
    bits = max(20, len(codes).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(_BASE, bits)[:len(codes)])])
    return _mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, _MODULUS), bits)[starts])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run without ASCII white space in UTF-8 ``data``, A-Z as a-z."""
    text = np.frombuffer(data + b" ", dtype=np.uint8)
    blank = (text == 32) | ((text >= 9) & (text <= 13))
    turns = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = turns[::2], turns[1::2]
    return starts, span_hashes(byte_codes(fold_case=True)[text], starts, ends)


def slices(texts: Iterable[str | None], limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in UTF-8, null as empty, in lists of about ``limit`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, the ascending distinct hashes of its shingles of ``words`` words.

    A text with fewer words has one shingle, all of it; one without words or
    text has none.
    """
    places = _mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for held in slices(texts):
        starts, hashes = word_hashes(b" ".join(held))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in held]))
        runs = max(0, len(hashes) - words + 1)
        rolled = np.zeros(runs, dtype=np.uint64)
        for i in range(words):
            rolled += hashes[i:i + runs] * places[i]
        rolled = _mixed(rolled)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= words:
                yield np.unique(rolled[first:last - words + 1])
            else:
                few = hashes[first:last]
                yield _mixed((few * places[:len(few)]).sum(keepdims=True) + np.uint64(len(few)))[:len(few)]
