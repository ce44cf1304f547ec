"""Sets of word n-grams and their MinHash signatures, computed in bulk per batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def scrambled(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``words`` words.

    Words are lower-cased and separated by white space.  A shorter text has one shingle
    of all its words, and a text without words has none.
    """
    rows = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    flat = [w for row in rows for w in row]
    known = list(dict.fromkeys(flat))
    index = dict(zip(known, range(len(known)), strict=True))
    hashes = pd.util.hash_array(np.array(known, dtype=object), categorize=False) if known else np.empty(0, np.uint64)
    codes = hashes[np.fromiter(map(index.__getitem__, flat), np.int64, len(flat))]
    out, at = [], 0
    for size in sizes.tolist():
        own, at = codes[at : at + size], at + size
        span = min(words, size)
        grams = np.full(max(size - words + 1, min(size, 1)), span, np.uint64)
        for k in range(span):
            grams = scrambled(grams ^ own[k : k + len(grams)])
        out.append(np.unique(grams))
    return out


def minhash(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """``hashes`` independent minima of a non-empty set, from 0 to 2**32 - 1."""
    seeds = scrambled(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(hashes, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):  # bounds the memory of long texts
        least = np.minimum(least, (shingles[at : at + 4096] * seeds[:, None] >> np.uint64(32)).min(1))
    return least


def text_groups(texts: pd.Series, most_chars: int = 4_000_000) -> Iterator[slice]:
    """Runs of rows that together hold about ``most_chars`` characters."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= most_chars or i == len(texts):
            yield slice(start, i)
            start, held = i, 0
