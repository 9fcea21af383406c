"""Word shingles of a text as sorted arrays of 64-bit numbers."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
#: One odd multiplier for each place in a shingle.
_PLACES = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, 33)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over the whole word (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words; of the parts between white space where there is no word."""
    text = (text or "").lower()
    words = WORD.findall(text) or text.split()
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words in order; a shorter text is one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _PLACES[i]
    return mixed(total)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text), n))
