"""Indel similarity of strings, for many pairs at once.

ratio(a, b) = 2 * LCS(a, b) / (len(a) + len(b)) over Unicode code points, with
two empty strings giving 1.0. Spark has no longest-common-subsequence
function, so LCS lengths come from Arrow-batched pandas UDFs running the
bit-parallel algorithm of Allison and Dix (1986) in the form given by Hyyrö
(2004). :func:`lcs_lengths` runs it for all pairs of a batch together: each step is
one array operation on 64-bit words, a word for each pair, or several for strings of more than 64 letters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = 64
PAIRS_AT_ONCE = 1 << 14
#: Strings of more than 64 and at most so many letters are compared in bulk too, so many pairs at once.
LONG, LONG_AT_ONCE = 2048, 512
#: So many words of letter places a string at most; strings of many different letters are compared one by one.
PLACES_HELD = 1 << 12


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings."""
    if not a or not b:
        return 0
    if a == b:
        return len(a)
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    bit = 1
    for ch in a:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    full = bit - 1
    v = full
    for ch in b:
        m = masks.get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def _letters(strings: Sequence[str]) -> np.ndarray:
    """The strings' code points, one row each, filled up with 0; only the first 64 of each."""
    width = max(1, min(WORD, max(map(len, strings), default=0)))
    return np.array(strings, dtype=f"U{width}").view(np.uint32).reshape(len(strings), width)


def lcs_lengths(left: Sequence[str], right: Sequence[str], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """LCS lengths of the pairs ``left[i[k]]``, ``right[j[k]]``.

    Fastest when the pairs are sorted by the length of the right string. Pairs with a string of more than LONG
    letters, or with a zero character, are compared one by one.
    """
    out = np.zeros(len(i), np.int64)
    if not len(i):
        return out
    patterns, texts = _letters(left), _letters(right)
    known = np.zeros(int(max(patterns.max(), texts.max())) + 1, bool)
    known[patterns] = True
    alphabet = np.flatnonzero(known)
    width = len(alphabet) + 1  # the last column stands for letters that no pattern has
    column_of = np.full(len(known), width - 1)
    column_of[alphabet] = np.arange(len(alphabet))
    places = column_of[patterns]
    masks = np.zeros((len(left), width), np.uint64)
    for k in range(patterns.shape[1]):
        masks[np.arange(len(left)), places[:, k]] |= np.uint64(1 << k)
    if alphabet[0] == 0:
        masks[:, 0] = 0
    masks = masks.ravel()
    column = np.ascontiguousarray(column_of[texts].T)
    sizes = np.fromiter(map(len, right), np.int64, len(right))
    for start in range(0, len(i), PAIRS_AT_ONCE):
        some = slice(start, start + PAIRS_AT_ONCE)
        row, text = i[some] * width, j[some]
        v = np.full(len(row), np.iinfo(np.uint64).max, np.uint64)
        for k in range(min(WORD, int(sizes[text].max()))):
            u = v & masks.take(row + column[k].take(text))
            v = (v + u) | (v - u)
        out[some] = np.bitwise_count(~v)
    odd_left, odd_right = (np.fromiter((LONG if "\0" in s else len(s) - 1 for s in side), np.int64, len(side)) for side in (left, right))
    most = np.maximum(odd_left[i], odd_right[j])
    several = np.flatnonzero((most >= WORD) & (most < LONG))
    several = several[np.argsort(most[several], kind="stable")]
    for start in range(0, len(several), LONG_AT_ONCE):
        some = several[start : start + LONG_AT_ONCE]
        out[some] = _long_lcs_lengths([left[k] for k in i[some]], [right[k] for k in j[some]])
    for k in np.flatnonzero(most >= LONG):
        out[k] = lcs_length(left[i[k]], right[j[k]])
    return out


def _long_lcs_lengths(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """LCS lengths of ``left[k]`` and ``right[k]``, with as many words for each pair as the longest left string needs."""
    words = -(-max(map(len, left)) // WORD)
    patterns = np.array(left, dtype=f"U{words * WORD}").view(np.uint32).reshape(len(left), words * WORD)
    texts = np.array(right, dtype=f"U{max(map(len, right))}").view(np.uint32).reshape(len(right), -1)
    alphabet, places = np.unique(patterns, return_inverse=True)
    if words * len(alphabet) > PLACES_HELD:
        return np.fromiter(map(lcs_length, left, right), np.int64, len(left))
    places = places.reshape(patterns.shape)
    rows = np.arange(len(left))
    masks = np.zeros((words, len(left), len(alphabet) + 1), np.uint64)  # the last column: letters that no pattern has
    for k in range(patterns.shape[1]):
        masks[k // WORD, rows, places[:, k]] |= np.uint64(1 << k % WORD)
    if alphabet[0] == 0:
        masks[:, :, 0] = 0
    column = np.minimum(np.searchsorted(alphabet, texts), len(alphabet) - 1)
    column[alphabet[column] != texts] = len(alphabet)
    v = np.full((words, len(left)), np.iinfo(np.uint64).max, np.uint64)
    for k in range(texts.shape[1]):
        u = v & masks[:, rows, column[:, k]]
        total, rest = v + u, v - u
        over = total < u
        carry = np.zeros(len(left), np.uint64)
        for w in range(words):
            total[w] += carry
            carry = (over[w] | (total[w] < carry)).astype(np.uint64)
        v = total | rest
    return np.bitwise_count(~v).sum(axis=0, dtype=np.int64)


def ratios(left: Sequence[str], right: Sequence[str], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Indel ratios of the pairs ``left[i[k]]``, ``right[j[k]]``."""
    total = np.fromiter(map(len, left), np.int64, len(left))[i] + np.fromiter(map(len, right), np.int64, len(right))[j]
    return np.where(total == 0, 1.0, 2.0 * lcs_lengths(left, right, i, j) / np.maximum(total, 1))


@F.pandas_udf(T.IntegerType())
def _lcs_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    i, left = pd.factorize(a)
    j, right = pd.factorize(b)
    return pd.Series(lcs_lengths(list(left), list(right), i, j), dtype="int32")


def lcs_col(a: Column, b: Column) -> Column:
    """LCS length of two string columns (NULL taken as '')."""
    # LCS is a pure function; marking it nondeterministic only stops the
    # optimizer from copying the call into a pushed-down filter, which would
    # run the Python work twice.
    return _lcs_udf.asNondeterministic()(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))


def ratio_from_lcs(lcs: Column, len_a: Column, len_b: Column) -> Column:
    """2*LCS/(len_a+len_b) as a double; 1.0 when both strings are empty."""
    total = (len_a + len_b).cast("double")
    return F.when(total == 0, F.lit(1.0)).otherwise(F.lit(2.0) * lcs.cast("double") / total)


def indel_ratio(a: Column, b: Column) -> Column:
    """Indel similarity of two string columns, NULL taken as ''."""
    a = F.coalesce(a, F.lit(""))
    b = F.coalesce(b, F.lit(""))
    return ratio_from_lcs(lcs_col(a, b), F.length(a), F.length(b))
