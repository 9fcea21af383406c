"""Two-stage suffix sorting of byte strings, and the windows that it shows to repeat."""

from __future__ import annotations

import numpy as np

WINDOW = 50


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros behind the end."""
    wide = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | wide[i : i + len(data)]
    return out


def _sort_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at ``starts`` in order of their first ``depth`` bytes, eight bytes at a time."""
    order = starts[np.argsort(words[starts])]
    fresh = np.concatenate([[True], words[order[1:]] != words[order[:-1]]]) if len(order) else np.zeros(0, bool)
    for at in range(8, depth, 8):
        group = np.cumsum(fresh)
        tied = np.flatnonzero(np.bincount(group, minlength=2)[group] > 1)  # only these need more bytes
        if not len(tied):
            break
        reach = order[tied] + at
        more = np.where(reach < len(words), words[np.minimum(reach, len(words) - 1)], 0)
        by = np.lexsort((more, group[tied]))
        order[tied], more, near = order[tied][by], more[by], group[tied][by]
        fresh[tied] |= np.concatenate([[True], (more[1:] != more[:-1]) | (near[1:] != near[:-1])])
    return order


def suffix_order(data: np.ndarray, words: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """All suffixes of ``data`` in order of at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly. A scan over the buckets of
    first bytes, smallest first, puts each of the others in its place: behind a suffix that
    already has its place, the suffix one byte longer follows in the same order.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(np.concatenate([data[1:] != data[:-1], [True]]))  # of runs of one byte
    after = np.concatenate([data[ends[:-1] + 1].astype(np.int64), [-1]])
    smaller = np.repeat(after > data[ends], np.diff(ends, prepend=-1))
    direct = _sort_directly(np.flatnonzero(smaller), words, depth + 6)
    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = induced[byte]
        new = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        while len(new := new[new > 0] - 1) and len(new := new[data[new] == byte]):
            bucket.append(new)
        full = np.concatenate([*bucket, direct[bounds[byte] : bounds[byte + 1]]]).astype(np.int64)
        out.append(full)
        longer = full[full > 0] - 1
        longer = longer[data[longer] > byte]
        longer = longer[np.argsort(data[longer], kind="stable")]
        edges = np.searchsorted(data[longer], np.arange(257))
        for to in np.flatnonzero(np.diff(edges)):
            induced[to].append(longer[edges[to] : edges[to + 1]])
    return np.concatenate(out)


def seen_before(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its windows also start in a text of a smaller owner.

    Of equal texts only one of the smallest owner is sorted: the others of that owner share its answer, and larger
    owners have seen every window.
    """
    first: dict[bytes, int] = {}
    for text, own in zip(texts, owners.tolist()):
        first[text] = min(own, first.get(text, own))
    answers = dict(zip(first, _windows_seen(list(first), np.array(list(first.values()), np.int64))))
    return [answers[text] | (own > first[text]) for text, own in zip(texts, owners.tolist())]


def _windows_seen(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """The answer of :func:`seen_before` for distinct texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    whole = np.arange(len(data)) + WINDOW <= np.repeat(ends, sizes)
    words = words_at(data)
    order = suffix_order(data, words)
    order = order[whole[order]]
    found = np.zeros(len(data), bool)
    if len(order):
        # Neighbours with a common prefix of a window's length hold the same window. Most others differ in the first bytes,
        # so each step only looks at those that agree so far.
        same = np.arange(1, len(order))
        for at in (WINDOW - 8, 0, 8, 16, 24, 32, 40):
            same = same[words[order[same] + at] == words[order[same - 1] + at]]
        new = np.ones(len(order), bool)
        new[same] = False
        starts = np.flatnonzero(new)
        own = np.repeat(owners, sizes)[order]
        first = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(order))))
        found[order] = own > first
    return [found[end - size : max(end - size, end - WINDOW + 1)] for size, end in zip(sizes, ends)]
