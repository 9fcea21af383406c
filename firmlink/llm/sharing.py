"""Find out which hashed features of a document other documents have too.

Documents are dealt into blocks. A block sends each of its distinct features once, packed into
arrays by hash range, and gets back a home for those that another document has as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from firmlink.llm.shingles import mixed

#: Stands for a null id, which counts as the largest.
NO_ID = 2**63 - 1


def packed(numbers: np.ndarray) -> bytes:
    """The numbers byte plane by byte plane, so that the shuffle's compression removes the empty high bytes."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that some of the keys belong to, with their places in order.

    The keys are sorted by part once, so time and memory follow their number and not that of the parts.
    """
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    for start, end in zip(starts, np.append(starts[1:], len(part))):
        yield int(part[start]), order[start:end]


def _distinct(texts: list, ids: np.ndarray, features: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features of a block, ascending, with the smallest and largest id that has each."""
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for text, own in zip(texts, ids):
        found = np.unique(features(text))
        keys.append(found)
        owners.append(np.full(len(found), own))
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    if not len(keys):
        return keys, owners, owners
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.minimum.reduceat(owners, starts), np.maximum.reduceat(owners, starts)


def shared_homes(dealt: DataFrame, features: Callable, blocks: int, buckets: int | None = None) -> DataFrame:
    """(block, part, homes) for ``dealt`` rows of ``block``, ``text`` and ``own``, the id.

    A feature's home is a bucket, 0 to ``buckets`` - 1 (by default as many as blocks), chosen by the smallest id that has it.
    """
    buckets = buckets or blocks

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        keys, low, high = _distinct(block["text"].tolist(), block["own"].to_numpy(), features)
        out = []
        for part, own in by_part(keys, blocks):
            steps = np.diff(keys[own], prepend=np.uint64(0))
            out.append((block["block"].iloc[0], part, packed(steps), packed(low[own]), packed(high[own] - low[own])))
        return pd.DataFrame(out, columns=["block", "part", "keys", "low", "spread"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in asked["keys"]]
        low = [unpacked(x).astype(np.int64) for x in asked["low"]]
        high = [a + unpacked(x).astype(np.int64) for a, x in zip(low, asked["spread"])]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        first, last = np.full(len(distinct), NO_ID), np.full(len(distinct), -(2**63))
        np.minimum.at(first, place, np.concatenate(low))
        np.maximum.at(last, place, np.concatenate(high))
        # Sent as bucket + 1; 0 says that one document alone has the feature.
        home = np.where(first < last, mixed(first.astype(np.uint64)) % np.uint64(buckets) + np.uint64(1), 0)
        ends = np.cumsum([len(k) for k in keys])
        homes = [packed(home[place[e - len(k) : e]]) for k, e in zip(keys, ends)]
        return pd.DataFrame({"block": asked["block"], "part": asked["part"], "homes": homes})

    return (
        dealt.groupBy("block")
        .applyInPandas(ask, "block int, part int, keys binary, low binary, spread binary")
        .groupBy("part")
        .applyInPandas(answer, "block int, part int, homes binary")
    )


def answered_homes(features: list[np.ndarray], answered: pd.DataFrame, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a block's documents, ascending, and their homes; -1 for a feature of one document alone."""
    keys = np.unique(np.concatenate([np.unique(f) for f in features]))
    home, answers = np.zeros(len(keys), np.int64), dict(zip(answered["part"], answered["homes"]))
    for part, own in by_part(keys, blocks):
        home[own] = unpacked(answers[part]).astype(np.int64)
    return keys, home - 1
