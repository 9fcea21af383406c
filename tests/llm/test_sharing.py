"""Dealing a block's features to parts must not cost more when there are more parts."""

from __future__ import annotations

import tracemalloc

import numpy as np

from firmlink.llm.sharing import by_part


def test_every_key_goes_to_its_part_in_order():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    for parts in (1, 7, 100_000):
        dealt = list(by_part(keys, parts))
        assert [p for p, _ in dealt] == sorted({int(k) % parts for k in keys})
        for part, own in dealt:
            assert (keys[own] % np.uint64(parts) == part).all() and (np.diff(own) > 0).all()
    assert list(by_part(keys[:0], 3)) == []


def test_memory_does_not_grow_with_the_parts():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 400_000, dtype=np.uint64))

    def peak(parts):
        tracemalloc.start()
        held = list(by_part(keys, parts))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert sum(len(own) for _, own in held) == len(keys)
        return most

    assert peak(5000) < 1.5 * peak(50)
