"""Brute-force reference implementations used by the tests: plain Python over collected rows."""

from __future__ import annotations


def lcs(a: str, b: str) -> int:
    """Textbook dynamic-programming LCS length."""
    if not a or not b:
        return 0
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 1.0 if total == 0 else 2.0 * lcs(a, b) / total


def score(fk: tuple[str, str], sk: tuple[str, str], wn: float = 0.7, wa: float = 0.3) -> float:
    return wn * ratio(fk[0], sk[0]) + wa * ratio(fk[1], sk[1])


def all_pairs(left: dict, right: dict, cutoff: float, wn: float = 0.7, wa: float = 0.3) -> dict:
    """{(l_pos, r_pos): score} over all pairs with score > cutoff; inputs map pos -> (name, addr).

    Scores are computed once per distinct key pair.
    """
    lkeys: dict = {}
    for p, k in left.items():
        lkeys.setdefault(k, []).append(p)
    rkeys: dict = {}
    for p, k in right.items():
        rkeys.setdefault(k, []).append(p)
    out = {}
    for lk, lps in lkeys.items():
        for rk, rps in rkeys.items():
            # Cheap exact bound first: ratio <= 2*min(len)/(sum of lengths).
            bound = 0.0
            for w, a, b in ((wn, lk[0], rk[0]), (wa, lk[1], rk[1])):
                t = len(a) + len(b)
                bound += w * (1.0 if t == 0 else 2.0 * min(len(a), len(b)) / t)
            if bound <= cutoff:
                continue
            s = score(lk, rk, wn, wa)
            if s > cutoff:
                for lp in lps:
                    for rp in rps:
                        out[(lp, rp)] = s
    return out


def components(nodes, edges) -> dict:
    """Union-find: node -> smallest node of its component."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if ra < rb:
                parent[rb] = ra
            else:
                parent[ra] = rb
    return {n: find(n) for n in nodes}
