"""Exact similarity join of two record tables on the weighted Indel score.

score = name_weight * ratio(name) + address_weight * ratio(address), and a pair
qualifies when score > max(threshold, 0). No qualifying pair is lost:

1. Records are reduced to distinct (name, address) keys, so a repeated firm (one
   may hold a third of a feed) costs one key.
2. Keys are dealt into blocks of bounded size by the field of lesser weight, usually the address, so that keys with equal
   addresses meet in one block. Each block is brought together with each of the other side that can hold matches: keys
   without an address have blocks of their own, since only such keys can match them, and so has each group, such as a day,
   where only records of one group may match.
3. Within two blocks, distinct addresses are compared first. Most pairs of addresses are too unlike for any name to make
   up for it, and the others tell how alike the names must be. Names are then compared in bulk, with array
   operations: their lengths and 64-bit signatures of their letters rule out nearly all pairs for a few nanoseconds each;
   only what is left gets its exact ratios. Only qualifying pairs leave the task.

A side has few blocks, so a key is shuffled a few times only. The comparisons still grow with the square of the keys whose
addresses are alike. Sharing a rare letter pair, the usual filter before such a comparison, is no help at these
thresholds: most pairs of names pass it, and each costs a shuffled row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlink.functions import ADDRESS_WEIGHT, LINK_THRESHOLD, NAME_WEIGHT, clean_name, simplify_address
from firmlink.functions.ratio import WORD, lcs_col, ratio_from_lcs, ratios
from firmlink.session import materialize

# Slack that keeps every float-derived bound on the safe (looser) side.
_EPS = 1e-9
# The same for bounds in single precision.
_SLACK = 1e-4
#: Two sides of equal size have so many blocks each, unless they would hold fewer than LEAST_KEYS keys or more than MOST_KEYS.
BLOCKS = 12
LEAST_KEYS = 2048
MOST_KEYS = 1 << 18
#: Keys are counted by so many hash values of their address before they are dealt; by fewer for each of several groups.
SLOTS, GROUP_SLOTS = 4096, 64
#: So many partitions for each pair of blocks.
SPARE_TASKS = 2
#: Pairs whose exact ratio is worked out at once.
PAIRS_HELD = 500_000
#: Strings whose signatures are worked out at once.
STRINGS_HELD = 1 << 12
#: Pairs of signatures compared at once, and right rows among them; they fit a core's cache.
MARKS_HELD, MARKS_WIDE = 1 << 16, 1 << 13


@dataclass(frozen=True)
class MatchSpec:
    """Weights and threshold of the record match score."""

    threshold: float = LINK_THRESHOLD
    name_weight: float = NAME_WEIGHT
    address_weight: float = ADDRESS_WEIGHT

    @property
    def cutoff(self) -> float:
        return max(float(self.threshold), 0.0)

    def min_ratio(self, field: str) -> float:
        """Lowest ratio of ``field`` that can still give score > cutoff."""
        own, other = (
            (self.name_weight, self.address_weight)
            if field == "name"
            else (self.address_weight, self.name_weight)
        )
        if own <= 0:
            return 0.0
        return (self.cutoff - max(other, 0.0)) / own


def match_keys(
    df: DataFrame, pos_col: str, name_col: str, address_col: str | None, pos_alias: str = "pos"
) -> DataFrame:
    """Records as (pos, name_key, addr_key): cleaned name and simplified address.

    A missing address column counts as '' for every record.
    """
    addr = (
        simplify_address(F.col(address_col))
        if address_col is not None and address_col in df.columns
        else F.lit("")
    )
    return df.select(
        F.col(pos_col).cast("long").alias(pos_alias),
        clean_name(F.col(name_col)).alias("name_key"),
        addr.alias("addr_key"),
    )


def _plain_ratio_pairs(pairs: DataFrame, l_col: str, r_col: str, out: str) -> DataFrame:
    """Exact ratio for each distinct (l_col, r_col) pair of ``pairs``."""
    distinct = pairs.select(l_col, r_col).distinct()
    return distinct.withColumn(
        out, ratio_from_lcs(lcs_col(F.col(l_col), F.col(r_col)), F.length(l_col), F.length(r_col))
    )


def _signature_of(string: str) -> int:
    """64 bits: every letter flips one, chosen by the letter and how often it came before.

    Every bit in which two signatures differ stands for a letter that only one string has, so their number never exceeds
    the Indel distance. The 27 commonest letters have bits of their own for their first two places.
    """
    bits, seen = 0, {}
    for letter in string:
        seen[letter] = nth = seen.get(letter, 0) + 1
        at = (ord(letter) - 97) % 27
        bits ^= 1 << (at + 27 * (nth - 1) if nth < 3 else 54 + (at + nth) % 10)
    return bits


def _signatures(strings: np.ndarray) -> np.ndarray:
    """The strings' signatures, worked out together but for the few long ones."""
    out = np.zeros(len(strings), np.uint64)
    long = np.fromiter((len(s) > WORD or "\0" in s for s in strings), bool, len(strings))
    out[long] = [_signature_of(s) for s in strings[long]]
    short = np.flatnonzero(~long)
    for start in range(0, len(short), STRINGS_HELD):
        some = short[start : start + STRINGS_HELD]
        width = max(1, max(map(len, strings[some])))
        letters = np.array(strings[some].tolist(), dtype=f"U{width}").view(np.int32).reshape(len(some), width)
        letters.sort(axis=1)  # equal letters follow each other
        place = np.arange(width, dtype=np.int32)
        first = np.zeros(letters.shape, np.int32)
        first[:, 1:] = np.where(letters[:, 1:] != letters[:, :-1], place[1:], 0)
        nth = place - np.maximum.accumulate(first, axis=1) + 1
        at = (letters - 97) % 27
        bit = np.where(nth < 3, at + 27 * (nth - 1), 54 + (at + nth) % 10).astype(np.uint64)
        out[some] = np.bitwise_xor.reduce(np.where(letters > 0, np.uint64(1) << bit, np.uint64(0)), axis=1)
    return out


@F.pandas_udf(T.LongType())
def _signature(strings: pd.Series) -> pd.Series:
    return pd.Series(_signatures(strings.to_numpy(object)).view(np.int64))


def _sizes(strings: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _some_ratios(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact ratios of the pairs ``left[i[k]]``, ``right[j[k]]``, looking only at the strings they name."""
    (l_used, i), (r_used, j) = np.unique(i, return_inverse=True), np.unique(j, return_inverse=True)
    return ratios(left[l_used].tolist(), right[r_used].tolist(), i, j)


def _alike(left: pd.DataFrame, right: pd.DataFrame, field: str, bound: float) -> Iterator[np.ndarray]:
    """For each row of ``left``, its ratio of ``field`` to every row of ``right``; -1 where it can't exceed ``bound``."""
    ls, rs = left[field].to_numpy(), right[field].to_numpy()
    l_marks, r_marks, l_sizes, r_sizes = _signatures(ls), _signatures(rs), _sizes(ls), _sizes(rs)
    step = max(1, PAIRS_HELD // len(rs))
    for start in range(0, len(ls), step):
        some = slice(start, start + step)
        total = l_sizes[some, None] + r_sizes
        far = np.bitwise_count(l_marks[some, None] ^ r_marks)
        out = np.full(total.shape, -1.0)
        i, j = np.nonzero(far <= (1 - bound) * total + _EPS)
        out[i, j] = _some_ratios(ls[some], rs, i, j)
        yield from np.where(out > bound, out, -1.0)


def _compared(left: pd.DataFrame, right: pd.DataFrame, spec: MatchSpec, lead: str, once: bool) -> Iterator[pd.DataFrame]:
    """All qualifying pairs of two blocks; ``once`` keeps one of (a, b) and (b, a)."""
    other = "addr" if lead == "name" else "name"
    weights = {"name": spec.name_weight, "addr": spec.address_weight}
    # Left keys with the same other field follow each other, by length; right ones are in order of length alone.
    left = left.assign(size=_sizes(left[lead])).sort_values([other, "size"], ignore_index=True)
    right = right.assign(size=_sizes(right[lead])).sort_values("size", ignore_index=True)
    ls, rs = left[lead].to_numpy(), right[lead].to_numpy()
    l_sizes, r_sizes = (side["size"].to_numpy(np.float32) for side in (left, right))
    l_marks, r_marks = (side[f"{lead}_mark"].to_numpy(np.int64).view(np.uint64) for side in (left, right))
    l_firsts, r_firsts = left.drop_duplicates(other), right.drop_duplicates(other)
    l_codes, r_codes = (pd.factorize(side[other])[0] for side in (left, right))
    field = {"name": "name", "addr": "address"}
    # Kept from step to step, since new arrays would cost more than the comparison.
    held_marks, held_counts, held_hits = (np.empty(MARKS_HELD, kind) for kind in (np.uint64, np.uint8, bool))

    def scored(i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
        first = _some_ratios(ls, rs, i, j)
        keep = first > spec.min_ratio(field[lead]) - _EPS
        i, j, first = i[keep], j[keep], first[keep]
        # The other field repeats: compare each pair of its values once.
        pairs, at = np.unique(l_codes[i] * len(r_firsts) + r_codes[j], return_inverse=True)
        second = _some_ratios(l_firsts[other].to_numpy(), r_firsts[other].to_numpy(), *np.divmod(pairs, len(r_firsts)))[at]
        name, addr = (first, second) if lead == "name" else (second, first)
        score = spec.name_weight * name + spec.address_weight * addr
        keep = score > spec.cutoff
        found = {f"l_{c}": left[c].to_numpy()[i[keep]] for c in ("name", "addr")}
        found |= {f"r_{c}": right[c].to_numpy()[j[keep]] for c in ("name", "addr")}
        out = pd.DataFrame(found | {"name_ratio": name[keep], "address_ratio": addr[keep], "score": score[keep]})
        if once and left["block"].iat[0] == right["block"].iat[0]:
            out = out[[(a, b) <= (c, d) for a, b, c, d in zip(out["l_name"], out["l_addr"], out["r_name"], out["r_addr"])]]
        return out

    def near() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows that lengths and signatures don't rule out."""
        ends = np.append(l_firsts.index[1:], len(left))
        for start, end, alike in zip(l_firsts.index, ends, _alike(l_firsts, r_firsts, other, spec.min_ratio(field[other]) - _EPS)):
            # The share of two strings' letters that may differ, for each value of the other field that is alike enough.
            room = (1 - (spec.cutoff - weights[other] * alike) / weights[lead] + _SLACK).astype(np.float32)
            fit = (alike >= 0) & (room > 0)
            # Equal values leave far more room than others, which then need a look at few lengths only.
            for part in (fit & (alike == 1), fit & (alike < 1)):
                rows = np.flatnonzero(part[r_codes])
                if len(rows):
                    yield from near_rows(start, end, rows, room[r_codes[rows]])

    def near_rows(start: int, end: int, rows: np.ndarray, room: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Those of the left rows from ``start`` to ``end`` with ``rows`` of the right, which leave ``room`` for other letters."""
        sizes, marks = r_sizes[rows], r_marks[rows]
        if (end - start) * len(rows) <= MARKS_HELD:  # not worth a look at each length
            total = l_sizes[start:end, None] + sizes
            far = np.maximum(np.bitwise_count(l_marks[start:end, None] ^ marks), np.abs(l_sizes[start:end, None] - sizes))
            i, j = np.nonzero(far <= room * total + np.float32(_SLACK))
            yield start + i, rows[j]
            return
        widest = min(float(room.max()), 0.999)
        lengths, firsts = np.unique(l_sizes[start:end], return_index=True)
        for size, a, b in zip(lengths.tolist(), (start + firsts).tolist(), (start + np.append(firsts[1:], end - start)).tolist()):
            low, high = size * (1 - widest) / (1 + widest) - 0.01, size * (1 + widest) / (1 - widest) + 0.01
            low, high = np.searchsorted(sizes, np.array([low, high], np.float32)).tolist()
            if low == high:
                continue
            most = room[low:high] * (sizes[low:high] + np.float32(size)) + np.float32(_SLACK)
            near_size = low + np.flatnonzero(np.abs(sizes[low:high] - np.float32(size)) <= most)
            if not len(near_size):
                continue
            most, some = np.minimum(most[near_size - low], 64).astype(np.uint8), marks[near_size]
            for first in range(0, len(some), MARKS_WIDE):
                tile, bound = some[first : first + MARKS_WIDE], most[first : first + MARKS_WIDE]
                step = MARKS_HELD // len(tile)
                for at in range(a, b, step):
                    marked = l_marks[at : min(b, at + step), None]
                    shape, n = (len(marked), len(tile)), len(marked) * len(tile)
                    differ = np.bitwise_xor(marked, tile, out=held_marks[:n].reshape(shape))
                    far = np.bitwise_count(differ, out=held_counts[:n].reshape(shape))
                    hits = np.flatnonzero(np.less_equal(far, bound, out=held_hits[:n].reshape(shape)))
                    if len(hits):
                        i, j = np.divmod(hits, len(tile))
                        yield at + i, rows[near_size[first + j]]

    held, n = [], 0
    for pair in near():
        held.append(pair)
        n += len(pair[0])
        if n > PAIRS_HELD:
            yield scored(*map(np.concatenate, zip(*held)))
            held, n = [], 0
    if held:
        yield scored(*map(np.concatenate, zip(*held)))


def _slots(keys: DataFrame, other: str, apart: bool, by: Sequence[str]) -> tuple[DataFrame, list[Row]]:
    """Keys with ``slot``, a hash value of the field ``other``, and the number of keys in each slot.

    Slots are counted for each group ``by`` and, with ``apart``, for keys where ``other`` is empty, told by ``blank``.
    """
    slot = F.pmod(F.xxhash64(other), F.lit(GROUP_SLOTS if by else SLOTS)).cast("int")
    keys = keys.withColumns({"blank": (F.col(other) == "") if apart else F.lit(False), "slot": slot})
    return keys, keys.groupBy(*by, "blank", "slot").count().orderBy(*by, "blank", "slot").collect()  # slots, not keys


def _blocks(counts: list[Row], size: int) -> tuple[list[tuple], dict[tuple, tuple[int, int]]]:
    """The first and last block of each slot, and of each part: the slots of one group that are blank or not.

    Blocks have about ``size`` keys. The keys of a slot share a block, unless it has more than one holds.
    """
    slots, parts, start = [], {}, 0
    for part, rows in groupby(counts, key=lambda row: tuple(row)[:-2]):
        before = 0
        for row in rows:
            slots.append((*part, row["slot"], start + before // size, start + (before + row["count"] - 1) // size))
            before += row["count"]
        parts[part] = (start, start + (before - 1) // size)
        start = parts[part][1] + 1
    return slots, parts


def _dealt(keys: DataFrame, slots: list[tuple], parts: dict[tuple, tuple[int, int]], lead: str, by: Sequence[str]) -> DataFrame:
    """Keys with the signature of their field ``lead`` and their ``block``, once for each block ``to`` of the other side.

    ``parts`` has the other side's blocks; keys of a part that it lacks are left out.
    """
    rows = [(*slot, *parts[slot[:-3]]) for slot in slots if slot[:-3] in parts]
    schema = T.StructType([T.StructField(c, keys.schema[c].dataType) for c in (*by, "blank", "slot")])
    for c in ("first", "last", "to_first", "to_last"):
        schema = schema.add(c, "long")
    table = keys.sparkSession.createDataFrame(rows, schema)
    spread = F.pmod(F.xxhash64("name", "addr"), F.col("last") - F.col("first") + 1)
    dealt = keys.withColumn(f"{lead}_mark", _signature(lead)).join(F.broadcast(table), [*by, "blank", "slot"])
    to = F.explode(F.sequence("to_first", "to_last")).alias("to")
    return dealt.select(*by, "name", "addr", f"{lead}_mark", (F.col("first") + spread).alias("block"), to)


def _highest(pairs: pd.DataFrame) -> pd.DataFrame:
    """The pairs that no other pair of the same left key exceeds in score."""
    return pairs[pairs["score"] == pairs.groupby(["l_name", "l_addr"])["score"].transform("max")]


def key_pairs(
    left_keys: DataFrame,
    right_keys: DataFrame,
    spec: MatchSpec,
    self_join: bool = False,
    best: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Distinct key pairs whose score exceeds the cutoff.

    Inputs have columns name_key and addr_key. Output columns: l_name, l_addr,
    r_name, r_addr, name_ratio, address_ratio, score. With ``self_join`` each
    unordered key pair appears once. With ``best`` a left key's pairs may be left out if it has one of a higher score, so
    that the pairs grow with the keys and not with their square. With ``by``, columns of both inputs, only keys of the same
    group are compared, and the output has these columns in front.

    Keys are compared by the field that must be more alike, the name for the usual weights, and dealt by the other.
    """
    bounds = {
        "name": spec.min_ratio("name") if spec.name_weight > 0 else 0.0,
        "addr": spec.min_ratio("address") if spec.address_weight > 0 else 0.0,
    }
    lead = max(bounds, key=bounds.get)
    if bounds[lead] - _EPS <= 0:
        raise ValueError("the threshold and weights do not bound the score; every pair would qualify or need scoring")
    # Distinct keys feed every later step; standardising is regex work, so do it once.
    distinct = [
        materialize(k.select(*by, F.col("name_key").alias("name"), F.col("addr_key").alias("addr")).distinct(), "keys")
        for k in ([left_keys] if self_join else [left_keys, right_keys])
    ]
    other = "addr" if lead == "name" else "name"
    # An empty string has nothing in common with any other.
    sides = [_slots(keys, other, bounds[other] > _EPS, by) for keys in distinct]
    totals = [sum(row["count"] for row in counts) for _, counts in sides]
    # Blocks of one size on both sides shuffle the fewest keys for a given number of tasks.
    size = min(max(LEAST_KEYS, math.isqrt(totals[0] * totals[-1]) // BLOCKS + 1), MOST_KEYS)
    (l_slots, l_parts), (r_slots, r_parts) = (_blocks(counts, size) for _, counts in (sides[0], sides[-1]))
    left = _dealt(sides[0][0], l_slots, r_parts, lead, by)
    right = _dealt(sides[-1][0], r_slots, l_parts, lead, by).withColumnRenamed("to", "from")
    if self_join:
        right = right.toDF(*right.columns)
        left, right = left.where(F.col("block") <= F.col("to")), right.where(F.col("from") <= F.col("block"))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = _compared(a, b, spec, lead, self_join) if len(a) and len(b) else []
        found = [_highest(pairs) if best else pairs for pairs in found]
        if not found:
            return pd.DataFrame(columns=schema.names)
        pairs = _highest(pd.concat(found)) if best else pd.concat(found)
        return pairs.assign(**{c: a[c].iat[0] for c in by})[schema.names]

    schema = T.StructType([T.StructField(c, distinct[0].schema[c].dataType) for c in by])
    for c in ("l_name", "l_addr", "r_name", "r_addr"):
        schema = schema.add(c, "string")
    for c in ("name_ratio", "address_ratio", "score"):
        schema = schema.add(c, "double")
    # Few bytes but much work: without a number of its own, Spark would merge the small partitions into one. With more
    # partitions than pairs of blocks, few have two of them.
    pairs = sum((b - a + 1) * (d - c + 1) for part, (a, b) in l_parts.items() for c, d in [r_parts.get(part, (1, 0))])
    tasks = max(1, SPARE_TASKS * pairs)
    left, right = left.repartition(tasks, "block", "to"), right.repartition(tasks, "from", "block")
    return left.groupBy("block", "to").cogroup(right.groupBy("from", "block")).applyInPandas(compare, schema)


def _weighed(keys: DataFrame, spec: MatchSpec) -> DataFrame:
    """Keys without the part that has no weight, which would only multiply them."""
    for column, weight in (("name_key", spec.name_weight), ("addr_key", spec.address_weight)):
        if weight == 0:
            keys = keys.withColumn(column, F.lit(""))
    return keys


def similarity_join(left: DataFrame, right: DataFrame, spec: MatchSpec = MatchSpec()) -> DataFrame:
    """Every record pair (l_pos, r_pos) with score > cutoff, each pair once.

    ``left`` and ``right`` come from :func:`match_keys` (columns pos, name_key,
    addr_key). Output: l_pos, r_pos, score, name_ratio, address_ratio.
    """
    left, right = _weighed(left, spec), _weighed(right, spec)
    kp = key_pairs(left, right, spec)
    lrows = left.select(F.col("pos").alias("l_pos"), F.col("name_key").alias("l_name"), F.col("addr_key").alias("l_addr"))
    rrows = right.select(F.col("pos").alias("r_pos"), F.col("name_key").alias("r_name"), F.col("addr_key").alias("r_addr"))
    return (
        kp.join(lrows, ["l_name", "l_addr"])
        .join(rrows, ["r_name", "r_addr"])
        .select("l_pos", "r_pos", "score", "name_ratio", "address_ratio")
    )


def self_similarity_join(records: DataFrame, spec: MatchSpec = MatchSpec()) -> DataFrame:
    """Every unordered pair of distinct records (pos_a < pos_b) with score > cutoff."""
    records = _weighed(records, spec)
    keys = records.select("name_key", "addr_key").distinct()
    kp = key_pairs(keys, keys, spec, self_join=True)
    lrows = records.select(F.col("pos").alias("l_pos"), F.col("name_key").alias("l_name"), F.col("addr_key").alias("l_addr"))
    rrows = records.select(F.col("pos").alias("r_pos"), F.col("name_key").alias("r_name"), F.col("addr_key").alias("r_addr"))
    same_key = (F.col("l_name") == F.col("r_name")) & (F.col("l_addr") == F.col("r_addr"))
    joined = (
        kp.join(lrows, ["l_name", "l_addr"])
        .join(rrows, ["r_name", "r_addr"])
        .where(~same_key | (F.col("l_pos") < F.col("r_pos")))
    )
    return joined.select(
        F.least("l_pos", "r_pos").alias("pos_a"),
        F.greatest("l_pos", "r_pos").alias("pos_b"),
        "score",
        "name_ratio",
        "address_ratio",
    )


def best_matches(
    left: DataFrame, right: DataFrame, spec: MatchSpec = MatchSpec(), group_col: str | None = None
) -> DataFrame:
    """For each left record with a qualifying pair, its best right record.

    Highest score wins; equal scores go to the lowest right pos. A record whose key
    the right side holds too takes that one. The others are decided per distinct key,
    then joined back, so repeated records never multiply the pair work. Output: l_pos, r_pos, score, name_ratio,
    address_ratio.

    With ``group_col`` (a column of both inputs) a left record only matches
    right records of its own group, and only keys of one group are compared.
    """
    groups = [group_col] if group_col else []
    left, right = _weighed(left, spec), _weighed(right, spec)
    first = materialize(right.groupBy(*groups, "name_key", "addr_key").agg(F.min("pos").alias("r_first")), "first-records")
    # No other record scores as high as one with the same key, so only the keys without one are compared.
    same = spec.name_weight + spec.address_weight
    settles = same > spec.cutoff and all(w == 0 or w > 1e-3 for w in (spec.name_weight, spec.address_weight))
    rows = left.select("pos", *groups, "name_key", "addr_key")
    rows = rows.join(first, [*groups, "name_key", "addr_key"], "left") if settles else rows.withColumn("r_first", F.lit(None).cast("long"))
    rows = materialize(rows, "first-matches")
    rest = rows.where("r_first IS NULL").drop("r_first").withColumnsRenamed({"name_key": "l_name", "addr_key": "l_addr"})
    l_keys = rest.withColumnsRenamed({"l_name": "name_key", "l_addr": "addr_key"})
    kp = key_pairs(l_keys, first, spec, best=True, by=groups)
    best_key = (
        kp.join(first.withColumnsRenamed({"name_key": "r_name", "addr_key": "r_addr"}), [*groups, "r_name", "r_addr"])
        .groupBy(*groups, "l_name", "l_addr")
        .agg(
            F.max(
                F.struct(
                    F.col("score"),
                    (-F.col("r_first")).alias("neg_pos"),
                    F.col("name_ratio"),
                    F.col("address_ratio"),
                )
            ).alias("b")
        )
    )
    compared = rest.join(best_key, [*groups, "l_name", "l_addr"]).select(
        F.col("pos").alias("l_pos"),
        (-F.col("b.neg_pos")).alias("r_pos"),
        F.col("b.score").alias("score"),
        F.col("b.name_ratio").alias("name_ratio"),
        F.col("b.address_ratio").alias("address_ratio"),
    )
    equal = rows.where("r_first IS NOT NULL").select(
        F.col("pos").alias("l_pos"),
        F.col("r_first").alias("r_pos"),
        F.lit(float(same)).alias("score"),
        F.lit(1.0).alias("name_ratio"),
        F.lit(1.0).alias("address_ratio"),
    )
    return compared.unionByName(equal)


def score_pairs(pairs: DataFrame, spec: MatchSpec = MatchSpec()) -> DataFrame:
    """Exact ratios and score for given (l_name, l_addr, r_name, r_addr) rows.

    Ratios are computed once per distinct value pair and joined back.
    """
    nr = _plain_ratio_pairs(pairs, "l_name", "r_name", "name_ratio")
    ar = _plain_ratio_pairs(pairs, "l_addr", "r_addr", "address_ratio")
    out = pairs.join(nr, ["l_name", "r_name"]).join(ar, ["l_addr", "r_addr"])
    return out.withColumn(
        "score",
        F.lit(float(spec.name_weight)) * F.col("name_ratio")
        + F.lit(float(spec.address_weight)) * F.col("address_ratio"),
    )

