"""Find near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Each shingle ranks the slots of a signature in a random order and offers them ever larger values.
Once every slot holds a value below the next rank's, no shingle can lower it any more, so long
texts need few ranks. The ranks make the slots' errors cancel out, which gives estimates a lower
variance than independent hashes do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.common import exact, numbered, stored
from roadlake.operators.components import components

SHINGLE = 5                 # words
SLOTS = 126                 # of a signature
MISSED = 1 / 20_000         # share of pairs at the least similarity that have no band in common
POOL_BYTES = 16 << 20       # text that one task compares at a time

RANDOM = np.random.default_rng(20)
BYTES = RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64)
MIX = RANDOM.integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)
ORDERS = RANDOM.permuted(np.tile(np.arange(SLOTS, dtype=np.uint8), (4096, 1)), axis=1)
RANKS = RANDOM.integers(1, 2 ** 63, SLOTS, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of BASE and of its inverse, as far as the longest text so far needs them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(2 * n, 1 << 16)
            inverse = np.uint64(pow(int(BASE), -1, 2 ** 64))
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (BASE, inverse))
        return cls.up[:n], cls.down[:n]


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z count as lower case. A text with fewer words than a shingle is one; without words, none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, SPACE[data], True]))
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = Powers.upto(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(BYTES[data] * up)]
    words = scramble((sums[ends] - sums[starts]) * down[starts])
    width = min(SHINGLE, len(words))
    out = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        out += words[i:len(words) - width + 1 + i] * MIX[i]
    return np.unique(scramble(out))


def signature(items: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of distinct 64-bit hashes, of which there is at least one."""
    best = np.full(SLOTS, 2 ** 32 - 1, np.uint32)
    orders = ORDERS[(items >> np.uint64(52)).astype(np.intp)]
    rank = 0
    while rank < SLOTS:
        ranks = np.arange(rank, min(SLOTS, rank + 1 + 2 * SLOTS // len(items)))
        drawn = (scramble(items[:, None] * RANKS[ranks]) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(best, orders[:, ranks], drawn | (ranks << 24).astype(np.uint32))
        rank = int(ranks[-1]) + 1
        if best.max() < rank << 24:
            break
    return best


def banding(percent: int) -> tuple[int, int]:
    """How many bands of how many slots find pairs with a similarity of ``percent``.

    The more slots a band has, the fewer other pairs share one.
    """
    for rows in range(10, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log(max(1 - (percent / 100) ** rows, 1e-9)))
        if bands * rows <= SLOTS:
            return bands, rows
    raise ValueError(f"signatures of {SLOTS} slots can't find pairs with a similarity of {percent} %")


def similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches ``percent``, whatever the way.

    Exact for these sets. Few links are listed, but two sets are connected by them if and only if
    they are connected by pairs of similar sets.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A set can reach the similarity only with sets that share one of its rarest items: so many that
    # the others aren't enough. Sets with too many items of their own drop out here.
    own = np.bincount(owner, seen[item] == 1, len(sets))
    live = 100 * (sizes - own) >= percent * sizes
    keep = live[owner] & (seen[item] > 1)
    item, owner = item[keep], owner[keep]
    order = np.argsort(item, kind="stable")
    holders, first = owner[order], np.searchsorted(item[order], np.arange(len(seen) + 1))
    begins = np.searchsorted(owner, np.arange(len(sets) + 1))
    parent = list(range(len(sets)))
    links: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def expand(i: int) -> None:
        mine = item[begins[i]:begins[i + 1]]
        if not len(mine):
            return
        n = first[mine + 1] - first[mine]
        at = np.arange(n.sum()) + np.repeat(first[mine] - np.r_[0, np.cumsum(n)[:-1]], n)
        shared = np.bincount(holders[at], minlength=len(sets))
        for j in np.flatnonzero((100 + percent) * shared >= percent * (sizes + sizes[i])):
            a, b = root(i), root(int(j))
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, int(j)))

    # First each set that no earlier one has reached; then, as two groups may touch between sets
    # reached from elsewhere, all sets outside the largest group.
    done = np.zeros(len(sets), bool)
    for i in np.flatnonzero(live):
        if root(int(i)) == i and not done[i]:
            expand(int(i))
            done[i] = True
    roots = np.array([root(i) for i in range(len(sets))])
    largest = np.bincount(roots).argmax()
    for i in np.flatnonzero(live & (roots != largest) & ~done):
        expand(int(i))
    return links


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: doc_id, row_id, n_shingles, set_id (equal for equal sets, null for none) and bands."""
    n_bands, rows = banding(percent)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                items = shingles(text)
                if len(items):
                    slots = signature(items)[:n_bands * rows].reshape(n_bands, rows).astype(np.uint64)
                    bands = scramble((slots * MIX[:rows]).sum(1) + RANKS[:n_bands]).view(np.int64)
                    out.append((len(items), set_id(items), bands))
                else:
                    out.append((0, None, None))
            yield pd.concat([batch[["doc_id", "row_id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["n_shingles", "set_id", "bands"])], axis=1)

    return numbered(docs.select(exact("doc_id"), row_id(docs).alias("row_id"), "text").mapInPandas(
        sign, "doc_id string, row_id long, n_shingles long, set_id binary, bands array<long>"), "doc_id")


def row_id(docs: DataFrame) -> Column:
    """A number that equal rows of doc_id and text share."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def set_id(items: np.ndarray) -> bytes:
    """16 bytes that tell a set from all others."""
    return np.array([items.sum(), (scramble(items) * MIX[40]).sum() ^ np.uint64(len(items))], np.uint64).tobytes()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Link documents whose sets of 5-word shingles have a similarity of ``percent`` or more.

    Returns per row: doc_id, n_shingles (size of the set), component_id (the smallest doc_id reachable
    by links, itself included), kept (doc_id = component_id), row_id, and group_id (null without words). Documents without words, also null
    texts, link with nothing; a row without doc_id is kept unless it links with one that has one.
    Repeated rows have equal results. Other columns aren't read.

    Documents with equal sets count as one from the start. Others that share a band are compared on
    their full sets, in pools of bounded size.
    """
    signed = stored(signatures(docs, percent))
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("low"), F.first("bands").alias("bands"))
    bands = stored(sets.select("set_id", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("set_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Sets that share a band, at one or more removes, are candidates for each other.
    candidates = components(bands.join(shared, "band").select(F.col("set_id").alias("a"), F.col("first").alias("b")))
    groups = components(verified(docs, signed, candidates, percent))
    named = groups.join(sets.select("set_id", "low"), groups["node"] == sets["set_id"]).select("node", "component", "low")
    reached = named.groupBy("component").agg(F.min("low").alias("reached"))
    named = named.join(reached, "component").select(F.col("node").alias("set_id"), "reached", "component")
    classes = sets.select("set_id", "low").join(named, "set_id", "left").select(
        "set_id", F.coalesce("reached", "low").alias("reached"), F.coalesce("component", "set_id").alias("group_id"))
    component = F.coalesce("reached", "doc_id")
    return signed.drop("bands").join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"), "row_id", "group_id")


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all columns.

    That with the smallest doc_id stays; of several rows with this doc_id in a group, one does. All
    documents without words stay, but for exact repeats of a row.
    """
    found = near_duplicates(docs, percent).where("kept")
    chosen = found.groupBy("group_id", F.when(F.col("group_id").isNull(), F.col("row_id"))).agg(
        F.min("row_id").alias("_row_id")).select("_row_id")
    rows = docs.select(F.struct("*").alias("row"), row_id(docs).alias("_row_id"))
    return rows.join(chosen, "_row_id").dropDuplicates(["_row_id"]).select("row.*")


def verified(docs: DataFrame, signed: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets of candidates: links (a, b) between sets that connect all similar ones."""
    # One document stands for each set. Small groups of candidates share a pool; a group that is
    # larger than a pool is dealt to parts, and each two parts meet in a pool.
    chosen = (signed.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles")).alias("x"))
              .join(candidates, F.col("set_id") == F.col("node"))
              .select("set_id", "component", "x.doc_id", (F.col("x.n_shingles") * 8).alias("bytes")))
    sizes = chosen.groupBy("component").agg(F.sum("bytes").alias("total"))
    pools = F.lit(1) + F.lit(int(sizes.agg(F.sum("total")).first()[0] or 0) // POOL_BYTES)
    sizes = sizes.select("component", F.ceil(F.col("total") * 2 / POOL_BYTES).alias("parts"))
    chosen = chosen.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    pool = F.when(F.col("parts") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("component"), pools).alias("x"), F.lit(-1).cast("long").alias("y"), F.lit(None).cast("binary").alias("group")))
    ).otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("x"), F.greatest("part", other).alias("y"), F.col("component").alias("group"))))
    chosen = chosen.select("set_id", "doc_id", pool.alias("pools"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found: dict[bytes, np.ndarray] = {}
        for wanted, text in zip(group["set_id"], group["text"]):
            items = shingles(text)
            if len(items) and set_id(items) == wanted:  # else another row with the same doc_id
                found[wanted] = items
        names = list(found)
        links = similar(list(found.values()), percent) if len(found) > 1 else []
        return pd.DataFrame([(names[i], names[j]) for i, j in links], columns=["a", "b"], dtype=object)

    texts = chosen.join(docs.select("doc_id", "text"), chosen["doc_id"].eqNullSafe(docs["doc_id"])).select(
        "set_id", "text", F.explode("pools").alias("pool"))
    return texts.groupBy("pool").applyInPandas(compare, "a binary, b binary")
