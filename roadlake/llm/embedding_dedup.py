"""Find near-duplicate embeddings with an inverted multi-index.

Both halves of the vectors get a codebook of their own; the pairs of their codes form a grid of
cells. A vector looks for neighbours in the cells nearest to it, from the nearest outwards, as far
as some vectors, compared with the whole table, needed to meet all their neighbours. Candidates are
then compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.common import exact, numbered, stored
from roadlake.operators.components import components

BLOCK = 2048  # vectors of a cell that are compared with as many others at a time
MARGIN = 1.3  # how much farther to search than the probes needed, as other vectors may need more


def unit(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def codebook(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters of the rows of ``x``."""
    rng = np.random.default_rng(7)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        code = (centres ** 2).sum(1) - 2 * x @ centres.T
        code = code.argmin(1)
        sums, n = np.zeros_like(centres), np.bincount(code, minlength=k)
        np.add.at(sums, code, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], x[rng.choice(len(x), k)])
    return centres


def borders(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squares of how far each row of ``x`` is from the cell of each code, and the code of its own cell.

    The distance to a cell is that to the plane midway between its centre and the nearest centre.
    """
    squares = ((x ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * x @ centres.T).clip(0)
    own = squares.argmin(1)
    between = np.linalg.norm(centres[:, None] - centres, axis=2)[own]
    with np.errstate(divide="ignore", invalid="ignore"):
        away = np.where(between > 0, (squares - squares.min(1, keepdims=True)) / (2 * between), 0.0) ** 2
    away[np.arange(len(x)), own] = 0
    return away, own


def margins(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes by how far each row of ``x`` is from their cells, its own first, and the squares of these distances."""
    away, own = borders(x, centres)
    order = np.argsort(away, axis=1, kind="stable")
    first = order[:, 0] != own  # an equally near cell came first
    if first.any():
        away[np.arange(len(x)), own] = -1
        order = np.argsort(away, axis=1, kind="stable")
        away[np.arange(len(x)), own] = 0
    return order, np.take_along_axis(away, order, 1)


def nearest_cells(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> list[np.ndarray]:
    """For each row, its own cell and then all cells within ``reach``.

    Both halves' codes are sorted by distance, so the sums that stay within reach form a staircase:
    for each code of the first half, the run of codes of the second half ends earlier than before.
    """
    half = books[0].shape[1]
    (code1, away1), (code2, away2) = margins(x[:, :half], books[0]), margins(x[:, half:], books[1])
    cells = []
    for c1, a1, c2, a2 in zip(code1, away1, code2, away2):
        steps = np.searchsorted(a2, reach ** 2 - a1[:np.searchsorted(a1, reach ** 2, "right")], "right")
        cells.append(np.concatenate([c1[i] * len(books[1]) + c2[:n] for i, n in enumerate(steps)]))
    return cells


def needed_reach(distinct: DataFrame, probes: np.ndarray, books: Broadcast, threshold: float) -> float:
    """How far to search so that each of ``probes`` meets all its neighbours in the whole table, or they meet it.

    A vector is never farther from a neighbour's cell than from the neighbour. Without neighbours to
    measure, differences are taken to spread over as many dimensions as the probes themselves do.
    """
    farthest, half = math.sqrt(max(0.0, 2 - 2 * threshold)), books.value[0].shape[1]

    def halves(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [borders(x[:, :half], books.value[0]), borders(x[:, half:], books.value[1])]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, most = halves(probes), 0.0
        for batch in batches:
            for i in range(0, len(batch), 1024):
                x = unit(batch["unit"].iloc[i:i + 1024])
                p, r = np.nonzero(probes @ x.T >= threshold)
                rows = halves(x)
                there, back = (sum(away[a, own[b]] for (away, _), (_, own) in zip(one, other))
                               for one, other, a, b in ((asked, rows, p, r), (rows, asked, r, p)))
                most = max(most, np.minimum(there, back).max(initial=0.0))
        yield pd.DataFrame({"most": [most]})

    most = math.sqrt(distinct.select("unit").mapInPandas(measure, "most double").agg(F.max("most")).first()[0] or 0.0)
    if not most:
        spread = np.linalg.eigvalsh(np.cov(probes.T)).clip(0) if len(probes) > 1 else np.ones(1)
        most = 4 * farthest * math.sqrt((spread ** 2).sum()) / max(spread.sum(), 1e-300)
    return min(farthest, MARGIN * most)


def forest(linked: np.ndarray) -> np.ndarray:
    """For a matrix of links between rows and columns, the smallest row that each row and column reaches.

    A row or column without links gets the number of rows.
    """
    n, m = linked.shape
    rows = np.where(linked.any(1), np.arange(n), n)
    while True:
        columns = np.where(linked, rows[:, None], n).min(0, initial=n)
        now = np.minimum(rows, np.where(linked, columns, n).min(1, initial=n))
        if (now == rows).all():
            return np.concatenate([rows, columns])
        rows = now


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, per_cell: int = 64, max_probes: int = 1000,
                    max_sample: int = 20_000) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, for rows of vec_id and embedding.

    Returns per row: vec_id, n_links (other rows linked directly), component_id (the smallest vec_id
    reachable by links, itself included) and kept (vec_id = component_id). Cosines are computed in
    double precision. Vectors that are null, empty, zero or not finite link with nothing, and others
    only with vectors of their own length. Equal rows link with each other. Other columns aren't read.

    Each length has an index of its own. Codebooks come from at most ``max_sample`` vectors; all vectors
    are indexed and looked up. How far to search is measured with at most ``max_probes`` vectors, which
    are compared with all others. A pair that only one side finds counts for both. Groups of equal
    vectors count as one, and a full cell is compared in blocks.
    """
    length = F.greatest(F.coalesce(F.size("embedding"), F.lit(0)), F.lit(0))
    lengths = [r["n"] for r in vectors.groupBy(length.alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").collect()]
    if len(lengths) < 2:
        return of_length(vectors, max(lengths, default=0), threshold, per_cell, max_probes, max_sample)
    # Rows without a vector go with the most frequent length.
    parts = [vectors.where(~length.isin(lengths[1:])), *(vectors.where(length == n) for n in lengths[1:])]
    return reduce(DataFrame.union, [of_length(part, n, threshold, per_cell, max_probes, max_sample) for part, n in zip(parts, lengths)])


def of_length(vectors: DataFrame, dimensions: int, threshold: float, per_cell: int, max_probes: int, max_sample: int) -> DataFrame:
    """Link the vectors that have ``dimensions`` numbers; see ``near_duplicates``."""
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "vec_id long, n_links long, component_id long, kept boolean")

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for v in batch["embedding"]:
                v = np.array([] if v is None else v, np.float64)
                with np.errstate(all="ignore"):
                    v = v / np.abs(v).max() if len(v) == dimensions else v[:0]
                    v = v / np.linalg.norm(v)
                out.append((v + 0.0).tobytes() if len(v) and np.isfinite(v).all() else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "unit": pd.Series(out, dtype=object)})

    rows = stored(numbered(vectors.select(exact("vec_id"), "embedding").mapInPandas(normalise, "vec_id string, unit binary"), "vec_id")
                  .withColumn("node", F.unhex(F.md5("unit"))))
    distinct = stored(rows.where("unit is not null").groupBy("node")
                      .agg(F.min("vec_id").alias("low"), F.count("*").alias("n"), F.first("unit").alias("unit")))
    total = distinct.count()
    if not total:
        return empty.union(rows.select("vec_id", F.lit(0), "vec_id", F.lit(True)))
    sample = unit(distinct.orderBy("node").limit(max_sample).select("unit").toPandas()["unit"])
    k = min(int(math.sqrt(total / per_cell)) + 1, 256, len(sample))
    half = dimensions // 2
    books = spark.sparkContext.broadcast((codebook(sample[:, :half], k), codebook(sample[:, half:], k)))
    reach = needed_reach(distinct, sample[:max_probes], books, threshold)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.iloc[i:i + 1024]
                yield part.assign(cells=nearest_cells(unit(part["unit"]), books.value, reach))

    found = stored(distinct.select("node", "n", "unit").mapInPandas(
        visit, "node binary, n long, unit binary, cells array<long>"))
    # Cells hold vectors (their first cell) and are visited by queries; both sides go in blocks.
    seen = found.select(F.posexplode("cells").alias("order", "cell"))
    sizes = seen.groupBy("cell").agg(F.ceil(F.sum((F.col("order") == 0).cast("int")) / BLOCK).alias("blocks"),
                                     F.ceil(F.count("*") / BLOCK).alias("query_blocks")).where("blocks > 0")
    asking = found.select("node", "n", "unit", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell")).join(sizes, "cell")
    asked = found.withColumn("cell", F.col("cells")[0]).join(sizes, "cell")

    def at(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    queries = asking.select("cell", "node", "n", "unit", "home", F.lit(None).cast("array<long>").alias("cells"),
                            at("query_blocks").alias("q"), every("blocks").alias("b"))
    members = asked.select("cell", "node", "n", "unit", F.lit(-1).cast("long").alias("home"), "cells",
                           every("query_blocks").alias("q"), at("blocks").alias("b"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["home"].to_numpy() >= 0
        q, m = group[asks], group[~asks]
        linked = unit(q["unit"]) @ unit(m["unit"]).T >= threshold
        # Where the member visits the query's cell too, it counts this pair there.
        homes, home = np.unique(q["home"], return_inverse=True)
        visits = np.zeros((len(homes), len(m)), bool)
        for i, cells in enumerate(m["cells"]):
            visits[:, i] = np.isin(homes, cells)
        one_way = linked & ~visits[home]
        links = np.concatenate([linked @ m["n"].to_numpy(), one_way.T @ q["n"].to_numpy()])
        names = np.array([*q["node"], *m["node"], None], object)
        roots = forest(linked)
        roots[roots == len(q)] = len(names) - 1
        out = pd.DataFrame({"a": names[:-1], "b": names[roots], "links": links})
        return out[(out["b"].notna() & (out["a"] != out["b"])) | (out["links"] > 0)]

    pairs = stored(queries.union(members).groupBy("cell", "q", "b").applyInPandas(compare, "a binary, b binary, links long"))
    links = pairs.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(pairs.select("a", "b"))
    named = groups.join(distinct.select("node", "low"), "node")
    named = named.join(named.groupBy("component").agg(F.min("low").alias("reached")), "component").select("node", "reached")
    classes = distinct.select("node", "low").join(links, "node", "left").join(named, "node", "left").select(
        "node", F.greatest(F.coalesce("links", F.lit(1)), F.lit(1)).alias("links"),
        F.coalesce("reached", "low").alias("reached"))
    return rows.drop("unit").join(classes, "node", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("reached", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("reached", "vec_id"), F.lit(True)).alias("kept"))
