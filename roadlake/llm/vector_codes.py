"""Compress vectors to one code per part, with codebooks searched along lists of neighbours.

Vectors become whole numbers and are cut into equal parts; each part's code is the nearest entry
of that part's codebook. An entry keeps a list of all others, nearest first. The search starts at
one entry and walks its list; a better entry found there continues with its own list, and entries
met before are passed over. By the triangle inequality nothing beyond twice the current distance
can be nearer, so the walk ends there and the nearest entry is exact. A whole batch walks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.common import stored

SCALE = 4096
# Squared distances of vectors with smaller numbers fit into 64 bits for up to 512 dimensions.
LARGEST = 1 << 14


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and position within the part, all whole numbers."""

    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def parts(self, vectors: pd.Series) -> np.ndarray:
        """Vectors cut into parts: an array by part, vector and position."""
        n, _, width = self.entries.shape
        return np.stack(vectors.to_numpy()).reshape(len(vectors), n, width).swapaxes(0, 1)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each row of ``x``, the lower of equally near ones, and its squared distance."""
    between = squares(entries[:, None], entries[None])
    lists = np.argsort(between, axis=1, kind="stable")
    rows = np.arange(len(x))
    best, distance = np.zeros(len(x), np.int64), squares(x, entries[0])
    seen = np.zeros((len(x), len(entries)), bool)
    seen[:, 0] = True
    place = np.zeros(len(x), np.int64)  # how far each row has walked along the list of its best entry
    while len(rows):
        other = lists[best[rows], place[rows]]
        within = between[best[rows], other] <= 4 * distance[rows]
        rows, other = rows[within], other[within]
        place[rows] += 1
        new = ~seen[rows, other]
        asking, other = rows[new], other[new]
        seen[asking, other] = True
        away = squares(x[asking], entries[other])
        better = (away < distance[asking]) | (away == distance[asking]) & (other < best[asking])
        jumping = asking[better]
        best[jumping], distance[jumping], place[jumping] = other[better], away[better], 0
        rows = rows[place[rows] < len(entries)]
    return best, distance


def whole_numbers(vectors: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``numbers``, floor(4096 * x) for each x of ``embedding``, of rows that have a finite one.

    Rows are left out whose vector is null, holds null, NaN or infinity, or a number of 16,384 or more in size.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.where(usable).select(
        *columns, F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("numbers"))


def moved(numbers: DataFrame, books: Codebooks) -> Codebooks:
    """Replace each entry by the rounded-down mean of the parts nearest to it; unused entries stay.

    A task adds up its own parts, so it hands on one row for each number of the codebooks.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            for part, x in enumerate(books.parts(batch["numbers"])):
                code, _ = nearest(x, books.entries[part])
                np.add.at(sums[part], code, x)
                counts[part] += np.bincount(code, minlength=len(counts[part]))
        yield pd.DataFrame({"at": np.arange(sums.size), "total": sums.ravel(),
                            "n": np.repeat(counts.ravel(), sums.shape[2])})

    totals = (numbers.select("numbers").mapInPandas(add, "at long, total long, n long")
              .groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").toPandas())
    if totals.empty:
        return books
    total, n = (totals[c].to_numpy().reshape(books.entries.shape) for c in ("total", "n"))
    return Codebooks(np.where(n > 0, total // np.maximum(n, 1), books.entries))


def learn(numbers: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks that start as the vectors of the smallest vec_ids and move ``rounds`` times.

    Only vectors as long as the first one count. The driver holds the codebooks and nothing else.
    """
    first = numbers.orderBy("vec_id", "numbers").limit(entries).toPandas()["numbers"]
    start = [v for v in first if len(v) == len(first[0])]
    if not start or not len(start[0]) or len(start[0]) % parts:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = Codebooks(np.stack(start).reshape(len(start), parts, -1).swapaxes(0, 1))
    alike = numbers.where(F.size("numbers") == books.dimensions)
    for _ in range(rounds):
        books = moved(alike, books)
    return books


def encode(numbers: DataFrame, books: Codebooks) -> DataFrame:
    """Replace ``numbers`` by ``code`` (two hex digits for each part) and ``error``, the squared distance to it.

    Vectors of another length than the codebooks' have neither.
    """
    @F.pandas_udf("code string, error long")
    def codes(vectors: pd.Series) -> pd.DataFrame:
        found = [nearest(x, books.entries[part]) for part, x in enumerate(books.parts(vectors))]
        code = np.stack([c for c, _ in found], 1).astype(np.uint8)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in code], "error": sum(d for _, d in found)})

    if not books.dimensions:
        return numbers.drop("numbers").withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    others = numbers.where(F.size("numbers") != books.dimensions).drop("numbers")
    coded = numbers.where(F.size("numbers") == books.dimensions).withColumn("found", codes("numbers"))
    return coded.select(*others.columns, "found.*").unionByName(others, allowMissingColumns=True)


def compress(vectors: DataFrame, *columns: str, parts: int = 8, entries: int = 16,
             rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, for rows of vec_id and ``embedding``, and the codebooks to read them.

    Returns vec_id, ``columns``, code and error (see ``encode``). Which rows are left out, ``whole_numbers``
    says. Repeated rows stay; an empty table gives empty codebooks. At most 256 entries fit into a code.
    """
    numbers = stored(whole_numbers(vectors, "vec_id", *columns))
    books = learn(numbers, parts, entries, rounds)
    return encode(numbers, books), books
