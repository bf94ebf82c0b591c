"""Score toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell toxic from other labelled
examples. An inverted index of the examples keeps, per term and block of examples, the largest
weight, which bounds the cosine that any example of the block can reach. Blocks are visited from
the highest bound down until no other can hold a nearer example, so the neighbours are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.common import stored

WORDS = re.compile(r"[^\W\d_]+")
STEM = 5  # letters of a word's beginning; inflected and compound words share them
BLOCK = 64


def terms(text: str | None) -> Counter:
    """How often each word, and each beginning of a longer word, occurs in a text."""
    words = Counter(WORDS.findall((text or "").lower()))
    for word, n in list(words.items()):
        if len(word) > STEM:
            words[f"{word[:STEM]}-"] += n
    return words


@dataclass
class Index:
    """Distinct labelled vectors with an inverted index in blocks."""

    term: dict[str, int]
    idf: np.ndarray
    vectors: np.ndarray    # examples x terms, unit length
    largest: np.ndarray    # terms x blocks: the largest weight of a term in a block
    toxic: np.ndarray      # per vector: toxic examples, all examples, a doc_id
    n: np.ndarray
    doc_id: np.ndarray
    share: float           # of toxic examples among those without any of the terms

    def vector(self, counts: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        at, n = (np.array(x) for x in zip(*sorted(counts)))
        weights = (1 + np.log(n)) * self.idf[at]
        return at, weights / np.linalg.norm(weights)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosines above 0, and these cosines. Exact."""
        bounds = weights @ self.largest[at]
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for step in range(0, len(order), 4):
            blocks = order[step:step + 4]
            if bounds[blocks[0]] <= 0 or len(found) == k and bounds[blocks[0]] <= cosines[-1]:
                break
            rows = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(self.vectors)]
            found = np.concatenate([found, rows])
            cosines = np.concatenate([cosines, self.vectors[rows][:, at] @ weights])
            best = np.lexsort((found, -cosines))[:k]
            best = best[cosines[best] > 0]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def judge(self, text: str | None, k: int) -> tuple[float, list[tuple[int, float, float]]]:
        """The score of a text, and as evidence doc_id, cosine and toxic share of its neighbours."""
        counts: dict[int, int] = {}
        for word in WORDS.findall((text or "").lower()):
            for t in (self.term.get(word), self.term.get(f"{word[:STEM]}-") if len(word) > STEM else None):
                if t is not None:
                    counts[t] = counts.get(t, 0) + 1
        if not counts:
            return self.share, []
        found, cosines = self.nearest(*self.vector(list(counts.items())), k)
        votes = cosines ** 2 * np.sqrt(self.n[found])
        ratio = self.toxic[found] / self.n[found]
        # The share of toxic examples counts as a weak vote of its own, which keeps scores calibrated
        # where few or only distant neighbours speak.
        score = (votes @ ratio + 0.2 * self.share) / (votes.sum() + 0.2)
        return float(score), [(int(d), float(c), float(r)) for d, c, r in zip(self.doc_id[found], cosines, ratio)]


def tells(toxic: int, other: int, with_toxic: int, with_other: int) -> float:
    """Chi-squared of a term over toxic and other examples; negative if it speaks against toxicity."""
    total, having = toxic + other, with_toxic + with_other
    gap = with_toxic * (other - with_other) - with_other * (toxic - with_toxic)
    return gap * abs(gap) * total / (toxic * other * having * max(total - having, 1))


def fit(labelled: DataFrame, max_examples: int = 12_000, max_terms: int = 512, least: float = 0.01) -> Index:
    """Build the index from rows of doc_id, text and label (1: toxic, 0: not).

    Above ``max_examples`` rows, a sample of that size serves. Rows with a null label don't count. Terms
    are those that tell toxic examples from others best; each must occur in 3 toxic examples, and in
    the share ``least`` of them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [terms(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "terms": [" ".join(f.keys()) for f in found],
                                "counts": [" ".join(map(str, f.values())) for f in found]})

    sample = labelled.where("label is not null").orderBy(F.xxhash64("text"), "text", "doc_id").limit(max_examples)
    sample = stored(sample.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"),
                                  (F.col("label") > 0).cast("int").alias("toxic"), "text").repartition(32)
                    .mapInPandas(count, "doc_id long, toxic int, terms string, counts string"))
    sample = sample.select("doc_id", "toxic", F.arrays_zip(F.split("terms", " ").alias("term"),
                                                           F.split("counts", " ").alias("n")).alias("terms"))
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = (sample.select("toxic", F.explode("terms.term").alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
            .where((F.col("toxic") >= max(3, least * toxic)) & (F.col("term") != "")).collect()) if 0 < toxic < total else []
    rated = sorted((-tells(toxic, total - toxic, r["toxic"], r["n"] - r["toxic"]), r["term"], r["n"]) for r in seen)
    chosen = [(w, n) for x, w, n in rated[:max_terms] if x < -25]
    term = {w: i for i, (w, _) in enumerate(chosen)}
    occurs = np.array([n for _, n in chosen], float)
    telling = F.filter("terms", lambda t: t["term"].isin(list(term))) if term else F.array()
    examples = [(r["doc_id"], r["toxic"], {t["term"]: int(t["n"]) for t in r["terms"]})
                for r in sample.select("doc_id", "toxic", telling.alias("terms")).collect()]
    index = Index(term, np.log((1 + len(examples)) / (1 + occurs)) + 1, *[np.zeros(0)] * 5, 0.5)
    # Examples with equal vectors become one with several votes.
    groups: dict[bytes, list] = {}
    none = [0, 0]
    for doc_id, y, words in sorted(examples, key=lambda e: e[0]):
        counts = [(term[w], n) for w, n in words.items()]
        if not counts:
            none = [none[0] + y, none[1] + 1]
            continue
        vector = np.zeros(len(term), np.float32)
        at, weights = index.vector(counts)
        vector[at] = weights
        group = groups.setdefault(vector.tobytes(), [vector, 0, 0, doc_id])
        group[1], group[2] = group[1] + y, group[2] + 1
    index.share = (none[0] + 0.5) / (none[1] + 1)
    # Similar vectors lie in the same block, which makes the bounds tight.
    ordered = sorted(groups.values(), key=lambda g: (int(g[0].argmax()), -float(g[0].max()), g[3]))
    index.vectors = np.array([g[0] for g in ordered], np.float32).reshape(len(ordered), len(term))
    index.toxic, index.n, index.doc_id = (np.array([g[i] for g in ordered], float) for i in (1, 2, 3))
    starts = range(0, len(ordered), BLOCK)
    index.largest = np.array([index.vectors[i:i + BLOCK].max(0) for i in starts], np.float32).reshape(len(starts), len(term)).T
    return index


def score(docs: DataFrame, index: Index, threshold: float = 0.7, neighbours: int = 15) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence``.

    Evidence lists the nearest labelled examples: doc_id, cosine and share of toxic labels. Whole
    texts count. A text without any telling term, also an empty or null one, scores as such examples
    are labelled. All rows and columns stay, but for columns of these three names, which are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<struct<doc_id:long,cosine:double,toxic:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.judge(t, neighbours) for t in texts]
        return pd.DataFrame({"score": [s for s, _ in found], "evidence": [
            [{"doc_id": d, "cosine": c, "toxic": r} for d, c, r in e] for _, e in found]})

    return (docs.withColumn("evidence", judge("text")).withColumn("score", F.col("evidence.score"))
            .withColumn("evidence", F.col("evidence.evidence"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
