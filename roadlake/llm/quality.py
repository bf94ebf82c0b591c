"""Score text quality with gradient-boosted trees over statistics of the text.

The trees are grown on histograms of a bounded sample of labelled documents, and flattened into
arrays, so that a batch of documents walks down all of them in a few array steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of bytes in UTF-8 text whose shares are features.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!",
         b"?", b"|", b"#$%&*+=@^~\\<>", b"()[]{}", b"\"'`", b"-_/", b":;", bytes(range(128, 256))]
N_FEATURES = len(KINDS) + 7


def statistics(text: str | None) -> np.ndarray:
    """The features of one whole text; all 0 for an empty one."""
    out = np.zeros(N_FEATURES, np.float32)
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    distinct, lines = len(set(words)), data.split(b"\n")
    for i, kind in enumerate(KINDS):
        out[i] = counts[np.frombuffer(kind, np.uint8)].sum() / len(data)
    # Repetition shows in how far the text can be compressed and in words and lines that recur.
    out[len(KINDS):] = (np.log(len(data)), np.log(len(words)), len(data) / len(words), distinct / len(words),
                        len(set(lines)) / len(lines), len(data) / len(lines), len(zlib.compress(data, 1)) / len(data))
    return out


@dataclass
class Trees:
    """Complete binary trees of equal depth: a feature and a threshold per node, a value per leaf."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray      # trees x leaves
    start: float

    def chances(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        raw = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += value[node - len(feature)] if len(node) else 0
        return 1 / (1 + np.exp(-raw))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
         penalty: float = 2.0, least: float = 2.0) -> Trees:
    """Boost trees on log loss; splits are sought between bins of each feature's values."""
    n, m = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(m)]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], 1)  # x > e[b] is bin > b
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    raw, inner = np.full(n, start), 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    flat = binned + np.arange(m) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        grad, hess, node = y - p, np.maximum(p * (1 - p), 1e-6), np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * m * bins + flat).ravel()
            g, h = (np.bincount(cell, np.repeat(v, m), width * m * bins).reshape(width, m, bins).cumsum(2)
                    for v in (grad, hess))
            total_g, total_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + penalty) + (total_g - g) ** 2 / (total_h - h + penalty) - total_g ** 2 / (total_h + penalty)
            gain[(h < least) | (total_h - h < least)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for k, b in enumerate(best):
                j, at = divmod(int(b), bins)
                if gain[k, j, at] > 1e-6 and at < len(edges[j]):
                    model.feature[t, first + k], model.threshold[t, first + k] = j, edges[j][at]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (grad, hess))
        model.value[t] = rate * g / (h + penalty)
        raw += model.value[t, leaf]
    return model


def fit(labelled: DataFrame, max_rows: int = 20_000) -> Trees:
    """Train on rows of text and label (0 or 1). Above ``max_rows`` rows, a sample of that size.

    Rows with a null label don't count. Without rows, every text scores 0.5.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [statistics(t).tobytes() for t in batch["text"]], "label": batch["label"]})

    sample = labelled.where("label is not null").orderBy(F.xxhash64("text"), "text").limit(max_rows)
    rows = sample.select("text", F.col("label").cast("double").alias("label")).mapInPandas(
        measure, "x binary, label double").toPandas()
    if rows.empty:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1)
    return grow(x, rows["label"].to_numpy())


def score(docs: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``threshold`` on).

    Whole texts count; a null text scores like an empty one. All rows and columns stay, but for
    columns named score or predicted, which are replaced.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(trees.value.chances(np.stack([statistics(t) for t in texts])))

    return (docs.withColumn("score", chance("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
