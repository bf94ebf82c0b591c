"""Align the tokens of two tokenizers over a corpus and count which tokens stand for which.

Places where a token of both tokenizers ends cut a text into groups, and the tokens that end a
group are linked. Most groups hold one token of each with the same bytes. An array from the first
vocabulary to the second knows these, so they are counted in vectors as long as the vocabulary;
only the links of other groups are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor

from roadlake.llm.common import add_columns, join_spread, stored
from roadlake.llm.packing import ByteTokenizer, byte_tokenizer


@dataclass(frozen=True)
class Pair:
    """A byte-level BPE tokenizer (a) and a piece tokenizer (b), with the bytes of b's tokens."""

    a: ByteTokenizer
    b: SentencePieceProcessor
    b_bytes: list[bytes]
    a_lengths: np.ndarray
    b_lengths: np.ndarray
    twin: np.ndarray  # for each id of a, the id of b with the same bytes, or -1

    @property
    def packed(self) -> str:
        """How ids of both are packed."""
        return "<u2" if max(len(self.twin), len(self.b_bytes)) <= 1 << 16 else "<u4"

    def align(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray, np.ndarray]:
        """The ids of a and b for each text, and for all their tokens in a row whether they end a group."""
        a_ids, b_ids = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            data = f" {text}".encode()
            whole = text and b"".join([self.b_bytes[i] for i in b]) == data
            a = self.a.encode_plain(f" {text}") if whole else []
            if whole and self.a.fast.decode_bytes(a) != data:
                a, whole = [], False
            a_ids.append(a)
            b_ids.append(b if whole else [])
        # Both sides of a text have the same bytes, so places can be counted through all texts.
        a_ends, b_ends = (np.cumsum(lengths[np.fromiter(chain.from_iterable(ids), np.int64)])
                          for lengths, ids in ((self.a_lengths, a_ids), (self.b_lengths, b_ids)))
        return a_ids, b_ids, np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)


@lru_cache(1)
def tokenizer_pair(a_file: str, b_file: str) -> Pair:
    """Both tokenizers, which a Python worker loads once."""
    a, b = byte_tokenizer(a_file), SentencePieceProcessor(model_file=b_file)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]
    # A character with a piece of its own is never written as a byte.
    known = {data: i for i, data in enumerate(b_bytes) if b.is_byte(i)}
    known |= {data: i for i, data in enumerate(b_bytes) if not (b.is_byte(i) or b.is_control(i) or b.is_unknown(i))}
    twin, a_lengths = (np.full(max(a.ranks.values()) + 1, x) for x in (-1, 0))
    for data, i in a.ranks.items():
        twin[i], a_lengths[i] = known.get(data, -1), len(data)
    return Pair(a, b, b_bytes, a_lengths, np.array([len(data) for data in b_bytes]), twin)


def group_text(a: list[int], b: list[int], a_ends: list[bool], b_ends: list[bool]) -> str:
    """Groups as text, such as ``a1,a2|b1;a3|b2,b3``."""
    a, b = ("".join([f"{i};" if end else f"{i}," for i, end in zip(ids, ends)]).split(";")[:-1]
            for ids, ends in ((a, a_ends), (b, b_ends)))
    return ";".join([f"{x}|{y}" for x, y in zip(a, b)])


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Tokenize each document's whole ``text`` twice, cut it into groups and link the tokens that end each.

    Both read the text after one space. Returns doc_id, n_a, n_b, n_groups, links (the ids of a and b for
    each group in turn, packed; read them with ``read_links``) and groups_sha256 (of ``group_text``, to
    compare alignments). No tokens, and an empty digest, have texts that are null or empty, and those
    whose tokens don't give their bytes back. Names of special tokens are plain text. Every row gives
    one, repeated ones and those without a doc_id too; other columns aren't read.
    """
    def aligned(rows: pa.RecordBatch) -> list[pa.Array]:
        pair = tokenizer_pair(a_file, b_file)
        a_ids, b_ids, a_ends, b_ends = pair.align([t or "" for t in rows["text"].to_pylist()])
        columns, a_at, b_at = [], 0, 0
        for a, b in zip(a_ids, b_ids):
            a_marks, b_marks = a_ends[a_at:a_at + len(a)], b_ends[b_at:b_at + len(b)]
            a_at, b_at = a_at + len(a), b_at + len(b)
            links = np.stack([np.array(a, pair.packed)[a_marks], np.array(b, pair.packed)[b_marks]], 1)
            text = group_text(a, b, a_marks.tolist(), b_marks.tolist())
            columns.append((len(a), len(b), len(links), links.tobytes(), hashlib.sha256(text.encode()).hexdigest() if a else ""))
        return [pa.array(values, kind) for values, kind in zip(zip(*columns), (*[pa.int64()] * 3, pa.binary(), pa.string()))]

    return add_columns(docs.select("doc_id", "text"), aligned,
                       "n_a long, n_b long, n_groups long, links binary, groups_sha256 string", ["doc_id"], at_once=64)


def read_links(rows: pa.RecordBatch, pair: Pair) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked tokens of a and b in all rows, and whether they are twins.

    Twins that end together also start together, so they are a group of their own.
    """
    links = np.frombuffer(b"".join(rows["links"].to_pylist()), pair.packed).reshape(-1, 2).astype(np.int64)
    return links[:, 0], links[:, 1], pair.twin[links[:, 0]] == links[:, 1]


def count_links(alignment: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How often each pair of tokens is linked: a, b, n, twin (same bytes), best (no token of a has b more often)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        twins = np.zeros(len(pair.twin), np.int64)
        for batch in batches:
            others = []
            for at in range(0, len(batch), 256):
                a, b, exact = read_links(batch.slice(at, 256), pair)
                twins += np.bincount(a[exact], minlength=len(twins))
                others.append(a[~exact] << 32 | b[~exact])
            pairs, n = np.unique(np.concatenate(others or [np.zeros(0, np.int64)]), return_counts=True)
            yield table(pairs >> 32, pairs & 0xFFFFFFFF, n, np.zeros(len(n), bool))
        a = np.flatnonzero(twins)
        yield table(a, pair.twin[a], twins[a], np.ones(len(a), bool))

    def table(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n", "twin"])

    counts = (alignment.select("links").mapInArrow(count, "a long, b long, n long, twin boolean")
              .groupBy("a", "b", "twin").agg(F.sum("n").alias("n")))
    # A token of b has at most as many rows here as a has tokens.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def score_links(alignment: DataFrame, counts: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How usual the links of each aligned text are, by ``counts`` from ``count_links``.

    Returns the columns of ``align`` but for the links, and n_best (links that are their b token's most
    frequent) and count_sum (the counts of all links). Twins are looked up in vectors as long as the
    vocabulary; other pairs are joined with the counts.
    """
    twins = counts.where("twin").select("a", "n", "best").toPandas()  # at most one row for each token of a

    def vector(column: str) -> np.ndarray:
        out = np.zeros(int(twins["a"].max()) + 1 if len(twins) else 1, np.int64)
        out[twins["a"].to_numpy(np.int64)] = twins[column].astype(np.int64)
        return out

    n, best = vector("n"), vector("best")

    def look_up(rows: pa.RecordBatch) -> list[pa.Array]:
        a, b, exact = read_links(rows, tokenizer_pair(a_file, b_file))
        n_groups = rows["n_groups"].to_pylist()
        text_of, ends = np.repeat(np.arange(len(rows)), n_groups), np.cumsum([0, *n_groups])

        def sums(of: np.ndarray) -> pa.Array:
            running = np.zeros(len(a) + 1, np.int64)
            running[1:][exact] = of[a[exact]]
            return pa.array(np.diff(np.cumsum(running)[ends]))

        pairs, times = np.unique(np.stack([text_of[~exact], a[~exact], b[~exact]], 1), axis=0, return_counts=True)
        others = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 2]), pa.array(times)], ["a", "b", "times"]))
        return [sums(best), sums(n), others]

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    rows = add_columns(alignment.select(*kept, "links"), look_up,
                       "n_best long, count_sum long, others array<struct<a:long,b:long,times:long>>", kept)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    others = (join_spread(rows.select("row", F.inline("others")), counts.where("NOT twin").drop("twin"), ["a", "b"])
              .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                  F.sum(F.col("n") * F.col("times")).alias("more")))
    return rows.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
