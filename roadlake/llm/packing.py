"""Pack tokenized documents into training sequences of fixed length, best fit first.

The plan comes from a histogram of lengths: as many numbers as a sequence has tokens, whatever
the size of the corpus. Documents then take the planned slots by their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from roadlake.llm.bpe import TreeEncoder
from roadlake.llm.common import exact, numbered, stored

# How byte-level BPE tokenizers split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The bytes that such a vocabulary shows as themselves; the others follow as characters from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]

LONG_SPACE = 50_000


class ByteTokenizer:
    """Token ids of texts, from the file of a byte-level BPE tokenizer.

    Where the vocabulary lists its merges in order, which such files do, tiktoken finds the same ids
    as tokenizers in a fraction of the time. Texts that hold a special token go to tokenizers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.plain = Tokenizer.from_file(path)
        self.special = [t.content for t in self.plain.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        hidden = [b for b in range(256) if b not in SHOWN]
        bytes_of = {chr(b): b for b in SHOWN} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = {w: i for w, i in model["vocab"].items() if w not in self.special}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} isn't a byte-level BPE vocabulary in the order of its merges")
        self.ranks = {bytes(bytes_of[c] for c in w): i for w, i in vocabulary.items()}
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(t in text for t in self.special):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> list[int]:
        """The ids of a text in which names of special tokens mean nothing.

        tiktoken's search fails on white space of about a million characters, so texts with long
        runs of it go to an encoder that takes any length and finds the same ids.
        """
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return np.frombuffer(TreeEncoder(self.ranks).encode(text), "<u4").tolist()
        return self.fast.encode_ordinary(text)


@lru_cache(1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer, which a Python worker loads once."""
    return ByteTokenizer(path)


def cut(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts and cut those that are longer than a sequence.

    Returns per piece: doc_id, piece (from 0), start (its document's ids before it), length
    and ids_crc32. Each document ends with ``end_id``; a null text is empty. All pieces
    but the first hold ``size`` ids.
    """
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoder.encode(text or ""), end_id], "<u4")
                n = len(ids)
                at = [0, *range(n % size or size, n + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(at, at[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return numbered(docs.select(exact("doc_id"), "text").mapInPandas(
        tokenize, "doc_id string, piece int, start long, length long, ids_crc32 long"), "doc_id")


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences of ``size`` with ``counts`` pieces by length, longest first, best fit first.

    Works on groups of sequences with equal contents. Returns runs of slots: length, rank of the
    first piece, number of pieces, first sequence, offset. The pieces of a run, in order of their
    rank, lie at that offset in consecutive sequences.
    """
    runs, used = [], 0
    room: list[tuple[int, int, int]] = []  # groups with room left: room, first sequence, sequences

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(room, (length, -1, -1))
            if at == len(room):
                fresh = -(-left // (size // length))
                insort(room, (size, used, fresh))
                used += fresh
                continue
            free, first, n = room.pop(at)
            here = min(n, -(-left // (free // length)))
            if here < n:
                insort(room, (free, first + here, n - here))
            # Each sequence takes as many of these pieces as fit; the last ones may lack some.
            for k in range(free // length):
                taken = min(here, left)
                if taken < here and free - k * length:
                    insort(room, (free - k * length, first + taken, here - taken))
                if not taken:
                    here = 0
                    break
                runs.append((length, rank, taken, first, size - free + k * length))
                rank, left, here = rank + taken, left - taken, taken
            if here and free % length:
                insort(room, (free % length, first, here))
    return runs


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
         rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as best fit finds.

    Returns per piece: doc_id, piece, start, length, ids_crc32 (of its ids, as unsigned 32-bit
    little-endian numbers), sequence_id and offset (its place in the sequence, without gaps). A
    null or empty text is a document of one token. Repeated rows are packed each. Other columns of
    ``docs`` aren't read. A length that many pieces share is ranked in parts of about
    ``rows_per_bucket``.
    """
    spark = docs.sparkSession
    pieces = stored(cut(docs, tokenizer, size, end_id))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(plan(histogram, size), "length long, first_rank long, n long, first_sequence long, "
                                                        "offset long").coalesce(1)
    buckets = 16 + sum(histogram.values()) // rows_per_bucket
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    counts = pieces.groupBy("length", "bucket").count()
    by_length = Window.partitionBy("length").orderBy("bucket")
    before = counts.select("length", "bucket", (F.sum("count").over(by_length) - F.col("count")).alias("before"))
    in_bucket = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(in_bucket) - 1).join(before, ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    # The plan is small for any corpus: its runs grow with the number of different lengths only.
    slots = runs.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first_rank", "n", "first_sequence", "offset"))).alias("runs"))
    run = F.filter("runs", lambda r: (r["first_rank"] <= F.col("rank")) & (F.col("rank") < r["first_rank"] + r["n"]))[0]
    return (ranked.join(F.broadcast(slots), "length").withColumn("run", run)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("run.first_sequence") + F.col("rank") - F.col("run.first_rank")).alias("sequence_id"),
                    F.col("run.offset").alias("offset")))
