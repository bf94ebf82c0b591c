"""Find benchmark passages in training documents with a positional inverted index.

The index lies in segments, one for each few megabytes of text, and lists where each word stands.
A passage is found by intersecting the lists of its words, shifted by their place in the passage,
from the rarest word on. With some slack, the words may stand a little further apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.common import exact, numbered

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")  # of text whose A-Z are in lower case, in UTF-8
SEGMENT = 4 << 20                           # characters of text in a segment, or one longer text
PASSAGES = 1 << 22                          # benchmark words that are sought at a time

Step = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
SEGMENT_SCHEMA = ("doc_ids array<string>, lengths array<long>, terms array<binary>, starts binary, places binary, "
                  "hits binary, items array<struct<doc:int,item:string>>")


def words(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").encode("utf-8", "replace").lower())


def index_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index whole texts: a row per segment.

    ``doc_ids`` and ``lengths`` (in words) list its documents, ``terms`` its words, and ``places`` the
    words' positions (int32, counted through the segment), of which term i has those from
    ``starts[i]`` to ``starts[i + 1]``.
    """
    def segment(rows: list[tuple[str | None, list[bytes]]]) -> pd.DataFrame:
        lengths = np.array([len(w) for _, w in rows])
        column = pa.array([w for _, ws in rows for w in ws], pa.binary()).dictionary_encode()
        term = column.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(term, kind="stable")
        at = np.arange(len(term))
        starts = np.searchsorted(term[order], np.arange(len(column.dictionary) + 1))
        return pd.DataFrame({
            "doc_ids": [[d for d, _ in rows]], "lengths": [lengths],
            "terms": [column.dictionary.to_pylist()], "starts": [starts.astype(np.int32).tobytes()],
            "places": [at[order].astype(np.int32).tobytes()],
            "hits": [np.packbits(np.zeros(len(term), bool)).tobytes()], "items": [[]]})

    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            held.append((doc_id, words(text)))
            size += len(text or "")
            if size >= SEGMENT:
                yield segment(held)
                held, size = [], 0
    if held:
        yield segment(held)


def passages(benchmark: DataFrame, width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[str | None]]]:
    """The windows of ``width`` words of each item, in portions of bounded size.

    Yields the distinct words, the windows (a row of word numbers each, -1 beyond the end of an item
    that is shorter), and the items' places and names.
    """
    def portion() -> tuple:
        column = pa.array([w for _, ws in held for w in ws], pa.binary()).dictionary_encode()
        number, at, windows, owner = column.indices.to_numpy(zero_copy_only=False), 0, [], []
        for i, (_, ws) in enumerate(held):
            own = number[at:at + len(ws)]
            at += len(ws)
            if len(own) < width:
                own = np.r_[own, np.full(width - len(own), -1)]
            windows.append(np.lib.stride_tricks.sliding_window_view(own, width))
            owner.append(np.full(len(windows[-1]), i))
        return column.dictionary, np.concatenate(windows), np.concatenate(owner), [name for name, _ in held]

    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if found := words(row[1]):
            held.append((row[0], found))
            size += len(found)
            if size >= PASSAGES:
                yield portion()
                held, size = [], 0
    if held:
        yield portion()


def seeker(portion: Broadcast, slack: int) -> Step:
    """A step that marks in an index which of its words belong to the portion's windows, and which items were met."""
    def seek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, windows, owner, names = portion.value
        for batch in batches:
            for row in batch.to_dict("records"):
                yield pd.DataFrame([seek_segment(row, known, windows, owner, names, slack)])

    return seek


def seek_segment(row: dict, known: pa.Array, windows: np.ndarray, owner: np.ndarray, names: list, slack: int) -> dict:
    starts, places = np.frombuffer(row["starts"], np.int32), np.frombuffer(row["places"], np.int32)
    lengths = np.asarray(row["lengths"])
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    # The number of each benchmark word in this segment; windows with an unknown word can't occur.
    term = pc.index_in(known, pa.array(row["terms"], pa.binary())).fill_null(-1).to_numpy(zero_copy_only=False)
    term = term.astype(np.int64)
    asked = np.where(windows >= 0, term[windows], -2)
    there = np.flatnonzero((asked != -1).all(1))
    if not len(there):
        return row
    asked = asked[there]
    counts = np.where(asked >= 0, np.diff(starts)[asked], np.iinfo(np.int32).max)
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    hits = np.unpackbits(np.frombuffer(row["hits"], np.uint8), count=total).astype(bool)
    keys = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * (total + 1) + places  # sorted by term and place
    met = []
    n_rarest = counts.min(1)
    for part in np.split(np.arange(len(there)), np.flatnonzero(np.diff(np.cumsum(n_rarest) >> 22)) + 1):
        # Every place of each window's rarest word gives a start of the window.
        n = n_rarest[part]
        window = np.repeat(part, n)
        rarest = by_rarity[window, 0]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = places[starts[asked[window, rarest]] + nth] - rarest
        first, last = start + rarest, start + rarest
        for k in range(1, windows.shape[1]):
            offset = by_rarity[window, k]
            word = asked[window, offset]
            at = np.searchsorted(keys, word * (total + 1) + np.maximum(start + offset - slack, 0))
            place = keys[np.minimum(at, len(keys) - 1)] - word * (total + 1)
            beyond = word < 0  # the item has no more words
            ok = beyond | ((at < len(keys)) & (place >= 0) & (place <= start + offset + slack) & (start + offset >= -slack))
            first = np.where(beyond, first, np.minimum(first, place))[ok]
            last = np.where(beyond, last, np.maximum(last, place))[ok]
            window, start = window[ok], start[ok]
        # A passage lies within one document.
        doc = np.searchsorted(ends, first, "right")
        ok = (doc == np.searchsorted(ends, last, "right")) if len(doc) else np.zeros(0, bool)
        edges = np.bincount(first[ok], minlength=total + 1) - np.bincount(last[ok] + 1, minlength=total + 1)
        hits |= np.cumsum(edges)[:total] > 0
        met.append(np.unique(doc[ok] * len(names) + owner[there[window[ok]]]))
    met = np.unique(np.concatenate(met))
    items = [{"doc": int(x) // len(names), "item": names[int(x) % len(names)]} for x in met]
    return row | {"hits": np.packbits(hits).tobytes(), "items": [*row["items"], *items]}


def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn segments into a row per document."""
    for batch in batches:
        for row in batch.to_dict("records"):
            lengths = np.asarray(row["lengths"])
            hits = np.unpackbits(np.frombuffer(row["hits"], np.uint8), count=int(lengths.sum()))
            items: dict[int, set[str]] = {}
            for x in row["items"]:
                if x["item"] is not None:
                    items.setdefault(x["doc"], set()).add(x["item"])
            out, at = [], 0
            for i, n in enumerate(lengths):
                own = hits[at:at + n]
                at += n
                edges = np.flatnonzero(np.diff(np.r_[0, own, 0])) if own.any() else []
                out.append((n, int(own.sum()), sorted(items.get(i, ())),
                            [{"first": int(a), "n": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]))
            frame = pd.DataFrame(out, columns=["n_words", "n_hit", "items", "spans"])
            frame.insert(0, "doc_id", row["doc_ids"])
            yield frame


def chained(steps: list[Step]) -> Step:
    """All steps in one Python worker, each taking what the one before yields."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Find passages of ``width`` consecutive words of ``benchmark`` (item_id, text) in documents.

    A shorter item is one passage; an item without words is none. With ``slack``, each word may stand
    up to so many places from where the passage has it. Returns per row of ``docs``: doc_id, n_words,
    n_hit (words within passages), items (sorted names of the items met; one without item_id has no
    name and isn't listed) and spans (first word and number of words of each stretch of hits). A null
    text has no words. Repeated rows give repeated results. Other columns aren't read.
    """
    context = docs.sparkSession.sparkContext
    seekers = [seeker(context.broadcast(portion), slack) for portion in passages(benchmark, width)]
    # A worker holds one portion of the benchmark; only a very large benchmark has more.
    rows, steps = docs.select(exact("doc_id"), "text"), [index_texts, *seekers[:1]]
    for seek in seekers[1:]:
        rows, steps = rows.mapInPandas(chained(steps), SEGMENT_SCHEMA), [seek]
    return numbered(rows.mapInPandas(chained([*steps, report]), "doc_id string, n_words long, n_hit long, items array<string>, "
                                                                "spans array<struct<first:int,n:int>>"), "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark, with all columns."""
    row_id = F.xxhash64("doc_id", "text")
    found = find_passages(docs.select(row_id.alias("doc_id"), "text"), benchmark, width, slack)
    met = found.where("n_hit > 0").select(F.col("doc_id").alias("_row_id"))
    rows = docs.select(F.struct("*").alias("row"), row_id.alias("_row_id"))
    return rows.join(met, "_row_id", "left_anti").select("row.*")
