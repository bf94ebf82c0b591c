"""Byte-level BPE as a tree: halves are encoded on their own and joined where they meet.

Token lists of neighbouring bytes form a monoid. Two tokens fit if encoding their joined bytes
gives the same two tokens again. A list in which all neighbours fit is the encoding of its bytes:
no merge ever crosses a border between two tokens that fit, whatever stands around them. So a
join only re-encodes a window around the border, which grows until the tokens at its edges fit
their neighbours; all tokens outside are final. Decoding joins bytes up the same tree.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from roadlake.llm.common import add_columns

# How the vocabulary's texts are split into pieces, which are encoded separately.
SPLIT = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# No piece goes on from a character that isn't white space to white space.
BORDER = regex.compile(r"(?<=\S)\s")
LEAF_CHARACTERS = 1 << 16  # texts up to this length are split into pieces at once
LEAF_BYTES = 32            # pieces up to this length are merged at once
LEAF_IDS = 1 << 18         # ids of up to this many bytes are decoded at once
REMEMBERED = 1 << 18       # so many pieces are remembered before a worker starts afresh
LONG = 1 << 10             # longer pieces aren't remembered, nor halves beyond a sixteenth of it


class TreeEncoder:
    """Encodes texts to ids by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {b: i.to_bytes(4, "little") for b, i in ranks.items()}
        self.known: dict[str, bytes] = {}
        self.known_half = lru_cache(1 << 14)(self.tree)
        self.window = lru_cache(1 << 14)(self.merge)
        self.fit = lru_cache(1 << 16)(lambda a, b: self.merge(a + b) == [a, b])

    def merge(self, piece: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, the leftmost first, until none are in the vocabulary."""
        rank, none = self.ranks.get, 1 << 32
        cuts = list(range(len(piece) + 1))
        pairs = [rank(piece[i:i + 2], none) for i in cuts[:-2]]
        while pairs and (least := min(pairs)) != none:
            i = pairs.index(least)
            del pairs[i], cuts[i + 1]
            if i:
                pairs[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], none)
            if i < len(pairs):
                pairs[i] = rank(piece[cuts[i]:cuts[i + 2]], none)
        return [piece[a:b] for a, b in zip(cuts, cuts[1:])]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbouring stretches, from the tokens of each."""
        if self.fit(left[-1], right[0]):
            return left + right
        out = left[:]
        for i, token in enumerate(right):
            if out and self.fit(out[-1], token):
                return out + right[i:]
            window, taken = [token], 1
            while out and not self.fit(out[-1], window[0]):
                window = self.window(b"".join(out[-taken:] + window))
                del out[-taken:]
                taken *= 2
            out += window
        return out

    def tree(self, piece: bytes) -> list[bytes]:
        """The tokens of a piece: those of its halves, joined."""
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        encode = self.known_half if half <= LONG // 16 else self.tree
        return self.join(encode(piece[:half]), encode(piece[half:]))

    def piece(self, piece: str) -> bytes:
        """The packed ids of a piece, which is one token if the vocabulary has it."""
        data = piece.encode()
        return self.packed[data] if data in self.packed else b"".join(map(self.packed.__getitem__, self.tree(data)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers.

        Halves of a long text meet at a border between pieces, where nothing can change.
        """
        if len(text) > LEAF_CHARACTERS and (border := BORDER.search(text, len(text) // 2)):
            return self.encode(text[:border.start()]) + self.encode(text[border.start():])
        pieces = SPLIT.findall(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self.piece(piece)
        ids = b"".join(map(self.known.__getitem__, pieces))
        if len(text) > LONG:
            for piece in pieces:
                if len(piece) > LONG:
                    self.known.pop(piece, None)
        return ids


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for: those of both halves, joined."""
    if len(ids) > LEAF_IDS:
        half = len(ids) // 8 * 4
        return decode_ids(ids[:half], tokens) + decode_ids(ids[half:], tokens)
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The vocabulary of a rank file, which holds a token in base64 and its rank in each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def encoder(ranks_file: str) -> TreeEncoder:
    """The encoder of a vocabulary, which a Python worker loads once."""
    return TreeEncoder(read_ranks(ranks_file))


@lru_cache(2)
def token_table(ranks_file: str) -> dict[int, bytes]:
    """The bytes of each id."""
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode each document's whole ``text``: doc_id, n_tokens and ids (little-endian unsigned 32-bit numbers).

    Special tokens' names are plain text. A null or empty text has no tokens. Every row gives one,
    repeated ones and those without a doc_id too; other columns aren't read.
    """
    def ids(rows: pa.RecordBatch) -> list[pa.Array]:
        tree = encoder(ranks_file)
        packed = [tree.encode(text.as_py() or "") for text in rows["text"]]
        return [pa.array([len(i) // 4 for i in packed], pa.int64()), pa.array(packed, pa.binary())]

    return add_columns(docs.select("doc_id", "text"), ids, "n_tokens long, ids binary", ["doc_id"])


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``data``, the bytes that packed ``ids`` stand for: a document's text in UTF-8.

    Null ids have no bytes. An id that isn't in the vocabulary fails.
    """
    def data(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([decode_ids(ids.as_py() or b"", token_table(ranks_file)) for ids in rows["ids"]], pa.binary())]

    return add_columns(encoded, data, "data binary", encoded.columns)
