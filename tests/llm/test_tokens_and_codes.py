"""Token encoding, alignment of tokenizers and vector codes, against the tokenizers' libraries and plain Python."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadlake.llm import bpe, queries, token_alignment, vector_codes

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BIG = 2 ** 60 + 1
# Made up to meet runs, several scripts, odd characters and the names of special tokens.
TEXTS = [None, "", " ", "It's 42 o'clock,\n\n  we'll see... ", "naïve café – 東京タワー 🚀🚀", "<|endoftext|> <s> <0x41> ▁x",
         "tab\tand\x1cfile\x00nul", "same text", "same text", "ﬁ ① Å", "a" * 3000, "  \n" * 2000, "-=" * 1500, "ha" * 999 + "!",
         "word " * 20_000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts=TEXTS, ids=None):
    ids = ids or [None, *(BIG + i for i in range(1, len(texts)))]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)],
                                 "doc_id long, text string, a_ids int, row string").coalesce(2)


@pytest.fixture(scope="module")
def tree():
    return bpe.encoder(path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(tree):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=tree.ranks, special_tokens={})


def test_random_texts_encode_as_the_library_does(tree, library):
    rng, tokens = random.Random(5), list(tree.ranks)
    for _ in range(1500):
        text = b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 40))).decode("utf-8", "ignore")
        text += rng.choice(["", "a", "-", " ", "=-", "é"]) * rng.randint(0, 200)
        ids = tree.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode_ids(ids, bpe.token_table(path("byte_bpe_50k.tiktoken"))) == text.encode()


def test_halves_join_to_the_tokens_of_the_whole(tree):
    rng, tokens = random.Random(6), [t for t in tree.ranks if len(t) > 1]
    for _ in range(1500):
        piece = b"".join(rng.choice(tokens) for _ in range(rng.randint(2, 12)))
        cut = rng.randint(1, len(piece) - 1)
        assert tree.join(tree.merge(piece[:cut]), tree.merge(piece[cut:])) == tree.merge(piece)


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 999_999 + "x", "a" * 1_000_000, "ab" * 300_000])
def test_pieces_of_a_million_characters_are_encoded_in_seconds(tree, text):
    assert bpe.decode_ids(tree.encode(text), bpe.token_table(path("byte_bpe_50k.tiktoken"))) == text.encode()


def test_documents_keep_their_ids_and_give_whole_tokens(spark, library):
    rows = bpe.decode(bpe.encode(documents(spark), path("byte_bpe_50k.tiktoken")), path("byte_bpe_50k.tiktoken")).collect()
    assert [r["doc_id"] for r in rows] == [None, *(BIG + i for i in range(1, len(TEXTS)))]
    for row, text in zip(rows, TEXTS):
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert (row["n_tokens"], bytes(row["data"])) == (len(row["ids"]) // 4, (text or "").encode())


def write(spark, tmp_path, name, df):
    df.write.parquet(f"{tmp_path}/{name}.parquet")


def test_alignment_equals_a_plain_count(spark, tmp_path):
    texts = TEXTS + ["The quick brown fox, 1234 times; naïve.", "the quick brown foxes", "fox"] * 3
    write(spark, tmp_path, "documents", documents(spark, texts, list(range(len(texts)))))
    a, b = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    pair = token_alignment.tokenizer_pair(path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    a_bytes = {i: data for data, i in pair.a.ranks.items()}

    expected, counts = [], Counter()
    for text in texts:
        data, groups, linked = f" {text}".encode(), [], []
        x, y = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(a_bytes[i] for i in x) == b"".join(pair.b_bytes[i] for i in y) == data and text:
            at_a = at_b = 0
            group = ([], [])
            x, y = list(x), list(y)
            n = len(x), len(y)
            while x or y:
                if at_a <= at_b:
                    at_a += len(a_bytes[x[0]])
                    group[0].append(x.pop(0))
                else:
                    at_b += len(pair.b_bytes[y[0]])
                    group[1].append(y.pop(0))
                if at_a == at_b:
                    groups.append("|".join(",".join(map(str, side)) for side in group))
                    linked.append((group[0][-1], group[1][-1]))
                    group = ([], [])
        else:
            n = 0, 0
        counts.update(linked)
        expected.append((*n, groups, linked))
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)

    rows = sorted(queries.align_tokenizers(spark, str(tmp_path)).collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts)
    for row, (n_a, n_b, groups, linked) in zip(rows, expected):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(row)[1:] == (n_a, n_b, len(groups), len(groups), sum(counts[p] == top[p[1]] for p in linked),
                                  sum(counts[p] for p in linked), digest)
    assert any(r["n_a"] == 0 for r in rows[2:]) and any(r["n_groups"] < min(r["n_a"], r["n_b"]) for r in rows)


def codes_in_plain_python(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign(p):
        return [min((sum((x - y) ** 2 for x, y in zip(c[p], e)), i) for i, e in enumerate(books[p])) for c in cut]

    for _ in range(rounds):
        for p in range(parts):
            found = assign(p)
            for i in range(len(books[p])):
                if mine := [c[p] for c, (_, j) in zip(cut, found) if j == i]:
                    books[p][i] = [sum(xs) // len(mine) for xs in zip(*mine)]
    found = [assign(p) for p in range(parts)]
    errors = [sum(f[i][0] for f in found) for i in range(len(kept))]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {k: ("".join(f"{f[i][1]:02x}" for f in found), errors[i], by_label[label], digest)
            for i, (k, _, label) in enumerate(kept)}


def test_vector_codes_equal_plain_python(spark, tmp_path):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        v = [rng.choice([-0.5, 0.25, 0.5]) if i % 3 else rng.gauss(0, 1) for _ in range(16)]  # many ties
        rows.append((BIG + 7 * i, [float(np.float32(x)) for x in v], rng.choice([None, 1, 1, 1, 2])))
    odd = [None, [0.1] * 15 + [None], [float("nan")] * 16, [0.1] * 15 + [float("inf")]]
    rows += [(i, v, 1) for i, v in enumerate(odd)] + [(BIG - 1, [0.0] * 16, None), (BIG + 1, rows[0][1], None)]
    write(spark, tmp_path, "embeddings", spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3))
    found = {r["vec_id"]: tuple(r)[1:] for r in queries.compress_embeddings(spark, str(tmp_path)).collect()}
    assert found == codes_in_plain_python(rows)


def test_vectors_of_other_lengths_have_no_code_and_empty_tables_no_entries(spark):
    schema = "vec_id long, embedding array<float>, error string"
    rows = [(None, [1.0] * 8, "x"), (1, [1.0] * 16, "x"), (2, [], "x"), (3, [2.0] * 8, "x")]
    codes, _ = vector_codes.compress(spark.createDataFrame(rows, schema))
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == {
        None: ("00" * 8, 0), 1: (None, None), 2: (None, None), 3: ("01" * 8, 0)}
    codes, books = vector_codes.compress(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.entries.size == 0


def test_empty_tables_give_no_rows(spark, tmp_path):
    write(spark, tmp_path, "documents", documents(spark, [], []))
    write(spark, tmp_path, "embeddings", spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    for query in (queries.encode_documents, queries.align_tokenizers, queries.compress_embeddings):
        assert query(spark, str(tmp_path)).collect() == []
