"""Operators on documents, on small rows made up for the tests, against plain Python."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadlake.operators.components import components
from roadlake.llm import decontamination, license_scan, minhash, packing, quality, toxicity

SCHEMA = "doc_id long, text string, score string, component string, row_id string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts, ids=None):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, t, "s", "c", "r") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Random texts, near and exact copies of them, and odd ones."""
    rng = random.Random(3)
    out = [None, "", " \n", "one", "one", "Two words", "two\twords", "É é", "x " * 5000]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randint(5, 200))]
        out.append(" ".join(base))
        for _ in range(6):
            copy = [w if rng.random() > 0.01 * rng.randint(0, 4) else "changed" for w in base]
            out.append("  ".join(copy).upper())
    return out


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    found = {r["doc_id"]: r for r in minhash.near_duplicates(table(spark, texts)).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(low))
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    kept = minhash.drop_near_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "score", "component", "row_id"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, r in enumerate(low) if i == r]


def test_repeated_rows_of_one_document_leave_one(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", "quite another text", "a b c d e f", None], [7, 7, 7, None, None])
    rows = minhash.drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, rows))) == ["(7, 'a b c d e f')", "(7, 'quite another text')", "(None, None)"]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared in (0.3, 0.6, 0.9):
        errors = []
        for _ in range(60):
            items = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
            n = int(400 * shared)
            a, b = items[:(400 + n) // 2], items[(400 - n) // 2:]
            errors.append((minhash.signature(a) == minhash.signature(b)).mean() - n / 400)
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


@pytest.mark.parametrize("slack", [0, 1])
def test_passages_equal_a_plain_search(spark, slack):
    rng = random.Random(5)
    common = WORDS[:30]
    items = [" ".join(rng.choice(common) for _ in range(n)) for n in (3, 9, 10, 14, 30)] + ["", None, "..."]
    docs = [None, "", "x"]
    for item in items[:5] * 4:
        words = item.split()
        cut = words[rng.randint(0, len(words) // 2):]
        docs.append(" ".join(rng.choices(common, k=20)) + ", " + "-".join(cut).upper() + "! " + " ".join(rng.choices(common, k=9)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_passages(table(spark, docs), benchmark, slack=slack).collect()
    assert len(rows) == len(docs)
    for row in rows:
        words, hits, met = decontamination.words(docs[row["doc_id"]]), set(), set()
        for name, item in enumerate(items):
            own = decontamination.words(item)
            for i in range(max(1, len(own) - 9) if own else 0):
                window = own[i:i + 10]
                for at in range(len(words)):
                    if words[at:at + len(window)] == window:
                        hits |= set(range(at, at + len(window)))
                        met.add(str(name))
        if slack:  # what stands exactly in place is found with slack too
            assert row["n_hit"] >= len(hits) and met <= set(row["items"])
        else:
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hits), sorted(met))
            assert sum(s["n"] for s in row["spans"]) == len(hits)


def test_slack_finds_a_passage_with_a_word_between(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = table(spark, [item.replace("epsilon", "epsilon extra")])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.find_passages(docs, benchmark).first()["n_hit"] == 0
    assert decontamination.find_passages(docs, benchmark, slack=1).first()["n_hit"] == 11
    assert decontamination.drop_contaminated(docs, benchmark, slack=1).isEmpty()


def test_packing_is_an_exact_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(table(spark, [*texts, "<|endoftext|>"]), path, size=64, rows_per_bucket=50).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 64
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1
    for i, text in enumerate([*texts, "<|endoftext|>"]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["length"] for r in own[1:]] == [64] * (len(own) - 1)
        assert sum(r["length"] for r in own) == len(ids)
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]]) == r["ids_crc32"] for r in own)


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 40): rng.randint(1, 60) for _ in range(rng.randint(1, 15))}
        slots, taken = set(), {}
        for length, rank, n, first, offset in packing.plan(counts, 40):
            for i in range(n):
                taken.setdefault(length, []).append(rank + i)
                places = {(first + i, offset + k) for k in range(length)}
                assert not places & slots and offset + length <= 40
                slots |= places
        assert {k: sorted(v) for k, v in taken.items()} == {k: list(range(n)) for k, n in counts.items()}


@pytest.mark.parametrize("percent", [50, 80])
def test_near_duplicates_at_lower_limits(spark, percent):
    words = [f"w{i}" for i in range(60 * 200)]
    texts, shared = [], -(-2 * percent * 96 // (100 + percent))  # of 96 shingles each, just enough are shared
    for i in range(0, len(words), 200):
        texts += [" ".join(words[i:i + 100]), " ".join(words[i:i + shared + 4] + words[i + 100:i + 196 - shared])]
    found = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(table(spark, texts), percent).collect()}
    assert [found[i] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:100]), " ".join(words[:91] + words[100:109])]  # 87 of 105 shingles: 0.83
    assert corpus_pipeline.drop_near_copies(spark, table(spark, texts), "").count() == 1


def test_licenses(spark):
    docs = ["Released under the MIT License.", None, "", "mit, license? MIT-license", "plain text with a license to fish",
            "SPDX-License-Identifier: Apache-2.0", "Licensed under the Apache License, Version 2.0. GNU General Public License v3"]
    rows = {r["doc_id"]: r for r in license_scan.scan(table(spark, docs)).collect()}
    assert [(rows[i]["n_base"], rows[i]["first_word"], rows[i]["last_word"], rows[i]["labels"]) for i in range(7)] == [
        (1, 3, 3, "mit"), (0, None, None, ""), (0, None, None, ""), (2, 0, 2, "mit"), (0, None, None, ""),
        (0, None, None, "apache-2.0"), (2, 3, 9, "apache,apache-2.0,gpl,gpl-3.0")]
    assert len(rows[6]["detections"]) == 2  # "apache license version 2 0" lies within the longer notice
    assert len(license_scan.signature_rules()) > 200


def test_licenses_without_version_or_name(spark):
    notices = {
        "This tool is licensed under the GPL.": "gpl", "LGPL": "lgpl", "It comes with a BSD license": "bsd", "Released under GPLv3": "gpl-3.0",
        "GNU Lesser General Public License, version 2": "gpl,lgpl", "the Apache License, Version 2.0": "apache,apache-2.0",
        "BSD 3-clause license": "bsd-3-clause", "under a Creative Commons license": "cc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "Altered source versions must be plainly marked as such": "zlib", "waived all copyright and related or neighboring rights": "cc0-1.0",
        "designed to take away your freedom to share and change it": "gpl", "for any purpose with or without fee": "", "We gave permission to use the software": ""}
    rows = {r["doc_id"]: r["labels"] for r in license_scan.scan(table(spark, list(notices))).collect()}
    assert [rows[i] for i in range(len(notices))] == list(notices.values())


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    x = np.abs(rng.normal(size=(1000, 12))) * (rng.random((1000, 12)) < 0.3)
    x = x[x.any(1)]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    x = x[np.argsort(x.argmax(1), kind="stable")]
    largest = np.array([x[i:i + toxicity.BLOCK].max(0) for i in range(0, len(x), toxicity.BLOCK)]).T
    index = toxicity.Index({}, np.ones(12), x, largest, np.ones(len(x)), np.ones(len(x)), np.arange(len(x)), 0.0)
    for _ in range(50):
        at = np.sort(rng.choice(12, 3, replace=False))
        weights = rng.random(3) + 0.1
        weights /= np.linalg.norm(weights)
        _, cosines = index.nearest(at, weights, 10)
        assert np.allclose(cosines, np.sort(x[:, at] @ weights)[::-1][:10], atol=1e-5)


def test_classifiers_on_held_out_texts(spark):
    """Invented insults and shouting stand for toxic and poor texts."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(40)]
        toxic, poor = i % 5 == 0, i % 4 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["zounds", "blighter", "scoundrel"])
        rows.append((i, " ".join(words).upper() + "!!!" if poor else " ".join(words), int(toxic), int(not poor)))
    known = spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int, quality int")
    docs = table(spark, [r[1] for r in rows[400:]] + [None, "", "12 34"])
    judged = toxicity.score(docs, toxicity.fit(known.withColumnRenamed("toxic", "label"))).collect()
    assert all(r["predicted"] == (rows[400 + r["doc_id"]][2] if r["doc_id"] < 200 else 0) for r in judged)
    assert all(0 <= r["score"] <= 1 for r in judged) and any(r["evidence"] for r in judged)
    judged = quality.score(docs, quality.fit(known.withColumnRenamed("quality", "label"))).collect()
    assert all(r["predicted"] == rows[400 + r["doc_id"]][3] for r in judged if r["doc_id"] < 200)


def test_empty_tables(spark):
    docs, nothing = table(spark, ["x"]).limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = docs.selectExpr("doc_id", "text", "1 AS label")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for found in (minhash.near_duplicates(docs), minhash.drop_near_duplicates(docs), license_scan.scan(docs),
                  decontamination.find_passages(docs, nothing), packing.pack(docs, path),
                  toxicity.score(docs, toxicity.fit(labels)), quality.score(docs, quality.fit(labels))):
        assert found.isEmpty()
    one = table(spark, ["some text"])
    assert decontamination.find_passages(one, nothing).first()["n_hit"] == 0
    assert toxicity.score(one, toxicity.fit(labels)).first()["score"] == 0.5
    assert quality.score(one, quality.fit(labels)).first()["score"] == 0.5


def test_long_white_space_is_packed_with_the_ids_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 1_000_000, "a\n" + "\n" * 1_000_000 + "b"]
    plain = Tokenizer.from_file(path)
    for text in texts:
        assert packing.byte_tokenizer(path).encode(text) == plain.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(table(spark, texts), path).groupBy("doc_id").agg({"length": "sum"}).collect()
    assert {r[0]: r[1] for r in pieces} == {i: len(plain.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_half_a_megabyte_of_notices_is_scanned_whole(spark):
    text = "Released under the MIT license and Apache license 2.0. " * 10_000
    row = license_scan.scan(table(spark, [text])).first()
    assert (row["n_base"], row["labels"], len(row["detections"])) == (20_000, "apache,apache-2.0,mit", 20_000)
    ends = [d["end"] for d in row["detections"]]
    assert ends == sorted(ends)


def test_large_document_numbers_stay_exact_beside_nulls(spark):
    big, words = 2 ** 60, " ".join(WORDS[:40])
    docs = table(spark, [words, words + " more", "alone"], [big + 1, big + 3, None]).coalesce(1)
    assert {(r["doc_id"], r["component_id"]) for r in minhash.near_duplicates(docs).collect()} == {
        (big + 1, big + 1), (big + 3, big + 1), (None, None)}
    benchmark = spark.createDataFrame([("a", words)], "item_id string, text string")
    assert {r["doc_id"] for r in decontamination.find_passages(docs, benchmark).where("n_hit > 0").collect()} == {big + 1, big + 3}
    packed = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {r["doc_id"] for r in packed.collect()} == {big + 1, big + 3, None}
