"""Operators on web pages and embeddings, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import tempfile
import time

import numpy as np
import pytest

from roadlake.llm import embedding_dedup, html_text, url_filter, warc

PAGES = [(1, "http://a.example/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b.example", None), (4, "", ""),
         (5, "http://c.example", "é" * 100_000), (6, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (None, "n", "<p>same</p>"), (2, None, "<p>same</p>")]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string").repartition(2)


def test_archives_are_an_exact_round_trip(spark):
    rows = warc.read_archives(warc.write_archives(pages(spark), archive_bytes=300)).collect()
    assert len(rows) == len(PAGES)
    html = {i: h or "" for i, _, h in PAGES}
    for r in rows:
        body = html[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert r["payload"] == (body if r["record_type"] == "response" else None)
    revisits = {(r["page_id"], r["refers_to"]) for r in rows if r["record_type"] == "revisit"}
    assert revisits == {(1, 2), (None, 2), (3, 4)}
    assert warc.read_archives(warc.write_archives(pages(spark).limit(0))).isEmpty()


def test_archive_files_are_plain_gzip_and_damage_is_found(spark):
    folder = tempfile.mkdtemp()
    path = warc.save_files(warc.write_archives(pages(spark).coalesce(1)), folder).first()["path"]
    assert gzip.open(path).read().count(b"WARC-Record-ID") == len(PAGES)
    files = spark.read.format("binaryFile").load(folder)
    assert warc.read_archives(files).count() == len(PAGES)
    with open(path, "rb") as file:
        data = file.read()
    with pytest.raises(ValueError):
        list(warc.read_records(data[:-20]))


def test_main_text(spark):
    weights = html_text.learn()
    for page in html_text.LABELLED_PAGES:
        main = page[page.index("⟦") + 1:page.index("⟧")]
        found = html_text.extract(page.replace("⟦", "").replace("⟧", ""), weights)
        assert found.replace("\n", "") == "".join(x.split(">")[-1] for x in main.split("<") if x.split(">")[-1])
    rows = [(1, "u", "<nav>Home</nav><article><p>Fish &amp; chips,\n <b>very</b>  good &#233;<p>a < b<script>x('</p>')</script></article>"
                     "<footer>end</footer>"), (2, "u", None), (3, "u", "only plain words"), (4, "u", "<div"), (5, "u", "<!-- x")]
    found = {r["page_id"]: r for r in html_text.extract_pages(pages(spark, rows)).collect()}
    assert found[1]["text"] == "Fish & chips, very good é\na < b" and found[1]["n_chars"] == 31
    assert (found[2]["text"], found[2]["n_chars"], found[3]["text"], found[5]["text"]) == ("", 0, "only plain words", "")


@pytest.mark.parametrize("page, text", [
    ("<article><p class='notice'>Old prices.<p>The mill was sold in spring.<p>It grinds again.</article>",
     "The mill was sold in spring.\nIt grinds again."),
    ("<article><ul><li class=ad>Buy flour<li>Wheat<ul><li>Rye</ul><li>Oats</ul></article>", "Wheat\nRye\nOats"),
    ("<article><table><tr class=promo><td>Sale<tr><td>Wheat<td>Rye</table></article>", "Wheat\nRye"),
    ("<article><p class=promo>Sale<hr>The mill was sold.</article>", "The mill was sold."),
    ("<div class='content with-sidebar'><p>The mill was sold in spring.</p></div>", "The mill was sold in spring."),
    ("<div id='main' class='sidebar-right'><p>The mill was sold in spring.</p></div>", "The mill was sold in spring."),
    ("<body class='sidebar-left'><p>The mill was sold in spring.</p></body>", "The mill was sold in spring."),
    ("<article><p>The mill was sold.</p><div class='post-comments'>What a pity!</div></article>", "The mill was sold."),
    ("<nav class='main'>Start</nav><article class='comment'>What a pity!</article>", "")])
def test_main_text_with_omitted_end_tags_and_mixed_classes(page, text):
    assert html_text.extract(page, html_text.learn()) == text


BOX = "<ul><li><a>Buy two lamps today</a></li><li><a>Get the third one free</a></li><li><a>Only this week</a></li></ul>"


@pytest.mark.parametrize("page, text", [
    (f"<article><h1>Two words</h1><div class='ad'>{BOX}</div><p>The mill was sold in spring.</p></article>",
     "Two words\nThe mill was sold in spring."),
    (f"<div class='post'><p>The mill was sold in spring.</p><div class='newsletter'>{BOX * 5}</div><p>It grinds.</p></div>",
     "The mill was sold in spring.\nIt grinds."),
    (f"<main><p>One.</p><aside>{BOX}</aside><p>Two.</p><div class='share'>{BOX}</div><p>Three.</p></main><footer>{BOX}</footer>",
     "One.\nTwo.\nThree."),
    (f"<body><p>Log in here</p><nav>{BOX}</nav><article><p>The mill was sold in spring.</p></article></body>",
     "The mill was sold in spring.")])
def test_main_text_around_boxes(page, text):
    assert html_text.extract(page, html_text.learn()) == text


def test_urls(spark):
    urls = ["http://NET/x", "https://a.example.net/en/1", "https://example.net/de/", "http://x.example.com/de/?q", "http://a.org/fr/1",
            "http://planet/", "no address", None, "http://casino-jackpot.example.org/en/5", "http://gardens.example.org/en/5", "http://net"]
    found = {r["page_id"]: r for r in url_filter.judge(pages(spark, [(i, u, "") for i, u in enumerate(urls)])).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(10)] == [
        ("net", "/x", "net/", "block"), ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de/", "net/", "block"), ("x.example.com", "/de/", "example.com/de/", "block"),
        ("a.org", "/fr/1", "org/fr/", "allow"), ("planet", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("casino-jackpot.example.org", "/en/5", None, "block"), ("gardens.example.org", "/en/5", None, "allow")]
    assert found[10]["rule"] is None


def test_embeddings_of_every_length_are_linked(spark):
    vectors = [[1.0, 2.0, 3.0, 4.0]] * 3 + [[1.0, 2.0], [2.0, 4.0], [2.0, -1.0]] + [[3.0], None, []]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found.collect()) == [
        (0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 0, 8)]


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 16))
    near = x[rng.integers(0, 20, 400)] + 0.12 * rng.normal(size=(400, 16))
    x = np.concatenate([x, near, x[:5], x[:5] * 3])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), per_cell=8).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    links = linked.sum(1) - 1
    assert sum(found[i]["n_links"] for i in range(len(x))) >= 0.98 * links.sum()
    assert all(found[i]["n_links"] <= links[i] for i in range(len(x)))
    low = np.arange(len(x))
    for _ in range(50):
        low = np.where(linked, low, len(x)).min(1)
    assert np.mean([found[i]["component_id"] == low[i] for i in range(len(x))]) > 0.98
    assert all((found[2000 + i]["n_links"], found[2000 + i]["kept"]) == (0, True) for i in range(len(odd)))


# Layouts made up for the test: a long box or menu stands in or between the parts of an article.
SENTENCE = "The boats lay still in the morning and nobody had yet opened the market hall by the quay."
NEWSLETTER = "<div class='newsletter'><p>" + "Subscribe to our newsletter for weekly stories and offers now. " * 4 + "</p></div>"
ADVERT = "<div class='ad'><p>" + "Buy two lamps and get the third one free this week only. " * 4 + "</p></div>"


@pytest.mark.parametrize("page, expected", [
    (f"<body><div id='app'><h1>Two words</h1><p>{SENTENCE}</p>{NEWSLETTER}<p>{SENTENCE} Two.</p><p>{SENTENCE} Three.</p></div></body>",
     ["Two words", SENTENCE, SENTENCE + " Two.", SENTENCE + " Three."]),
    (f"<body><nav><a>Home</a></nav><h1>Two words</h1><p>{SENTENCE}</p>{ADVERT}<p>Short end here.</p><footer>All rights reserved</footer></body>",
     ["Two words", SENTENCE, "Short end here."]),
    (f"<body><article><h1>First</h1><p>{SENTENCE}</p></article><nav><ul><li><a>Home</a></li><li><a>World</a></li></ul></nav>"
     f"<article><h1>Second</h1><p>{SENTENCE}</p></article></body>", ["First", SENTENCE, "Second", SENTENCE]),
    (f"<body><header><a>Harbour News</a></header><article><header><h1>Big news</h1></header><p>{SENTENCE}</p></article></body>",
     ["Big news", SENTENCE]),
])
def test_articles_stay_whole_around_boxes_and_menus(page, expected):
    assert html_text.extract(page, html_text.learn()).split("\n") == expected


@pytest.mark.parametrize("page", ["<a " * 40_000, "<a " * 40_000 + ">", "<a '" * 40_000, "<!-- " * 40_000, "< " * 40_000])
def test_broken_markup_takes_no_longer_than_its_length(page):
    start = time.perf_counter()
    html_text.extract(page, html_text.learn())
    assert time.perf_counter() - start < 5


def test_embeddings_with_few_effective_dimensions_keep_their_links(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(4000, 6)) @ rng.normal(size=(6, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    found = embedding_dedup.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    links = np.array([r["n_links"] for r in found.orderBy("vec_id").collect()])
    assert (links <= expected).all() and links.sum() >= 0.98 * expected.sum()
    assert links.sum() % 2 == 0  # both ends count each pair


def test_large_page_and_vector_numbers_stay_exact_beside_nulls(spark):
    big = 2 ** 60
    pages = spark.createDataFrame([(big + 1, "u", "same"), (big + 3, "u", "same"), (None, "u", "other")],
                                  "page_id long, url string, html string").coalesce(1)
    found = {(r["page_id"], r["refers_to"]) for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert found == {(big + 1, big + 3), (big + 3, None), (None, None)}
    vectors = spark.createDataFrame([(big + 1, [1.0, 0.0]), (big + 3, [1.0, 0.0]), (None, [0.0, 1.0])],
                                    "vec_id long, embedding array<double>").coalesce(1)
    rows = {tuple(r) for r in embedding_dedup.near_duplicates(vectors).select("vec_id", "n_links", "component_id").collect()}
    assert rows == {(big + 1, 1, big + 1), (big + 3, 1, big + 1), (None, 0, None)}
