"""Extract the main text of web pages as the highest-scoring stretch of their source.

Words score by the part of the page they stand in and tags score negative, with weights learnt
from labelled pages. One scan finds the contiguous stretch with the largest sum.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
                    re.S)
COMMENT = re.compile(r"(?s)<!--.*()()()()()()")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content isn't markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp", "noembed", "math"}
# Elements that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end open elements whose end tag HTML lets pages omit: by the tag's name, the
# elements that it ends, and those beyond which it ends none.
BLOCKS = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 "
             "h3 h4 h5 h6 header hgroup hr li dd dt main menu nav ol p pre search section summary table ul".split())
CELLS = {"td", "th", "caption", "colgroup"}
ENDS = {name: [({"p"}, CELLS | {"button", "object", "table"})] for name in BLOCKS}
for _names, _ended, _limits in [
        (["li"], {"li"}, BLOCKS | CELLS | {"button", "object"}), (["dd", "dt"], {"dd", "dt"}, BLOCKS | CELLS | {"button", "object"}),
        (CELLS, CELLS, {"table"}), (["tr"], CELLS | {"tr"}, {"table"}),
        (["tbody", "thead", "tfoot"], CELLS | {"tr", "tbody", "thead", "tfoot"}, {"table"}),
        (["option"], {"option"}, {"select", "datalist"}), (["optgroup"], {"option", "optgroup"}, {"select"})]:
    for _name in _names:
        ENDS.setdefault(_name, []).append((_ended, _limits - _ended - {"address", "div", "p"}))
# Elements, and words in class, id or role, that say what a part of a page is for.
PARTS = set("article main nav header footer aside form button select figure table body h1 dialog".split())
PURPOSES = set("ad ads advert advertisement sponsored sponsor banner promo cookie cookies consent gdpr notice alert popup "
               "modal overlay newsletter subscribe signup comment comments reply replies respond disqus sidebar menu "
               "navbar nav navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended "
               "widget login search pagination pager tags toolbar copyright skip header content article post entry story "
               "main text body".split())
# In a class such as with-sidebar, what follows these words is beside the element or within it.
BESIDE = {"with", "without", "has", "no"}
# Elements around the whole page or its main part; no class makes them a menu or a notice.
WHOLE = {"html", "body", "main"}

# Pages to learn from, written for this purpose. ⟦ and ⟧ enclose the main text.
LABELLED_PAGES = """
<html><head><title>A quiet harbour</title></head><body><header><a href="/">Harbour News</a><p>Daily since then</p></header><nav class="menu"><ul><li><a>Home</a></li><li><a>World</a></li><li><a>Sport</a></li></ul></nav><article>⟦<h1>A quiet harbour</h1><p>The boats lay still in the morning, and nobody had yet opened the market hall.</p><p>By noon the first crates of fish stood on the quay, and the gulls had found them.</p>⟧</article><aside class="sidebar"><h3>Most read</h3><ul><li><a>Ten tips</a></li></ul></aside><footer>&copy; Harbour News. All rights reserved.</footer></body></html>
<html><head><title>Soup</title></head><body><div class="cookie-notice">We use cookies to improve your visit. <button>Accept</button></div><nav><a>Recipes</a><a>Books</a></nav><main>⟦<h1>Onion soup</h1><p>Slice six onions and fry them slowly in butter until they are brown and soft.</p><p>Add stock, let it simmer for half an hour, and serve it with toasted bread and cheese.</p>⟧<section class="comments"><h2>Comments</h2><div class="comment"><p>I made this yesterday and my family loved every spoonful of it.</p></div><form><label>Your reply</label><input></form></section></main><footer><p>Contact us and read our terms.</p></footer></body></html>
<html><body><div id="header"><a>Travel diary</a></div><div id="content"><div class="post">⟦<h2>Across the pass</h2><p>We left before dawn, because the road is closed to cars after nine in summer.</p><p>From the top we saw three lakes and, far behind them, the plain we had come from.</p>⟧<div class="share"><a>Share this</a><a>Send it</a></div><div class="related"><h4>Related posts</h4><ul><li><a>Down the valley</a></li><li><a>Packing list</a></li></ul></div></div></div><div id="sidebar"><p>About the author and a list of friends.</p></div><div id="footer"><p>Written with care.</p></div></body></html>
<html><body><nav><ul><li><a>Start</a></li><li><a>Shop</a></li></ul></nav><div class="ad"><p>Buy two lamps and get the third one free this week only.</p></div><article>⟦<h1>How glass is blown</h1><p>The glassblower gathers the glass on a long pipe and turns it without a pause.</p><ul><li>First the glass is heated in the furnace.</li><li>Then it is shaped with wet wood.</li></ul><p>It must cool down for a whole night.</p>⟧</article><div class="newsletter"><form><p>Subscribe to our newsletter for weekly stories.</p></form></div><footer>Imprint and privacy</footer></body></html>
<html><body><div class="banner promo"><p>Our summer sale has begun, look at all offers.</p></div><div class="breadcrumbs"><a>Home</a> <a>Science</a></div><div class="article-body">⟦<p>Moss has no roots, so it takes its water from the rain and from the air around it.</p><p>In dry weeks it turns brown, but it comes back to life within minutes of the first rain.</p><p>Some kinds grow on bare rock where nothing else can live.</p>⟧</div><div class="widget login"><form><p>Log in or create an account.</p></form></div><aside><p>Sponsored: learn a language in your sleep.</p></aside><div class="copyright">All rights reserved.</div></body></html>
<html><body><div class="overlay modal popup"><p>Before you go, take a look at our premium offer.</p></div><div class="masthead"><p>The evening paper of the valley</p></div><div class="navbar toolbar navigation"><a>News</a><a>Weather</a></div><div class="alert"><p>Service will be interrupted on Sunday night.</p></div><div class="skip"><a>Skip to text</a></div><div class="story main text">⟦<h1>The last ferry</h1><p>The last ferry leaves at ten, and whoever misses it sleeps on a bench by the pier.</p><p>In winter the crew lets stranded travellers stay below deck until the morning.</p>⟧</div><div class="tags"><a>ferry</a><a>winter</a></div><div class="pagination pager"><a>1</a><a>2</a></div><div class="recommended sponsored sponsor"><p>Readers also liked these stories from our partners.</p></div><div class="replies reply respond disqus"><p>Anna wrote: that happened to me once, and it was cold.</p></div></body></html>
<html><body><div class="consent gdpr cookies"><p>We and our partners store data on your device.</p></div><div class="search"><form><label>Search</label></form></div><dialog><p>Enter your address to read on.</p></dialog><div class="entry">⟦<h2>Why bread rises</h2><p>Yeast eats the sugar in the dough and gives off gas, which the dough holds in small bubbles.</p><p>Heat makes the bubbles grow until the crust sets around them.</p>⟧</div><div class="signup subscribe"><p>Get a letter from our bakery every month.</p></div><div class="ads advert advertisement"><p>Flour at half price until Friday.</p></div><div class="sharing social"><a>Post</a><a>Mail</a></div><div class="nav breadcrumb"><a>Up</a></div></body></html>
<html><body>⟦<h1>Notes on a clock</h1><p>The clock in the hall was built by two brothers who never agreed on its chime.</p><p>It has struck thirteen at noon ever since, and the town has grown used to it.</p>⟧<footer><p>Last changed in spring.</p></footer></body></html>
""".strip().split("\n")

# The most that a block of a box or menu counts against the text around it.
LEFT_OUT = -0.1


@dataclass
class Weights:
    """What a word scores by the part of the page around it, and what a tag scores."""

    part: dict[str, float]
    tag: dict[str, float]


def parts_of(name: str, attributes: str) -> list[tuple[str, list[str]]]:
    """The purposes that an element's name, id, role and each of its classes tell, with their source."""
    found = [("name", [name])] if name in PARTS else []
    if "=" in attributes:
        for source, *values in NAMES.findall(attributes):
            for value in "".join(values).lower().split():
                words = takewhile(lambda w: w not in BESIDE, re.split(r"[^a-z]+", value))
                if purposes := [f".{w}" for w in words if w in PURPOSES]:
                    found.append((source.lower(), purposes))
    return found


def rate(name: str, purposes: list[tuple[str, list[str]]], weights: Weights) -> float | None:
    """What a word scores by the purposes of the element around it; None if they tell nothing."""
    rated = []
    for source, words in purposes:
        if known := [weights.part[w] for w in words if w in weights.part]:
            # In a name such as post-comments the negative word says what it is.
            rated.append((source, min(known) if min(known) < 0 else max(known)))
    if name in WHOLE:
        rated = [(source, w) for source, w in rated if w > 0]
    against = [(source, w) for source, w in rated if w < 0]
    if all(source == "class" for source, _ in against):
        # A class like sidebar may tell of the layout, so an id or another class for main text overrules it.
        if wanted := [w for source, w in rated if w > 0 and (source != "name" or not against)]:
            return max(wanted)
    return min((w for _, w in against), default=None)


def n_left_open(name: str, open_parts: list[tuple], depth: Counter) -> int:
    """How many of the open elements stay open when an element of this name starts."""
    left = len(open_parts)
    for ended, limits in ENDS.get(name, ()):
        if any(depth[e] for e in ended):
            for i in range(len(open_parts) - 1, -1, -1):
                if open_parts[i][0] in ended:
                    left = min(left, i)
                elif open_parts[i][0] in limits:
                    break
    return left


def tokens(page: str) -> Iterator[tuple[str, str, list[tuple[str, list[str]]]]]:
    """Markup and text of a page in order: kind (open, close, text), name or text, purposes."""
    at, end = 0, len(page)
    last_tag = page.rfind(">")  # beyond it nothing is markup but an open comment
    while at < end:
        found = MARKUP.search(page, at) if at <= last_tag else COMMENT.search(page, at)
        if found is None:
            yield "text", page[at:], []
            return
        if found.start() > at:
            yield "text", page[at:found.start()], []
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        if found[1] or found[4]:
            yield "close", name, []
            continue
        attributes = found[3] or found[6] or ""
        if name in RAW:
            if not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else end
            continue
        yield "open", name, parts_of(name, attributes)


def learn(pages: list[str] = LABELLED_PAGES) -> Weights:
    """Learn the weights from pages whose main text stands between ⟦ and ⟧."""
    words, tags, inside, open_parts = {}, {}, False, []
    for page in pages:
        open_parts = []
        for kind, value, purposes in tokens(page):
            if kind == "text":
                for piece in re.split("([⟦⟧])", value):
                    inside = piece == "⟦" or inside and piece != "⟧"
                    for part in {p for _, found in open_parts for _, words in found for p in words} or {""}:
                        words.setdefault(part, Counter())[inside] += len(piece.split()) if piece not in "⟦⟧" else 0
            elif kind == "open" and value not in EMPTY:
                tags.setdefault(value, Counter())[inside] += 1
                del open_parts[n_left_open(value, open_parts, Counter(n for n, _ in open_parts)):]
                open_parts.append((value, purposes))
            elif kind == "close":
                while open_parts and any(n == value for n, _ in open_parts) and open_parts.pop()[0] != value:
                    pass

    def odds(n: Counter) -> float:
        return math.log((n[True] + 0.5) / (n[False] + 0.5))

    # Parts that hold main text and more besides, such as the body, say little for either side.
    part = {p: max(-3.0, min(3.0, odds(n))) for p, n in words.items()}
    return Weights(part, {t: -0.3 - 0.7 / (1 + math.exp(odds(n))) for t, n in tags.items()})


def extract(page: str | None, weights: Weights) -> str:
    """The main text of a page: its blocks, parted by one line break each; empty if there is none."""
    blocks: list[str] = []      # texts of the page in order
    scores: list[float] = []    # of each block, with the tags before it
    keep: list[bool] = []
    # Element, weight of words within it, and whether it lies in a part of the page for main text.
    open_parts: list[tuple[str, float, bool]] = []
    depth: Counter = Counter()
    held: list[str] = []
    tag_score = 0.0
    start = weights.part.get("body", 0.5)

    def flush() -> None:
        nonlocal tag_score
        if held:
            if text := " ".join(html.unescape("".join(held)).split()):
                _, weight, within = open_parts[-1] if open_parts else ("", start, False)
                blocks.append(text)
                # Boxes and menus are left out below; however long, they hardly part what stands around them.
                words = weight * (text.count(" ") + 1)
                scores.append(tag_score + (words if weight > 0 else 0.0 if within else max(words, LEFT_OUT)))
                keep.append(weight > 0)
                tag_score = 0.0
            held.clear()

    for kind, value, purposes in tokens(page or ""):
        if kind == "text":
            held.append(value)
            continue
        if value not in INLINE and (kind == "open" or value in EMPTY) or purposes and value not in EMPTY:
            flush()
        if kind == "open":
            for _ in range(n_left_open(value, open_parts, depth), len(open_parts)):
                depth[open_parts.pop()[0]] -= 1
        if value in EMPTY:
            continue
        if kind == "open":
            _, outer, within = open_parts[-1] if open_parts else ("", start, False)
            if value == "header" and any(depth[part] for part in ("article", "main")):
                purposes = [p for p in purposes if p[0] != "name"]  # the headline of its article
            rated = rate(value, purposes, weights) if purposes else None
            inner = outer if rated is None else rated
            if outer < 0 and value not in ("article", "main"):
                inner = min(inner, outer)  # within menus, notices and the like nothing counts
            if inner > 0:
                tag_score += weights.tag.get(value, -0.5)
            open_parts.append((value, inner, within or inner > 0 and rated is not None and value not in ("html", "body")))
            depth[value] += 1
        elif depth[value]:
            if value not in INLINE or open_parts[-1][1] != (open_parts[-2][1] if len(open_parts) > 1 else start):
                flush()
            while True:
                name = open_parts.pop()[0]
                depth[name] -= 1
                if name == value:
                    break
        elif value not in INLINE:
            flush()
    flush()

    # The contiguous run of blocks with the largest sum of scores.
    best, best_run, total, first = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, i
            score = max(score, 0.01) if keep[i] else score  # tags before the run don't belong to it
        total += score
        if total > best:
            best, best_run = total, (first, i + 1)
    return "\n".join(b for b, k in zip(blocks[slice(*best_run)], keep[slice(*best_run)]) if k)


def extract_pages(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add the main ``text`` of each page's whole ``html``, and ``n_chars``, its code points.

    A null or empty page, and one without main text, has an empty text. All rows and columns stay,
    but for columns named text or n_chars, which are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights or learn())

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: extract(page, shared.value), na_action=None).astype(object)

    return pages.withColumn("text", main_text("html")).withColumn("n_chars", F.length("text").cast("long"))
