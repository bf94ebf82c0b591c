"""Find licence notices in documents with ordered signature rules.

Each rule is a regular expression over the text's words, tried only where its keyword occurs.
Of detections that lie within one another, only the widest counts; of equal ones, that of the
rule with the highest priority. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count where their words stand consecutively, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, keyword, names of the licence; words are parted by single spaces, as "2 0" for "2.0".
LICENSES = [
    ("mit", "mit", "(?:the )?(?:mit|expat|x11)(?: style)?(?: open source)?"),
    ("mit-0", "mit", "(?:the )?mit (?:no attribution|0)"),
    ("apache-1.1", "apache", "(?:the )?apache(?: software)? license,? (?:version |v )?1 1"),
    ("apache-2.0", "apache", "(?:the )?apache(?: software)?(?: license)? (?:version |v )?v?2(?: 0)?"),
    ("gpl-1.0", "gnu", "(?:the )?gnu (?:general public license|gpl) ?(?:version |v )?v?1(?: 0)?"),
    ("gpl-2.0", "g", "(?:the )?(?:gnu )?(?:general public license|gpl) ?(?:version |v )?v?2(?: 0)?"),
    ("gpl-3.0", "g", "(?:the )?(?:gnu )?(?:general public license|gpl) ?(?:version |v )?v?3(?: 0)?"),
    ("lgpl-2.1", "l", "(?:the )?(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v )?v?2 1"),
    ("lgpl-3.0", "l", "(?:the )?(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v )?v?3(?: 0)?"),
    ("agpl-3.0", "a", "(?:the )?(?:gnu )?(?:affero general public license|agpl)(?: ?(?:version |v )?v?3(?: 0)?)?"),
    ("bsd-2-clause", "bsd", "(?:the )?(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:the )?(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:the )?(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", "(?:the )?(?:zero clause bsd|0bsd|bsd zero clause)"),
    ("mpl-1.1", "m", "(?:the )?(?:mozilla public license|mpl) (?:version |v )?v?1 1"),
    ("mpl-2.0", "m", "(?:the )?(?:mozilla public license|mpl)(?: (?:version |v )?v?2(?: 0)?)?"),
    ("epl-1.0", "e", "(?:the )?(?:eclipse public license|epl) (?:version |v )?v?1(?: 0)?"),
    ("epl-2.0", "e", "(?:the )?(?:eclipse public license|epl)(?: (?:version |v )?v?2(?: 0)?)?"),
    ("cddl-1.0", "c", "(?:the )?(?:common development and distribution license|cddl)(?: (?:version |v )?1 [01])?"),
    ("cpl-1.0", "common", "(?:the )?common public license(?: (?:version |v )?1(?: 0)?)?"),
    ("artistic-1.0", "artistic", "(?:the )?artistic license 1(?: 0)?"),
    ("artistic-2.0", "artistic", "(?:the )?(?:perl )?artistic license(?: 2(?: 0)?)?"),
    ("isc", "isc", "(?:the )?isc"),
    ("zlib", "zlib", "(?:the )?zlib(?: libpng)?"),
    ("bsl-1.0", "boost", "(?:the )?boost software license(?: (?:version )?1(?: 0)?)?"),
    ("busl-1.1", "business", "(?:the )?business source license(?: 1 1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "(?:the )?wtfpl"),
    ("python-2.0", "python", "(?:the )?(?:python software foundation|psf|python) license(?: (?:version )?2)?"),
    ("php-3.01", "php", "(?:the )?php license(?: (?:version )?3 0?1)?"),
    ("ofl-1.1", "o", "(?:the )?(?:sil )?(?:open font license|ofl)(?: (?:version )?1 1)?"),
    ("eupl-1.2", "eu", "(?:the )?(?:european union public license|eupl)(?: (?:version |v )?1 [12])?"),
    ("ms-pl", "m", "(?:the )?(?:microsoft public license|ms pl)"),
    ("postgresql", "postgresql", "(?:the )?postgresql"),
    ("openssl", "openssl", "(?:the )?openssl"),
    ("ncsa", "ncsa", "(?:the )?(?:university of illinois )?ncsa(?: open source)?"),
    ("afl-3.0", "academic", "(?:the )?academic free license(?: (?:version |v )?3(?: 0)?)?"),
    ("osl-3.0", "open software", "(?:the )?open software license(?: (?:version |v )?3(?: 0)?)?"),
    ("cc0-1.0", "c", "(?:the )?(?:creative commons zero|creative commons cc0|cc0|cc 0)(?: (?:v )?1 0)?(?: universal)?"),
    ("cc-by-4.0", "c", "(?:a |the )?(?:creative commons attribution|cc by)(?: (?:v )?4 0)?(?: international)?"),
    ("cc-by-sa-4.0", "c", "(?:a |the )?(?:creative commons attribution share ?alike|cc by sa)(?: (?:v )?[234] [05])?"),
    ("cc-by-nc-4.0", "c", "(?:a |the )?(?:creative commons attribution non ?commercial|cc by nc)(?: (?:v )?[234] [05])?"),
    ("cc-by-nd-4.0", "c", "(?:a |the )?(?:creative commons attribution no ?deriv(?:ative)?s|cc by nd)(?: (?:v )?[234] [05])?"),
    ("odbl-1.0", "o", "(?:the )?(?:open database license|odbl)(?: (?:version |v )?1(?: 0)?)?"),
    ("gfdl-1.3", "g", "(?:the )?(?:gnu )?(?:free documentation license|gfdl)(?: (?:version |v )?1 [123])?"),
]
# Names without a version or clause number; where one of the above fits as well, that one counts.
FAMILIES = [
    ("gpl", "g", "(?:the )?(?:gnu )?(?:general public license|gpl)(?: ?(?:version |v )?v?[0-9](?: [0-9])?)?"),
    ("lgpl", "l", "(?:the )?(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: ?(?:version |v )?v?[0-9](?: [0-9])?)?"),
    ("bsd", "bsd", "(?:a |the )?bsd(?: style| like| type)?"),
    ("apache", "apache", "(?:the )?apache(?: software)?"),
    ("cc", "creative commons", "(?:a |the )?creative commons"),
]

# How a licence is named in a text, from the strongest evidence to the weakest: confidence,
# keyword, pattern around the name. The order is the rules' priority.
STATEMENTS = [
    (1.0, "spdx", r"spdx license identifier {name}(?: license)?(?: only| or later)?"),
    (0.95, "under", r"(?:licensed|released|distributed|published|available|provided|covered) under"
                    r"(?: the terms(?: and conditions)? of)? {name}(?: licen[sc]e)?(?: version [0-9](?: [0-9])?)?"),
    (0.9, "subject", r"subject to(?: the terms of)? {name}(?: licen[sc]e)?"),
    (0.8, "terms", r"(?:under |by )?the terms of {name}(?: licen[sc]e)?"),
    (0.6, "licen", r"{name} licen[sc]e(?: version [0-9](?: [0-9])?)?"),
    (0.5, "license", r"(?=(?:[^ ]+ ){{0,4}}license){name}"),  # names that hold the word themselves
]
# Wording of the licences' own texts, which often don't name themselves: label, keyword, pattern.
GRANTED = "permission is hereby granted free of charge"
COPY_USE = "permission to use copy modify and(?: or)? distribute this software"
TEXTS = [
    ("mit", "hereby grant", f"{GRANTED}(?: to any person obtaining a copy(?: of this software(?: and associated documentation files)?)?)?"),
    ("ncsa", "hereby grant", f"{GRANTED} to any person obtaining a copy of this software and associated documentation files "
                             "the software to deal with the software"),
    ("ofl-1.1", "hereby grant", f"{GRANTED} to any person obtaining a copy of the font software"),
    ("bsl-1.0", "hereby grant", f"{GRANTED} to any person or organization obtaining a copy of the software"),
    ("isc", "hereby grant", f"{COPY_USE} for any purpose with or without fee is hereby granted"),
    ("0bsd", "hereby grant", f"{COPY_USE} for any purpose with or without fee is hereby granted the software is provided as is"),
    ("postgresql", "hereby grant", f"{COPY_USE} and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "hereby grant", f"{COPY_USE} and its documentation for any purpose(?: and)?(?: without fee)? is hereby granted"),
    ("python-2.0", "hereby grant", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("busl-1.1", "hereby grant", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms(?: with or without modification)?"),
    ("bsd-3-clause", "this software", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "this software", "all advertising materials mentioning features or use of this software must display"),
    ("zlib", "this software", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such"),
    ("apache-2.0", "applicable law", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", "terms and conditions", "terms and conditions for use reproduction and distribution"),
    ("gpl", "your freedom", "(?:the licenses for most software(?: and other practical works)? are )?designed to take away your freedom to share and change"),
    ("artistic-1.0", "verbatim copies", "you may make and give away verbatim copies of the source form of the standard version"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "neighb", "waived all copyright and related or neighbou?ring rights"),
    ("ms-pl", "this license governs", "this license governs use of the accompanying software"),
    ("openssl", "openssl project", "this product includes software developed by the openssl project"),
    ("wtfpl", "what the fuck", "you just do what the fuck you want to"),
]
# Notices that name no known licence.
OTHER = [
    ("public-domain", 0.8, "public domain", r"(?:released|placed|dedicated|put) (?:in|into|to) the public domain"),
    ("proprietary", 0.7, "all rights reserved", r"all rights reserved"),
    ("proprietary", 0.8, "confidential", r"proprietary and confidential"),
]


# Every notice that a rule finds holds one of these.
GATE = ("(?i)licen[sc]e| under |public domain|rights reserved|subject to|terms |confidential|gpl|hereby grant|redistribution and use"
        "|this software|altered source|your freedom|verbatim copies|neighbou?ring rights|openssl project|what the fuck")

DETECTIONS = "array<struct<start:int,minus_end:int,rule:int,label:string,sure:double>>"


def signature_rules() -> list[tuple[str, float, str, str, str]]:
    """All rules in order of priority: label, confidence, two keywords, pattern."""
    rules = [(label, sure, near, key, pattern.format(name=name))
             for names in (LICENSES, FAMILIES) for sure, near, pattern in STATEMENTS for label, key, name in names]
    # These abbreviations mean nothing else, so they count without a statement around them.
    rules += [(label, 0.4, "gpl", key, name) for label, key, name in LICENSES + FAMILIES if "gpl" in name]
    rules += [(label, 0.9, key, key, pattern) for label, key, pattern in TEXTS]
    return rules + [(label, sure, key, key, pattern) for label, sure, key, pattern in OTHER]


def word_text(text: Column) -> Column:
    """The words of a text (digits, letters and all beyond ASCII) between single spaces."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")),
                            r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")


def n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def collected(items: Column, at: Column, kind: str, step: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """What ``step`` keeps of ``items`` while it walks them from place ``at``.

    ``step`` takes the struct (at, kept) and an item. Each addition copies what is kept, so long arrays
    are walked in blocks, whose results are joined.
    """
    def state(place: Column, kept: Column) -> Column:
        return F.struct(place.alias("at"), kept.alias("kept"))

    def walk(items: Column) -> Column:
        def walk_block(acc: Column, i: Column) -> Column:
            part = F.aggregate(F.slice(items, i * block + 1, block), state(acc["at"], F.array().cast(kind)), step)
            return F.transform(F.array(part), lambda p: state(p["at"], F.concat(acc["kept"], p["kept"])))[0]

        blocks = F.sequence(F.lit(0), F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / block).cast("int"))
        return F.when(items.isNotNull(), F.aggregate(blocks, state(at, F.array().cast(kind)), walk_block)["kept"])

    return F.transform(F.array(items), walk)[0]


def detections(words: Column) -> Column:
    """What the rules find in a text's words: where it starts and ends, by which rule."""
    rules = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(label).alias("label"), F.lit(sure).alias("sure"),
                               F.lit(near).alias("near"), F.lit(key).alias("key"),
                               F.lit(f"(?<= ){pattern}(?= )").alias("pattern"))
                      for i, (label, sure, near, key, pattern) in enumerate(signature_rules())])

    def places(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        gaps = F.transform(F.split(words, rule["pattern"], -1), lambda x: F.length(x))

        def place(acc: Column, x: Column) -> Column:
            start = acc["at"] + x["gap"]
            return F.when(x["width"].isNull(), acc).otherwise(F.struct((start + x["width"]).alias("at"), F.concat(
                acc["kept"], F.array(F.struct(start.alias("a"), (start + x["width"]).alias("b")))).alias("kept")))

        spans = collected(F.arrays_zip(gaps.alias("gap"), F.transform(found, lambda x: F.length(x)).alias("width")),
                          F.lit(0), "array<struct<a:int,b:int>>", place)
        return F.transform(spans, lambda s: F.struct(
            s["a"].alias("start"), (-s["b"]).alias("minus_end"), rule["rule"].alias("rule"),
            rule["label"].alias("label"), rule["sure"].alias("sure")))

    likely = F.filter(rules, lambda r: F.contains(words, r["near"]) & F.contains(words, r["key"]))
    return F.flatten(F.transform(likely, places))


def widest(found: Column) -> Column:
    """Drop detections that lie within another; of equal ones the first rule's stays."""
    def keep(acc: Column, d: Column) -> Column:
        return F.when(-d["minus_end"] <= acc["at"], acc).otherwise(
            F.struct((-d["minus_end"]).alias("at"), F.concat(acc["kept"], F.array(d)).alias("kept")))

    return collected(F.array_sort(found), F.lit(-1), DETECTIONS, keep)


def scan(docs: DataFrame) -> DataFrame:
    """Scan the ``text`` of each document for licence notices.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word and last_word (their
    smallest and largest start, counted in words from 0, or null), base_labels, labels (with those
    of the rules; distinct, sorted, comma-joined), score (the surest evidence, 0 to 1) and
    detections (start and end in the text's words joined by spaces, label, confidence). A null or
    empty text has no words and no labels. Repeated rows give repeated results; other columns of
    ``docs`` aren't read.
    """
    words = docs.select("doc_id", word_text(F.col("text")).alias("words"))
    words = words.select("doc_id", "words", F.greatest(n_spaces(F.col("words")) - 1, F.lit(0)).alias("n_words"))
    # Only texts with one of these words can hold a notice; the others skip the rules.
    gate = F.col("words").rlike(GATE)
    words = words.withColumn("lowered", F.when(gate, F.lower(F.col("words"))))
    # Lower case may turn letters beyond ASCII into ASCII ones, so phrases are sought in the words as written.
    for i, phrase in enumerate(BASE_PHRASES):
        words = words.withColumn(f"gaps{i}", F.when(gate, F.transform(
            F.split(F.col("words"), f"(?<= )(?i:{phrase})(?= )", -1), n_spaces)))
    count, first, last, labels = [], [], [], []
    for i, (phrase, label) in enumerate(BASE_PHRASES.items()):
        gaps = F.col(f"gaps{i}")
        has = F.coalesce(F.size(gaps) > 1, F.lit(False))
        count.append(F.when(has, F.size(gaps) - 1).otherwise(0))
        first.append(F.when(has, gaps[0] - 1))
        last.append(F.when(has, F.col("n_words") - F.element_at(gaps, -1) + 1 - len(phrase.split())))
        labels.append(F.when(has, F.lit(label)))
    empty = F.array().cast(DETECTIONS)
    found = words.withColumn("found", F.coalesce(widest(detections(F.col("lowered"))), empty))
    base = F.array_compact(F.array(*labels))
    sure = F.array_max(F.transform(F.col("found"), lambda d: d["sure"]))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        sum(count, F.lit(0)).cast("long").alias("n_base"),
        F.least(*first).cast("long").alias("first_word"), F.greatest(*last).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, F.transform("found", lambda d: d["label"])))), ",")
        .alias("labels"),
        F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size(base) > 0, 0.6).otherwise(0.0)).alias("score"),
        F.transform("found", lambda d: F.struct(d["start"].alias("start"), (-d["minus_end"]).alias("end"),
                                                d["label"].alias("label"), d["sure"].alias("sure"))).alias("detections"))
