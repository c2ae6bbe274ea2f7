"""Language, quality, licences, benchmark passages and page text on small made-up rows."""

import random
import textwrap

import pytest
from pyspark.sql import functions as F

from llm.odd_rows import frame, rows, sentence
from reelrank.llm import decontaminate, language, licenses, page_text, quality

LANGUAGES = {"en": "the and of to in is that with for was river stone".split(), "de": "der die und das ist nicht mit für über straße haus".split(),
             "fr": "le la et les des est une dans que pour forêt château".split()}


def speech(lang, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(LANGUAGES[lang]) for _ in range(50))


def test_languages_of_held_out_texts(spark):
    train = spark.createDataFrame([(i, speech(lang, i), lang) for i in range(40) for lang in LANGUAGES] + [(1, None, "en"), (2, "x", None)],
                                  "doc_id long, text string, lang string")
    model = language.learn(train)
    tests = [(speech(lang, 1000 + i), lang) for i in range(20) for lang in LANGUAGES]
    found = spark.createDataFrame(tests, "text string, lang string").select("lang", language.identify(model, F.col("text")).alias("found")).collect()
    assert all(row.lang == row.found.lang and row.found.accepted and 0 <= row.found.score <= 1 for row in found)
    odd = frame(spark).select("doc_id", language.identify(model, F.col("text")).alias("found")).collect()
    assert len(odd) == len(rows())
    assert {row.doc_id for row in odd if row.found.lang == "und"} == {0, 1, 2}
    far = spark.createDataFrame([("雪が降る山の上に月が出て" * 9,)], "text string").select(language.identify(model, F.col("text")).accepted).first()[0]
    assert not far
    assert language.learn(train.limit(0)) is None
    assert frame(spark).select(language.identify(None, F.col("text")).lang.alias("lang")).distinct().collect() == [("und",)]


def test_long_texts_count_the_same_grams_in_parts(monkeypatch):
    text = "Ein langer Text, über viele Zeilen. " * 20
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 100)
    assert (language.gram_counts(text) == whole).all()


def test_quality_of_held_out_texts(spark):
    good = [(i, sentence(i, 30 + i % 40) + ".") for i in range(0, 400, 2)]
    bad = [(i, "BUY!! NOW!! $$$ " * (3 + i % 9) if i % 4 == 1 else "spam " * (20 + i % 50)) for i in range(1, 400, 2)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string").withColumn("label", F.lit("x"))
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.learn(docs, labels.where("doc_id % 5 > 0").unionByName(spark.createDataFrame([(3, None), (None, 1)], labels.schema)))
    scores = quality.score_quality(docs.where("doc_id % 5 = 0"), model, "text", "doc_id").collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scores) >= 0.95 * len(scores)
    assert 0 < len(model.weights) < 100
    odd = quality.score_quality(frame(spark).withColumnRenamed("score", "old"), model, "text", "doc_id").collect()
    assert len(odd) == len(rows()) and all(0 <= row.score <= 1 for row in odd)
    plain = quality.learn(docs, labels.limit(0))
    assert quality.score_quality(docs, plain, "text").select("score").distinct().collect() == [(0.5,)]


def test_tree_paths_keep_the_tightest_bounds():
    tree = ("DecisionTree\n  If (feature 0 <= 5.0)\n   If (feature 0 <= 2.0)\n    Predict: 0.0\n   Else (feature 0 > 2.0)\n    Predict: 1.0\n"
            "  Else (feature 0 > 5.0)\n   Predict: 1.0\n")
    assert quality.tree_paths(tree, ["a"]) == {(("a", False, 5.0),), (("a", False, 2.0),), (("a", False, 5.0), ("a", True, 2.0)), (("a", True, 5.0),)}


BSD = """* Redistribution and use in source and binary forms, with or without
* modification, are permitted provided that the following conditions are met:
*
* 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
* the documentation and/or other materials provided with the distribution.
"""


def test_licenses(spark):
    names = "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived " \
            "from this software without specific prior written permission."
    texts = {20: "some text\nReleased under the MIT License.\nmore", 21: "Licensed under the Apache License,\nVersion 2.0.", 22: BSD, 23: BSD + names,
             24: "We discuss the MIT License.", 25: "This work is licensed under CC BY-NC 4.0. Licensed under the GNU General Public License, version 3.",
             26: f"{names}\n{BSD}"}
    docs = frame(spark, [(i, text, None, None, None, None) for i, text in texts.items()] + rows())
    found = sorted((row.doc_id, row.license) for row in licenses.find_licenses(docs.withColumnRenamed("source", "license")).collect())
    assert found == [(20, "MIT"), (21, "Apache-2.0"), (22, "BSD-2-Clause"), (23, "BSD-3-Clause"), (25, "CC-BY-NC-4.0"), (25, "GPL-3.0"), (26, "BSD-2-Clause")]
    assert licenses.find_licenses(frame(spark, [])).count() == 0


MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, " \
      "You can obtain one at https://mozilla.org/MPL/2.0/."
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. """ \
         "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
ASF = APACHE.replace("Licensed under", "The ASF licenses this file to You under")
GNU = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software " \
      "Foundation{} either version {} of the License, or (at your option) any later version."
NOTICES = [(MPL, "MPL-2.0"), (APACHE, "Apache-2.0"), (ASF, "Apache-2.0"), (GNU.format("program", ";", "General Public", ";", "2"), "GPL-2.0"),
           (GNU.format("program", ":", "General Public", ",", "3"), "GPL-3.0"), (GNU.format("library", ";", "Lesser General Public", ";", "2.1"), "LGPL-2.1"),
           (GNU.format("program", ":", "Affero General Public", ",", "3"), "AGPL-3.0")]


def test_license_notices_on_one_line_and_wrapped(spark):
    texts, expected = [], set()
    for notice, name in NOTICES:
        wrapped = [notice] + [textwrap.fill(notice, width) for width in range(24, 100, 5)]
        for text in wrapped + ["/*\n * Copyright 2020 A. Person\n * " + text.replace("\n", "\n * ") + "\n */\ncode();" for text in wrapped]:
            expected.add((len(texts), name))
            texts.append((len(texts), text))
    found = {(row.doc_id, row.license) for row in licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == expected


def test_spdx_identifier_lines(spark):
    lines = {"// SPDX-License-Identifier: MIT\ncode": {"MIT"}, "/* SPDX-License-Identifier: GPL-2.0-only */": {"GPL-2.0"}, "# SPDX-License-Identifier: epl-2.0": {"EPL-2.0"},
             "SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR BSD-3-Clause.": {"GPL-2.0", "BSD-3-Clause"},
             "SPDX-License-Identifier: (MIT AND (LGPL-2.1-or-later OR Zlib))": {"MIT", "LGPL-2.1", "Zlib"}, "SPDX-License-Identifier: NONE": set(),
             "<!-- SPDX-License-Identifier: Apache-2.0 -->": {"Apache-2.0"}, "Use SPDX-License-Identifier lines. MIT": set()}
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {(row.doc_id, row.license) for row in found} == {(i, name) for i, names in enumerate(lines.values()) for name in names}


@pytest.mark.parametrize("slice_characters", [300, 1 << 20])
def test_benchmark_passages(spark, monkeypatch, slice_characters):
    monkeypatch.setattr(decontaminate, "SLICE_CHARACTERS", slice_characters)
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(2, 9)))
    items = [(i, " ".join(word() for _ in range(draw.randrange(8, 60)))) for i in range(12)]
    benchmark = spark.createDataFrame(items + [(90, None), (91, ""), (92, "a"), (None, "x" * 50), items[0]], "item_id long, text string")

    def edited(text, edits):
        for _ in range(edits):
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(["", "q", "qq"[:1] + text[at]]) + text[at + 1:]
        return text

    docs, expected = [], set()
    for i, text in items:
        around = " ".join(word() for _ in range(40))
        budget = decontaminate.edit_budget(len(text), 0.1)
        docs += [(100 + i, f"{around}\n{text.upper()} {around}"), (200 + i, f"{edited(text, budget)}"), (300 + i, f"{around} {edited(text, budget // 2)}"),
                 (400 + i, f"{around} {text[:len(text) // 2]}"), (401 + i, f"{text[len(text) // 2:]} {around}"), (500 + i, around)]
        expected |= {(100 + i, i, True), (200 + i, i, False), (300 + i, i, False)}
    # A short item matches only a document that holds nothing else; one of the odd rows is "a".
    docs, expected = [*docs, (700, " A\n"), (701, "a b")], expected | {(3, 92, True), (700, 92, True)}
    docs = frame(spark, [(i, text, None, None, None, None) for i, text in docs] + rows())
    found = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {x[:2] for x in expected}
    assert all(row.edits == 0 for row in found if row.doc_id < 200)
    assert decontaminate.benchmark_passages(frame(spark, []), benchmark).count() == 0
    assert decontaminate.benchmark_passages(docs, benchmark.limit(0)).count() == 0
    only_short = decontaminate.benchmark_passages(docs, benchmark.where("item_id = 92"))
    assert sorted(map(tuple, only_short.collect())) == [(3, 92, 0, 1), (700, 92, 0, 1)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header class="site"><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies on this site to count visits.</div>
<article><header><h1>A &amp; B</h1></header><p>First   paragraph with <b>bold</b> words<br>and a break.<p>Short.</p>
<div class="ad">Buy a new car today, only this week, at half the price.</div><form><label>Name</label><input name="n"></form>
<p>See <a href="/x">this page</a> for&nbsp;more.</p><section id="comments"><p>I liked this article very much, thank you for it.</p></section>
</article><aside><p>Other stories that you may like to read on this site today.</p></aside><footer>&copy; 2020 Site</footer>"""
UNMARKED = """<body><div><a href="/">Home</a></div><div><a href="/b">All news</a></div>
<div><h1>Ada</h1><p>{0}</p><h2>Early life</h2><p>{0}</p><p>{0}</p><p>So it ended.</p></div><div><a href="/c">About us</a></div><div><a href="/d">Contact</a></div></body>"""


def test_main_text_of_pages(spark):
    long = sentence(3, 60)
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, None), (3, "", None), (4, UNMARKED.format(long), None), (5, "<p>a<b", None), (1, PAGE, "x"),
                                   (6, "<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000, None)], "page_id long, html string, text string")
    tree = page_text.learn(spark)
    found = sorted(map(tuple, page_text.main_text(pages, tree, "html", "page_id").collect()))
    main = "A & B\nFirst paragraph with bold words and a break.\nShort.\nSee this page for more."
    assert found[:5] == [(1, main), (1, main), (2, ""), (3, ""), (4, "\n".join(["Ada", long, "Early life", long, long, "So it ended."]))]
    assert found[6] == (6, "deep")
    assert page_text.main_text(pages.limit(0), tree, "html", "page_id").count() == 0


def own_text(html):
    """The blocks that are not aside."""
    return [block["text"] for block in page_text.page_blocks(html) if not block["aside"]]


def test_class_words_around_the_main_text():
    long, other = sentence(3, 60), sentence(4, 20)
    text = f"<h1>Title</h1><p>{long}</p>"
    comments = f'<section id="comments"><article class="comment"><p>{other}</p></article></section>'
    for page in (f'<div class="layout has-sidebar"><article>{text}</article><div class="sidebar">{other}</div></div>',
                 f'<article class="post no-comments">{text}<p class="no-comments">Comments are closed.</p></article>',
                 f'<div class="social"><article class="share">{text}{comments}</article>{comments}</div>',
                 f'<div id="search-page"><main><div class="widget">{text}</div>{comments}</main></div>',
                 f'<div>{text}</div>{comments}',
                 f'<div class="sidebar-left">{text}</div><div class="sidebar">{other}</div>',
                 f'<div class="post comments-open">{text}</div><div class="related">{other}</div>',
                 f'<article>{text}<div class="comments"><p>{long}</p><p>{long}</p></div></article>'):
        assert own_text(page) == ["Title", long], page
    assert own_text(f'<div class="widget"><p>{long}</p></div><div class="promo">{other}</div>') == [long]
    posts = "".join(f'<article class="post has-comments"><p>{sentence(i, 30)}</p></article>' for i in range(3))
    assert own_text(posts) == [sentence(i, 30) for i in range(3)]
