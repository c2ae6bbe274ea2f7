"""Licence recognition by sentences.

Texts are cut into sentences, which are normalised and looked up in a table of
known licence sentences. A document then reads as a sequence of sentence
identifiers, and ordered rules say which sequences are which licence. All of it
runs as Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from reelrank.llm.spdx import IDENTIFIERS

# Identifiers of known sentences, and the sentences in normal form: lower case, words and numbers only.
SENTENCES = {
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-basis": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
                    "as is basis without warranties or conditions of any kind either express or implied",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
                 "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
                 "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
                 "furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is-mit": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
                 "of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
                 "that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
                 "conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
                  "disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "mpl": "this source code form is subject to the terms of the mozilla public license v. 2.0",
}
# GNU licences: short name, name in texts, and versions.
GNU = [("GPL", "general public", ["1.0", "2.0", "3.0"]), ("AGPL", "affero general public", ["3.0"]),
       ("LGPL", "lesser general public", ["2.1", "3.0"]), ("LGPL", "library general public", ["2.0"])]
LATER = ["", " or later", " or any later version", " or at your option any later version"]
# The second title line of full licence texts.
DATES = {"GPL-1.0": "version 1 february 1989", "GPL-2.0": "version 2 june 1991", "GPL-3.0": "version 3 29 june 2007", "AGPL-3.0": "version 3 19 november 2007",
         "LGPL-2.0": "version 2 june 1991", "LGPL-2.1": "version 2.1 february 1999", "LGPL-3.0": "version 3 29 june 2007",
         "Apache-2.0": "version 2.0 january 2004"}
TITLES = {"apache license": "Apache", **{f"gnu {name} license": short for short, name, _ in GNU}}
# Which sequences of sentences make a licence. Earlier rules come first and use up their sentences.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is-mit"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2.0", "apache-comply", "apache-copy", "apache-basis"]),
    ("Apache-2.0", ["apache-2.0", "apache-comply"]),
    ("Unlicense", ["unlicense"]),
    ("MPL-2.0", ["mpl"]),
    *[(spdx, [f"{spdx.split('-')[0].lower()}-title", f"dated-{date.replace(' ', '-')}"]) for spdx, date in DATES.items()],
    # A semicolon parts the notice from its version.
    *[(f"{short}-{v}", [f"{short.lower()}-notice", f"version-{v}"]) for short, v in sorted({(short, v) for short, _, versions in GNU for v in versions})],
]
# Licences that are named in one sentence: SPDX name, and how texts write it.
NAMES = {
    "MIT": ["the mit license", "mit"],
    "ISC": ["the isc license"],
    "BSD-2-Clause": ["the bsd 2 clause license", "the simplified bsd license"],
    "BSD-3-Clause": ["the bsd 3 clause license", "the new bsd license"],
    "MPL-2.0": ["the mozilla public license version 2.0", "the mozilla public license v. 2.0", "the mozilla public license 2.0"],
    **{f"Apache-{v}": [f"the apache license version {v}", f"the apache license version {v} the license", f"the apache license {v}", f"apache {v}"]
       for v in ("1.1", "2.0")},
    **{f"CC-{kind}-{v}": [f"cc {kind.lower().replace('-', ' ')} {v}", f"a creative commons {name} {v} international license"]
       for kind, name in (("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-ND", "attribution noderivatives"), ("BY-NC", "attribution noncommercial"),
                          ("BY-NC-SA", "attribution noncommercial sharealike"), ("BY-NC-ND", "attribution noncommercial noderivatives"))
       for v in ("2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": ["cc0 1.0", "the cc0 1.0 universal license"],
}
for _short, _name, _versions in GNU:
    for _v in _versions:
        NAMES.setdefault(f"{_short}-{_v}", []).extend(
            [f"the gnu {_name} license {sign}{number}{later}" for sign in ("version ", "v. ", "v") for number in {_v, _v.removesuffix(".0")} for later in LATER]
            + [f"{_short.lower()} {_v}"])
OPENINGS = ["licensed under", "released under", "distributed under", "available under"]
SUBJECTS = ["", "this work is ", "this project is ", "this software is ", "this file is ", "this program is ", "this document is ", "this code is "]


# Words that a line begins with only where a sentence begins.
FIRST_WORDS = r"Licensed|Released|Distributed|Available|This|Permission|Redistribution|You[^\p{L}]+may|The[^\p{L}]+ASF"
# White space after a sentence or a part of one, but not that in "v. 2.0",
# nor that in "Example Inc. nor the names of".
ENDS = r"(?<=[.!?:;])(?!(?<=\b[vV]\.)[^\p{L}\p{N}]+\p{N}|\s+nor\s+the\s+names\b)\s+"
# Where a known sentence has a free place for the owner's name, and how the sentence fills it.
OWNER = r"^neither the names? of .{1,300}? nor the names of (?:its|their|the) contributors"
HOLDER = "neither the name of the copyright holder nor the names of its contributors"
# The licences in a line like "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR MIT".
_ID = r"[A-Za-z0-9](?:[\w.:-]*[A-Za-z0-9])?\+?"
SPDX_LINE = rf"SPDX-License-Identifier:([ \t(]*{_ID}(?:[ \t)]+(?:AND|OR|WITH|and|or|with)[ \t(]+{_ID})*)"
SPDX_SENTENCE = "spdx license identifier "


def gnu_notices() -> list[tuple[str, str, str | None]]:
    """The sentences of "you can redistribute it under the terms of the GNU ... License", as :func:`known_sentences`."""
    found: list[tuple[str, str, str | None]] = []
    for short, name, versions in GNU:
        for subject in ("", *[f"this {work} is free software " for work in ("program", "library", "software", "file")]):
            for can in ("can", "may"):
                terms = f"{subject}you {can} redistribute it and or modify it under the terms of the gnu {name} license"
                published = " as published by the free software foundation"
                found.append((terms + published, f"{short.lower()}-notice", None))
                for v in versions:
                    for number in {v, v.removesuffix(".0")}:
                        ends = [f"{published} {either}version {number}{of}{later}" for either in ("", "either ") for of in ("", " of the license") for later in LATER]
                        ends += [f" {sign}{number}{later}{end}" for sign in ("version ", "v. ", "v") for later in LATER for end in ("", published)]
                        found += [(terms + end, f"{short}-{v}".lower(), f"{short}-{v}") for end in ends]
    return found + [(f"{either}version {number}{of}{later}", f"version-{v}", None)
                    for v in sorted({v for *_, versions in GNU for v in versions}) for number in {v, v.removesuffix(".0")}
                    for either in ("", "either ") for of in ("", " of the license") for later in LATER]


def known_sentences() -> list[tuple[str, str, str | None]]:
    """``(sentence, identifier, licence)`` of all known sentences; the licence is null where a sentence alone does not name one."""
    named = [(f"{subject}{opening} {name}", spdx) for spdx, names in NAMES.items() for name in names
             for opening in OPENINGS for subject in SUBJECTS]
    named += [(f"the asf licenses this file to you under {name}", "Apache-2.0") for name in NAMES["Apache-2.0"]]
    named += [(SPDX_SENTENCE + re.sub("[^a-z0-9.]+", " ", spdx.lower()), spdx) for spdx in IDENTIFIERS]
    titles = [(text, f"{short.lower()}-title", None) for text, short in TITLES.items()] + [(date, f"dated-{date.replace(' ', '-')}", None) for date in DATES.values()]
    titles.append(("mozilla public license version 2.0", "mpl-2.0", "MPL-2.0"))
    known = [(text, name, None) for name, text in SENTENCES.items()] + titles + gnu_notices() + [(text, spdx.lower(), spdx) for text, spdx in named]
    return list({row[0]: row for row in known}.values())


def spdx_sentences(text: Column) -> Column:
    """A sentence for each licence in the SPDX identifier lines of ``text``."""
    def licences(line: Column) -> Column:
        names = F.split(F.regexp_replace(line, r"(?i)\s+with\s+\S+", ""), r"(?i)[\s()]+(?:and|or)[\s()]+")
        return F.transform(names, lambda name: F.concat(F.lit(SPDX_SENTENCE), F.regexp_replace(name, r"(-only|-or-later|\+)\)*$", "")))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), licences))


def normal_form(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces, without full stops at the end."""
    plain = F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+", " ")), r"[. ]+$", "")
    return F.when(plain.startswith("neither the name"), F.regexp_replace(plain, OWNER, HOLDER)).otherwise(plain)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, license, sentences)`` for each licence that a document states, with the identifiers of all its licence sentences.

    Licences carry their SPDX names, without ``-only`` or ``-or-later``. Lines
    are read both as sentences of their own and as parts of wrapped ones. Texts
    without a licence, null and empty ones have no row. Rows that repeat an id
    count as one document. Further columns are ignored. GNU notices count if
    they give a version, and SPDX identifier lines if the identifier is on the SPDX list.
    """
    spark = docs.sparkSession
    # These tables are constants of this module, so every task can hold them.
    known = F.broadcast(spark.createDataFrame(known_sentences(), "sentence string, name string, license string"))
    ordered = F.array(*[F.struct(F.lit(spdx).alias("license"), F.lit("|" + "|".join(names) + "|").alias("names")) for spdx, names in RULES])
    text = F.col(text_col)
    # Wrapped sentences go on to a line without words or one that begins a sentence.
    wrapped = rf"{ENDS}|\n(?=[^\p{{L}}\p{{N}}\n]*(?:\n|(?:{FIRST_WORDS})\b))"
    readings = F.array(*[F.concat(F.split(text, ends), spdx_sentences(text)) for ends in (wrapped, rf"{ENDS}|\n")])
    sentences = (docs.select(F.col(id_col).alias("id"), F.posexplode(readings).alias("reading", "sentences"))
                 .select("id", "reading", F.posexplode("sentences").alias("place", "sentence"))
                 .select("id", "reading", "place", normal_form(F.col("sentence")).alias("sentence")))
    sequences = (sentences.join(known, "sentence").groupBy("id", "reading")
                 .agg(F.array_sort(F.collect_list(F.struct("place", "name", "license"))).alias("found"))
                 .select("id", "found", F.transform("found", lambda x: x["name"]).alias("sentences")))
    # Neighbours share no bar, so that a rule that is cut out leaves the others whole.
    start = F.struct(F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")).alias("left"), F.array().cast("array<string>").alias("licenses"))

    def apply(state: Column, rule: Column) -> Column:
        names = F.replace(rule["names"], F.lit("|"), F.lit("||"))
        names = F.substring(names, F.lit(2), F.length(names) - 2)
        return F.when(F.contains(state["left"], names), F.struct(
            F.replace(state["left"], names, F.lit("")).alias("left"),
            F.array_append(state["licenses"], rule["license"]).alias("licenses"))).otherwise(state)

    state = F.aggregate(ordered, start, apply)
    # Sentences that no rule used up and that name a licence by themselves.
    alone = F.transform(F.filter("found", lambda x: x["license"].isNotNull() & F.contains(F.col("state.left"), F.concat(F.lit("|"), x["name"], F.lit("|")))),
                        lambda x: x["license"])
    return (sequences.withColumn("state", state)
            .select("id", "sentences", F.explode(F.array_distinct(F.concat("state.licenses", alone))).alias("license"))
            .groupBy("id", "license").agg(F.max("sentences").alias("sentences")).withColumnRenamed("id", id_col))
