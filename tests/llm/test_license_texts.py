"""Licences named by their full texts, with any owner's name."""

import pytest

from reelrank.llm import licenses

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
FULL = {
    "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nEveryone is permitted to copy\n",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n",
    "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n",
    "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n",
}


@pytest.fixture(scope="module")
def found(spark):
    # Owners' names are made up.
    texts = {f"{owner}": BSD + THIRD.format(owner) for owner in ("Example Inc.", "the copyright holder", "the University of Somewhere", "Ada & Sons, Ltd.")}
    texts |= {"none": BSD, **FULL, "prose": "They spoke of the Apache. License to fish costs ten crowns.\nVersion 3, 29 June 2007\nNeither the name of the river nor the names of boats.\n"}
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts.values())], "doc_id long, text string")
    names = list(texts)
    out = {name: set() for name in names}
    for row in licenses.find_licenses(docs).collect():
        out[names[row.doc_id]].add(row.license)
    return out


def test_owners_name_is_free(found):
    assert [found[name] for name in ("Example Inc.", "the copyright holder", "the University of Somewhere", "Ada & Sons, Ltd.")] == [{"BSD-3-Clause"}] * 4
    assert found["none"] == {"BSD-2-Clause"} and found["prose"] == set()


def test_full_texts_by_their_titles(found):
    assert {name: found[name] for name in FULL} == {name: {name} for name in FULL}
