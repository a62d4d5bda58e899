"""Recognising licences by their sentences.

Texts are cut into sentences, which are reduced to lower-case letters and digits.
A sentence known from a licence stands for its identifier, and a licence is found
where identifiers follow each other exactly as in one of its rules.  That makes a
match a matter of counting: the sentences of a rule all have the same distance
between their place in the text and their place in the rule.

Covered are, by their SPDX identifiers:

- full texts: Apache-2.0, BSD-2-Clause, BSD-3-Clause, CC0-1.0, GPL-2.0, GPL-3.0, ISC,
  LGPL-2.1, LGPL-3.0, MIT, MPL-2.0 and Unlicense; a GNU text alone counts as "only";
- the standard notices of Apache-2.0, MPL-2.0 and the GNU licences, AGPL-3.0 included;
- one-line statements and SPDX lines of these and of CC-BY, CC-BY-SA and CC-BY-NC 4.0.

Other licences, and texts with changed words, such as a BSD text that names its
owner in the conditions, are not found.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.llm.common import whole_text
from msglog.tables import load

# Licences by the names that statements use for them.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"),
    "Unlicense": ("the Unlicense",),
    "GPL-2.0-only": ("the GNU General Public License, version 2",),
    "GPL-2.0-or-later": ("the GNU General Public License, version 2 or later",),
    "GPL-3.0-only": ("the GNU General Public License, version 3",),
    "GPL-3.0-or-later": ("the GNU General Public License, version 3 or later",),
    "LGPL-2.1-only": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-2.1-or-later": ("the GNU Lesser General Public License, version 2.1 or later",),
    "LGPL-3.0-only": ("the GNU Lesser General Public License, version 3",),
    "LGPL-3.0-or-later": ("the GNU Lesser General Public License, version 3 or later",),
    "AGPL-3.0-only": ("the GNU Affero General Public License, version 3",),
    "AGPL-3.0-or-later": ("the GNU Affero General Public License, version 3 or later",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
}

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation, {version}.

This {work} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind}General Public License for more details.
"""
_GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))

# What follows this line in a licence's file explains how to apply it, and is often left out.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _published() -> list[tuple[str, str]]:
    """Every licence's texts, notices and statements in their published layout."""
    found = [(name, f"{verb} {title}.") for name, titles in NAMES.items() for title in titles
             for verb in ("Licensed under", "Released under", "This work is licensed under")]
    found += [(name, f"SPDX-License-Identifier: {name}") for name in NAMES]
    found += [("Apache-2.0", APACHE_NOTICE), ("MPL-2.0", MPL_NOTICE)]
    for name, kind, number in _GNU:
        for work in ("program", "library"):
            found.append((f"{name}-only", GNU_NOTICE.format(work=work, kind=kind, version=f"version {number} of the License")))
            found.append((f"{name}-or-later", GNU_NOTICE.format(
                work=work, kind=kind, version=f"either version {number} of the License, or (at your option) any later version")))
    for file in sorted(files("msglog.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        found.append((name, text))
        if _END_OF_TERMS in text:
            found.append((name, text[: text.index(_END_OF_TERMS)]))
        if name.startswith("BSD"):
            found.append((name, re.sub(r"(?m)^\d\. ", "* ", text)))
    return found


# Rules: a licence's SPDX identifier and the paragraphs that announce it or make up its text, in order.
RULES = tuple((name, tuple(re.split(r"\n\s*\n", text.strip()))) for name, text in _published())

# A sentence ends after its final marks and white space.
_MARKS = r"(?<=[.!?])\s[^\p{L}\p{N}]*"
# Paragraphs are parted by lines without letters and digits, such as the empty lines of a comment.
_PARAGRAPHS = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"


def sentence_views(text: Column) -> list[Column]:
    """The sentences of a text, once with the ends of paragraphs as ends of sentences and once without."""
    return [F.split(text, f"{_MARKS}|{_PARAGRAPHS}"), F.split(text, _MARKS)]


def normalised(sentence: Column) -> Column:
    """Letters and digits in lower case, with one space for all that lies between them; links lose their http or https."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}\p{N}]+|^)(?:https?://)?", " "))


def rule_sentences(spark: SparkSession, rules=RULES) -> DataFrame:
    """One row per sentence of every rule and view: the rule, its licence and length, and the sentence's place in it."""
    texts = spark.createDataFrame([(i, name, "\n\n".join(parts)) for i, (name, parts) in enumerate(rules)], "rule int, license string, text string")
    return (
        texts.select("rule", "license", F.explode(F.array_distinct(F.array(*sentence_views(F.col("text"))))).alias("sentences"))
        .select(F.xxhash64("rule", "sentences").alias("rule"), "license", F.size("sentences").alias("length"), F.posexplode("sentences").alias("step", "sentence"))
        .select("rule", "license", "length", "step", F.xxhash64(normalised(F.col("sentence"))).alias("sentence_id"))
    )


def find_licenses(docs: DataFrame, rules=RULES) -> DataFrame:
    """One row per document and licence found in it, with how often and at which sentence it starts first.

    Line breaks count once as white space, for notices that are wrapped, and once as
    sentence ends, for notices on a line of their own.  A notice inside a longer text
    that is found, such as the sample at the end of a licence, does not count.
    Documents without a licence, null and empty texts give no rows; rows that repeat
    give the same one row.  The rules are few and fixed, so every task holds them, and
    only sentences known from a rule leave the task that reads them.
    """
    text = whole_text()
    lines = F.split(text, r"\n")
    views = F.array(*sentence_views(text), lines, F.flatten(F.transform(lines, lambda line: F.split(line, _MARKS))))
    known = rule_sentences(docs.sparkSession, rules)
    found = (
        docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(views).alias("view", "sentences"))
        .select("doc_id", "text_id", "view", F.posexplode("sentences").alias("place", "sentence"))
        .select("doc_id", "text_id", "view", "place", F.xxhash64(normalised(F.col("sentence"))).alias("sentence_id"))
        .join(F.broadcast(known), "sentence_id")
    )
    whole = (
        found.groupBy("doc_id", "text_id", "view", "rule", "license", "length", (F.col("place") - F.col("step")).alias("start"))
        .agg(F.countDistinct("step").alias("steps")).where("steps = length")
    )
    before = Window.partitionBy("doc_id", "text_id", "view").orderBy("start", F.desc("length"), "license").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    outer = whole.withColumn("inside", F.coalesce(F.max(end).over(before) >= end, F.lit(False))).where("NOT inside")
    per_view = outer.groupBy("doc_id", "license", "text_id", "view").agg(F.countDistinct("start").alias("n"), F.min("start").alias("first"))
    return per_view.groupBy("doc_id", "license").agg(F.max("n").alias("n_matches"), F.min("first").alias("first_sentence"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that a folder's ``documents`` state or contain."""
    return find_licenses(load(spark, folder, "documents"))
