from importlib.resources import files

from msglog.llm import licenses
from msglog.tables import load

MIT = next(s for name, s in licenses.RULES if name == "MIT" and len(s) > 1)


def found(docs):
    return {(r["doc_id"], r["license"]): r["n_matches"] for r in licenses.find_licenses(docs).collect()}


def test_rules_match_whole_sequences_only(rows):
    wrapped = "Copyright 2020 someone.\n\n" + "\n  ".join(" ".join(MIT).split(" ")) + "\nEnd"
    docs = rows([
        (1, wrapped), (2, " ".join(MIT[:2])), (3, " ".join([MIT[1], MIT[0], MIT[2]])), (4, None), (5, ""),
        (6, "no end here\nReleased under the MIT License.\nnext"), (7, "x. released  UNDER the mit license! y. Released under the MIT License. z"),
        (8, "Not released under the MIT License."), (6, "no end here\nReleased under the MIT License.\nnext"),
        (9, "a. " * 30_000 + "Licensed under CC BY-NC 4.0."),
    ], {"license": "'clash'", "view": "1"})
    assert found(docs) == {(1, "MIT"): 1, (6, "MIT"): 1, (7, "MIT"): 2, (9, "CC-BY-NC-4.0"): 1}
    assert found(docs.limit(0)) == {}


def test_stated_licences_of_the_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in load(spark, sf001, "documents").collect()}
    lines = {s[0]: name for name, s in licenses.RULES if len(s) == 1}
    want = {(i, name) for i, text in texts.items() for line, name in lines.items() if line in text}
    assert {(r["doc_id"], r["license"]) for r in licenses.document_licenses(spark, sf001).collect()} == want


def test_published_layouts(rows):
    # Every text with its own line breaks and empty lines, as a file of its own and as a comment on top of code.
    texts = [(name, "\n\n".join(paragraphs)) for name, paragraphs in licenses.RULES]
    tops = [f"A title\n\nCopyright (c) 2020 Example\n\n{text}\n\nThe end" for _, text in texts]
    comments = ["/*\n" + "\n".join(f" * {line}".rstrip() for line in file.split("\n")) + "\n */\nint x;" for file in tops]
    want = {(i, name): 1 for i, (name, _) in enumerate(texts * 2)}
    assert found(rows(list(enumerate(tops + comments)))) == want


def test_a_wrapped_notice_with_its_link_on_a_line_of_its_own(rows):
    notice = """# Copyright 2020 Example
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
    assert found(rows([(1, notice), (2, notice.replace("#", "")), (3, notice.replace("either", "neither"))])) == {(1, "Apache-2.0"): 1, (2, "Apache-2.0"): 1}


def test_common_licences_and_the_sample_notice_at_their_end(rows):
    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "LGPL-2.1-or-later", "AGPL-3.0-only", "CC0-1.0", "Unlicense", "GPL-2.0-only"]
    texts = files("msglog.llm").joinpath("license_texts")
    full = ["Apache-2.0", "GPL-3.0-only", "MPL-2.0"]
    docs = [f"# SPDX-License-Identifier: {name}\nimport os" for name in names] + [texts.joinpath(f"{name}.txt").read_text("utf-8") for name in full]
    assert found(rows(list(enumerate(docs)))) == {(i, name): 1 for i, name in enumerate(names + full)}
