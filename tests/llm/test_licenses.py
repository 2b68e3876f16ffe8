"""Licence scans against a word-by-word search, and expressions worked by hand."""

from __future__ import annotations

import re

import pytest

from marketlens.llm.licenses import PHRASES, evaluate, license_label, license_labels, to_postfix

#: Made-up notices.
TEXTS = [
    None,
    "",
    "Released under the MIT License. Under  the\nMIT-license!",
    "under the mit licenses; apache license, version 2.0; apache license version 20",
    "cc-by-nc cc by nc by nc under the mit license apache license version 2",
    "// SPDX-License-Identifier: (GPL-3.0-only AND MIT) OR Apache-2.0 WITH LLVM-exception",
    "SPDX-License-Identifier: MIT OR )\nSPDX-License-Identifier: BSD-3-Clause",
    "SPDX-License-Identifier: see the file COPYING",
    "cc by nc. é SPDX-License-Identifier: MIT.\n Mozilla Public License, version 2; xSPDX-License-Identifier: ISC\nSPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0",
    "é CC BY NC é" + " word" * 50_000 + " cc by nc",
]


def by_words(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_equal_a_search_word_by_word(spark):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {row.doc_id: row for row in license_labels(frame).collect()}
    for i, text in enumerate(TEXTS):
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == by_words(text)
        assert set(filter(None, found[i].base_labels.split(","))) <= set(filter(None, found[i].labels.split(",")))
    assert found[5].labels == "apache-2,gpl-3,mit" and found[5].permissive and found[5].score == 1
    assert found[6].labels == "bsd"
    assert found[7].labels == "" and found[7].score == 0 and found[7].permissive is None
    assert [tuple(span) for span in found[8].spans] == [(0, 3, "cc-by-nc"), (4, 3, "mit"), (8, 5, "mpl-2"), (17, 3, "gpl-2")]
    assert [tuple(span) for span in found[9].spans] == [(1, 3, "cc-by-nc"), (50_005, 3, "cc-by-nc")]
    assert license_labels(frame.limit(0)).count() == 0


def test_identifiers():
    known = {"MIT": "mit", "GPL-2.0": "gpl-2", "gpl-3.0-or-later": "gpl-3", "LGPL-2.1-only": "lgpl", "Apache-2.0+": "apache-2", "Apache-1.1": "apache-1.1", "CC-BY-NC-4.0": "cc-by-nc", "CC0-1.0": "cc0", "BSD-3-Clause": "bsd", "LicenseRef-House": "licenseref-house"}
    assert {name: license_label(name) for name in known} == known
    assert [license_label(name) for name in ("see", "MIT-only", "Apache-2.0-only", "GPL-4.0", "GPL", "", "LLVM-exception")] == [None] * 7


def test_expressions():
    assert to_postfix("MIT OR GPL-3.0-only AND Apache-2.0 WITH x") == ["mit", "gpl-3.0-only", "apache-2.0", "x", "with", "and", "or"]
    assert evaluate("MIT AND GPL-3.0-only") == ({"mit", "gpl-3"}, False)
    assert evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl-3"}, True)
    assert evaluate("(MIT OR GPL-3.0-only) AND GPL-3.0-only")[1] is False
    for unknown in ("see the file", "MIT OR house-rules", "MIT WITH ISC", "LLVM-exception", "MIT AND LLVM-exception", "LLVM-exception WITH LLVM-exception"):
        with pytest.raises(ValueError):
            evaluate(unknown)
    for broken in ("", "OR MIT", "MIT AND", "(MIT", "MIT)", "()"):
        with pytest.raises(ValueError):
            to_postfix(broken)
