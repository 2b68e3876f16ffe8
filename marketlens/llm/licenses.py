"""Finding licence statements in texts: notice phrases, mentions and identifier tags.

One Aho-Corasick automaton scans the words of each text for all phrases at
once. Where it finds an identifier tag, the expression behind the tag
(``MIT OR Apache-2.0 WITH LLVM-exception``) is parsed with operator precedence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases whose places are counted, with the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further notices that only add labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
}

TAG = "spdx license identifier"

#: Public licence identifiers (SPDX) that carry a version, lower-cased, with their versions.
VERSIONED = {
    "afl": "1.1 1.2 2.0 2.1 3.0",
    "agpl": "1.0 3.0",
    "apache": "1.0 1.1 2.0",
    "apsl": "1.0 1.1 1.2 2.0",
    "artistic": "1.0 2.0",
    "blueoak": "1.0.0",
    "bsl": "1.0",
    "cc-by": "1.0 2.0 2.5 3.0 4.0",
    "cc-by-nc": "1.0 2.0 2.5 3.0 4.0",
    "cc-by-nc-nd": "1.0 2.0 2.5 3.0 4.0",
    "cc-by-nc-sa": "1.0 2.0 2.5 3.0 4.0",
    "cc-by-nd": "1.0 2.0 2.5 3.0 4.0",
    "cc-by-sa": "1.0 2.0 2.5 3.0 4.0",
    "cc0": "1.0",
    "cddl": "1.0 1.1",
    "cdla-permissive": "1.0 2.0",
    "cdla-sharing": "1.0",
    "cecill": "1.0 1.1 2.0 2.1",
    "cpl": "1.0",
    "ecl": "1.0 2.0",
    "epl": "1.0 2.0",
    "eupl": "1.0 1.1 1.2",
    "gfdl": "1.1 1.2 1.3",
    "gpl": "1.0 2.0 3.0",
    "lgpl": "2.0 2.1 3.0",
    "lppl": "1.0 1.1 1.2 1.3a 1.3c",
    "mpl": "1.0 1.1 2.0",
    "mulanpsl": "1.0 2.0",
    "odbl": "1.0",
    "odc-by": "1.0",
    "ofl": "1.0 1.1",
    "osl": "1.0 1.1 2.0 2.1 3.0",
    "pddl": "1.0",
    "php": "3.0 3.01",
    "psf": "2.0",
    "python": "2.0",
    "qpl": "1.0",
    "sspl": "1.0",
    "unicode": "3.0",
    "upl": "1.0",
    "zpl": "1.1 2.0 2.1",
}

#: Public licence identifiers without a version, lower-cased.
SINGLE = frozenset(
    "0bsd beerware bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear bsd-4-clause curl ftl hpnd icu ijg isc json "
    "libpng libtiff mit mit-0 ms-pl ms-rl ncsa openssl postgresql ruby tcl unlicense vim w3c wtfpl x11 zlib".split()
)

#: Public identifiers of exceptions, which stand behind ``with``, lower-cased.
EXCEPTIONS = frozenset(
    "autoconf-exception-2.0 autoconf-exception-3.0 bison-exception-2.2 bootloader-exception classpath-exception-2.0 ecos-exception-2.0 "
    "fltk-exception font-exception-2.0 freertos-exception-2.0 gcc-exception-2.0 gcc-exception-3.1 gpl-cc-1.0 lgpl-3.0-linking-exception "
    "libtool-exception linux-syscall-note llvm-exception ocaml-lgpl-linking-exception openjdk-assembly-exception-1.0 qt-gpl-exception-1.0 "
    "qt-lgpl-exception-1.1 swift-exception u-boot-exception-2.0 universal-foss-exception-1.0 wxwindows-exception-3.1".split()
)

#: Licences whose identifiers may say "this version only" or "or any later one".
GNU = frozenset({"agpl", "gfdl", "gpl", "lgpl"})

PERMISSIVE = frozenset({"0bsd", "apache-2", "bsd", "bsl-1", "cc0", "isc", "mit", "mit-0", "postgresql", "unlicense", "x11", "zlib"})

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAGGED = re.compile(r"(?<![^\W_])spdx[^0-9a-z\n]+license[^0-9a-z\n]+identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?")
#: A-Z become a-z; ASCII characters other than letters and digits become spaces.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def license_label(identifier: str) -> str | None:
    """The label of a licence identifier, or None if there is no such licence.

    A label names the licence and its main version (``GPL-2.0-or-later``: gpl-2).
    Creative Commons, BSD and lesser GNU licences share one label for all
    versions. A ``LicenseRef-`` name, which a project gives to a licence of its
    own, is its own label.
    """
    name = identifier.lower().removesuffix("+")
    if name in SINGLE:
        return "bsd" if name.startswith("bsd-") else name
    if name.startswith("licenseref-"):
        return name
    plain = name.removesuffix("-only").removesuffix("-or-later")
    family, _, version = plain.rpartition("-")
    if version not in VERSIONED.get(family, "").split() or (plain != name and family not in GNU):
        return None
    return family if family.startswith("cc") or family == "lgpl" else f"{family}-{version.removesuffix('.0')}"


def to_postfix(expression: str) -> list[str]:
    """Order an expression for evaluation by the shunting-yard method; ValueError if it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word == "(":
            if not operand_next:
                raise ValueError(expression)
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if operand_next or not waiting:
                raise ValueError(expression)
            waiting.pop()
        elif word in _PRECEDENCE:
            if operand_next:
                raise ValueError(expression)
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif operand_next:
            output.append(word)
            operand_next = False
        else:  # prose after the expression
            break
    if operand_next or "(" in waiting:
        raise ValueError(expression)
    return output + waiting[::-1]


def evaluate(expression: str, allowed: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool]:
    """The labels an expression names, and whether it lets one use the text under allowed licences alone.

    ``or`` needs one allowed side and ``and`` both; ``with`` adds an exception
    to a licence and keeps its verdict. ValueError if the expression is
    malformed or names a licence or an exception that does not exist.
    """
    stack: list[tuple[set[str], bool] | None] = []  # None is an exception
    for token in to_postfix(expression):
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            if left is None or (right is None) != (token == "with"):
                raise ValueError(expression)
            if right is None:
                stack.append(left)
            else:
                stack.append((left[0] | right[0], left[1] or right[1] if token == "or" else left[1] and right[1]))
        elif token in EXCEPTIONS:
            stack.append(None)
        else:
            label = license_label(token)
            if label is None:
                raise ValueError(expression)
            stack.append(({label}, label in allowed))
    result = stack.pop()
    if result is None:
        raise ValueError(expression)
    return result


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**PHRASES, **NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """Word count, phrase places, first and last of them, counted labels, all labels, allowed, score and all spans of one text."""
    words = _words(text)
    joined = f" {b' '.join(words).decode()} "
    places, base, spans, tagged = [], set(), [], False
    word = counted = 0
    for end, phrase in sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(joined)):
        word, counted = word + joined.count(" ", counted, end), end
        if phrase == TAG:
            tagged = True
            continue
        if phrase in PHRASES:
            places.append(word)
            base.add(PHRASES[phrase])
        spans.append({"word": word, "words": phrase.count(" ") + 1, "label": PHRASES.get(phrase) or NOTICES[phrase]})
    noticed, verdicts = bool(spans), []
    word = counted = 0
    for tag in _TAGGED.finditer(text) if tagged else ():
        word, counted = word + len(_words(text[counted : tag.start()])), tag.start()
        try:
            named, allowed = evaluate(tag[1])
        except ValueError:
            continue
        spans += [{"word": word, "words": TAG.count(" ") + 1, "label": label} for label in sorted(named)]
        verdicts.append(allowed)
    spans.sort(key=lambda span: (span["word"], span["words"], span["label"]))
    labels = {span["label"] for span in spans}
    permissive = all(verdicts) if verdicts else labels <= PERMISSIVE if labels else None
    score = 1.0 if verdicts else 0.9 if noticed else 0.0
    return len(words), len(places), places[0] if places else None, places[-1] if places else None, ",".join(sorted(base)), ",".join(sorted(labels)), permissive, score, spans


def license_labels(documents: DataFrame) -> DataFrame:
    """Scan every whole text for licence statements.

    Returns doc_id, n_words, n_base (places of :data:`PHRASES`), first_word and
    last_word (their smallest and largest first word, from 0, or null),
    base_labels, labels (those of notices and tags too; sorted, joined by
    commas), permissive (null without labels) and score, the strength of the
    evidence: 1 for a valid tag, 0.9 for a phrase, else 0. ``spans`` lists where
    each notice or tag starts, its length in words and its label, in text order.
    A null text is empty. An expression that is malformed or names an unknown
    licence gives no label.
    """
    span = pa.struct([("word", pa.int64()), ("words", pa.int64()), ("label", pa.string())])
    fields = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("permissive", pa.bool_()), ("score", pa.float64()), ("spans", pa.list_(span))]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [scan(text.as_py() or "", automaton) for text in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, (_, k) in zip(columns, fields, strict=True))], names=["doc_id", *(n for n, _ in fields)])

    return documents.select("doc_id", "text").mapInArrow(
        scanned,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, permissive boolean, score double, "
        "spans array<struct<word: long, words: long, label: string>>"
    )
