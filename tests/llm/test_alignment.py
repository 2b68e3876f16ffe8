"""Aligned tokens against a plain version that compares all tokens of whole texts byte by byte."""

from __future__ import annotations

import functools
import hashlib
import os
import random
from collections import Counter

from marketlens.llm.alignment import aligned_documents, byte_of_symbol
from tests.llm.conftest import corpus_rows

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts with signs that take several bytes or tokens, blanks in rows, and special strings.
ODD = [" a", "a  b", "a   b ", " ", "  ", "x▁y", "<0x41> <s> </s> <|endoftext|>", "日本語 テスト。", "😀👍🏽 ok", "a\tb\n\n c\r\n", "é É ộ", "\x00\x01", "　x y", "naïve café.", "﷽ ﬁ"]


@functools.cache
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=PIECES), byte_of_symbol()


def plain_tokens(text: str):
    a, b, symbols = libraries()
    encoded, b_ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    a_parts = [bytes(symbols[character] for character in token) for token in encoded.tokens]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    return encoded.ids, a_parts, b_ids, b_parts


def spans(parts):
    ends = [sum(map(len, parts[: place + 1])) for place in range(len(parts))]
    return list(zip([0, *ends[:-1]], ends, strict=True)) if ends else []


def plain_alignment(rows):
    found = []
    for doc_id, text in rows:
        a_ids, a_parts, b_ids, b_parts = plain_tokens(text) if text else ([], [], [], [])
        if not text or b"".join(a_parts) != (" " + text).encode() or b"".join(b_parts) != (" " + text).encode():
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links = [(a, b) for a, (a0, a1) in zip(a_ids, a_spans, strict=True) for b, (b0, b1) in zip(b_ids, b_spans, strict=True) if a0 < b1 and b0 < a1]
        groups, begin = [], 0
        for end in sorted({end for _, end in a_spans} & {end for _, end in b_spans}):
            sides = [",".join(str(i) for i, (s, e) in zip(ids, where, strict=True) if begin <= s and e <= end) for ids, where in ((a_ids, a_spans), (b_ids, b_spans))]
            groups.append("|".join(sides))
            begin = end
        found.append((doc_id, len(a_ids), len(b_ids), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    held = Counter(pair for *_, links, _ in found for pair in set(links))
    top = {}
    for (a, _), n in held.items():
        top[a] = max(top.get(a, 0), n)
    return [(doc_id, a, b, g, len(links), sum(held[pair] == top[pair[0]] for pair in links), sum(held[pair] for pair in links), digest) for doc_id, a, b, g, links, digest in found]


def test_alignment_equals_that_of_whole_texts(spark):
    rng = random.Random(2)
    parts = [" ", "  ", "a", "the", "ing", "é", "語", "\n", ".", ",", "😀", " The", "▁", "<s>", "'s", "\t", " "]
    rows = [(i, text) for i, text in corpus_rows() if len(text or "") < 2000]
    rows += [(10_000 + place, text) for place, text in enumerate(ODD + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)])]
    rows += [(None, "no id"), (1, "a copy"), (1, "a copy")]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, pairs string").repartition(4)
    assert sorted(map(tuple, aligned_documents(frame, BYTES, PIECES).collect()), key=str) == sorted(plain_alignment(rows), key=str)


def test_no_documents(no_documents):
    assert aligned_documents(no_documents, BYTES, PIECES).count() == 0
