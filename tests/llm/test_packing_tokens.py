"""Token counts, ids and packed sequences against the tokenizers library itself."""

from __future__ import annotations

import os
import random
from array import array

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.encoding import encoder
from marketlens.llm.packing import best_fit, pack_documents
from marketlens.llm.tokens import count_tokens, token_counts
from tests.llm.conftest import corpus_rows

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with unusual white space, case, marks and special strings.
ODD = ["", "  ", " a", "a  b", "a   b", "a \n b,\t c.", "it's, don't. 's, A.B, 12, 3.", "a <|endoftext|> b", "<|ENDOFTEXT|>, q", "H̱ ẖ, é É.", "ΟΔΟΣ, İstanbul.", "\x1c a \x85 c", "\r\n a\r\n\r\n  b \n"]


def library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def odd_texts() -> list[str]:
    rng = random.Random(1)
    parts = [*"aB, .'\n\t<|>1É s", "́", "<|endoftext|>", " ", " "]
    return ODD + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)] + [text or "" for _, text in corpus_rows()]


def test_counts_and_ids_are_those_of_the_library():
    texts = odd_texts()
    assert count_tokens(pa.array(texts), BYTES).tolist() == [len(e) for e in library(BYTES).encode_batch(texts, add_special_tokens=False)]
    for path in (BYTES, WORDS):
        assert encoder(path).by_word
        found = [row for _, ids, sizes in encoder(path).encode(pa.array(texts)) for row in np.split(ids, np.cumsum(sizes)[:-1])]
        assert [row.tolist() for row in found] == [e.ids for e in library(path).encode_batch(texts, add_special_tokens=False)]


def test_an_unknown_kind_of_tokenizer_encodes_texts_whole(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"a b": 0, "a": 1, "?": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split("|", "removed")
    tokenizer.save(str(tmp_path / "own.json"))
    own = encoder(str(tmp_path / "own.json"))
    assert not own.by_word
    assert [ids.tolist() for _, ids, _ in own.encode(pa.array(["a b|a", None, "b"]))] == [[0, 1, 2]]


def test_sentencepiece_counts():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert count_tokens(pa.array(ODD), path).tolist() == [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(ODD)]


def test_token_counts_of_documents(corpus, no_documents):
    found = {row.doc_id: (row.n_bytes, row.n_tokens, row.over_limit) for row in token_counts(corpus, BYTES).collect()}
    tokenizer = library(BYTES)
    for doc_id, text in corpus_rows():
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert found[doc_id] == (len((text or "").encode()), n, n > 1024)
    assert token_counts(no_documents, BYTES).count() == 0


def test_packed_sequences_hold_every_token_once(corpus, no_documents):
    frame = pack_documents(corpus, WORDS, 512).toPandas()
    tokenizer = library(WORDS)
    for doc_id, text in corpus_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = frame[frame.doc_id == doc_id].sort_values("piece")
        assert pieces.start.tolist() == list(range(0, len(ids), 512))
        for start, length, part in zip(pieces.start, pieces.length, pieces.ids, strict=True):
            assert array("I", part).tolist() == ids[start : start + 512] and length == len(ids[start : start + 512])
    for _, sequence in frame.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 512
    assert frame.sequence_id.nunique() <= frame.length.sum() / 512 * 1.02 + 1
    assert pack_documents(no_documents, WORDS).count() == 0


def test_repeated_and_missing_ids_keep_their_own_tokens(spark):
    rows = [(7, "one two three"), (7, "four five six"), (7, "four five six"), (None, "seven"), (2**60 + 1, None)]
    frame = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), WORDS, 8).collect()
    tokenizer = library(WORDS)
    wanted = [(doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]) for doc_id, text in rows]
    assert sorted(((row.doc_id, array("I", bytes(row.ids)).tolist()) for row in frame), key=str) == sorted(wanted, key=str)
    assert len({(row.sequence_id, row.offset) for row in frame}) == len(rows)


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 71, 2000)
    numbers, offsets = best_fit(lengths, 100, 4, 5000.0, rule=rule)
    assert np.bincount(numbers, lengths).max() <= 100
    assert np.bincount(numbers).max() <= 4
    assert np.bincount(numbers, lengths**2.0).max() <= 5000
    assert all(offsets[numbers == number].min() == 0 for number in range(50))
