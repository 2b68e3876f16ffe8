"""Token files: the coding word by word, and documents written and read back."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pytest

from marketlens.llm.token_files import BLOCK_IDS, LAYOUTS, decode_ids, encode_ids, read_token_files, write_token_files
from tests.llm.conftest import corpus_rows

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("count", [0, 1, 59, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, 3000])
@pytest.mark.parametrize("top", [1, 2, 200, 50_257, 2**31, 2**32])
def test_ids_come_back(count, top):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, top, count).astype(np.uint64)
    ids[count // 3 : count // 2] = 0
    ids[count // 2 : count // 2 + 1] = 2**32 - 1  # too wide for every row of ids
    words, block_starts = encode_ids(ids)
    assert len(block_starts) == -(-count // BLOCK_IDS)
    assert decode_ids(words, block_starts, count).tolist() == ids.tolist()


def plain_code(ids: list[int]) -> list[int]:
    """One block coded id by id: the layout that holds most of the next ids, short of ids only at the end."""
    words = []
    while ids:
        for selector, (held, bits) in enumerate(LAYOUTS, 1):
            if all(i < 1 << bits for i in ids[:held]):
                words.append(sum((i << bits * slot for slot, i in enumerate(ids[:held])), selector << 60))
                ids = ids[held:]
                break
    return words


def test_words_are_those_of_a_plain_coder():
    rng = np.random.default_rng(4)
    ids = (2 ** rng.uniform(0, 32, 5 * BLOCK_IDS + 9)).astype(np.uint64) - np.uint64(1)
    words, block_starts = encode_ids(ids)
    blocks = [plain_code(ids[start : start + BLOCK_IDS].tolist()) for start in range(0, len(ids), BLOCK_IDS)]
    assert words.tolist() == [word for block in blocks for word in block]
    assert block_starts.tolist() == np.cumsum([0, *map(len, blocks[:-1])]).tolist()


def test_documents_written_and_read_back(spark, corpus, no_documents, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    odd = spark.createDataFrame([(1, "a copy"), (1, "a copy"), (None, "no id <|endoftext|>"), (None, None)], "doc_id long, text string")
    write_token_files(corpus.select("doc_id", "text").union(odd), BYTES, str(tmp_path / "all"))
    found = read_token_files(spark, str(tmp_path / "all")).orderBy("start").collect()
    rows = [*corpus_rows(), (1, "a copy"), (1, "a copy"), (None, "no id <|endoftext|>"), (None, None)]
    wanted = [(doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for doc_id, text in rows]
    read = [(row.doc_id, array("I", bytes(row.ids)).tolist()) for row in found]
    assert sorted(read, key=str) == sorted(wanted, key=str)
    assert [row.doc_id or 0 for row in found] == sorted(row.doc_id or 0 for row in found)
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found[:-1])]).tolist()
    write_token_files(no_documents, BYTES, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
