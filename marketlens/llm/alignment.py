"""Aligning the tokens of two tokenizers on the bytes of each text.

One tokenizer is byte-level, the other one of sentencepiece. Neither lets a token
cross the single space before a word, so texts are cut into words there, each
distinct word is aligned once, and a document is put together from its words.
The tokenizers' own spans give the coarse cuts of a word. Where a
token is a part of a character, the decoded bytes of the tokens refine them.

How many documents link a pair of ids is counted over the whole corpus. Pairs
travel once for each block of documents and not for each document: a block's
pairs go out to be counted and come back to the documents of that block.
"""

from __future__ import annotations

import hashlib
import json
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import KeptRuns, cuts_words, load_tokenizer, word_starts
from marketlens.llm.tables import written_table
from marketlens.llm.text import part_hashes, text_blocks

#: Words that are encoded as one text.
RUN_WORDS = 300
#: Memory for the aligned words that a worker keeps; one that reaches it starts afresh.
KEPT_BYTES = 128 << 20

#: Sentencepiece writes a space as this character.
_SPACE_MARK = "▁"

_aligners: dict[tuple[str, str], Aligner] = {}


def byte_of_symbol() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable bytes stand for themselves, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}


class TokenRow:
    """The tokens of one text: ids and, in bytes, where each begins and ends."""

    def __init__(self, ids: list[int], ends: np.ndarray, sizes: np.ndarray):
        """``ends`` are where the tokenizer's spans end, ``sizes`` the bytes that each id of the vocabulary stands for."""
        self.ids, self.ends = np.array(ids, np.int64), ends
        # A token that is a part of a character, or has another size than its span, ends where its bytes do.
        decoded = np.cumsum(sizes[self.ids])
        refined = self.ends != decoded
        self.ends[refined] = decoded[refined]
        self.starts = np.concatenate(([0], self.ends[:-1]))

    def keep(self, word_starts: np.ndarray, word_ends: np.ndarray) -> None:
        """Leave out the tokens between words, and number those of each word."""
        self.words = np.minimum(np.searchsorted(word_ends, self.ends), len(word_ends) - 1)
        inside = (self.starts >= word_starts[self.words]) & (self.ends <= word_ends[self.words])
        self.ids, self.starts, self.ends, self.words = (values[inside] for values in (self.ids, self.starts, self.ends, self.words))


def linked_tokens(a: TokenRow, b: TokenRow) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens whose bytes overlap, as places in both rows."""
    first = np.searchsorted(b.ends, a.starts, "right")
    counts = np.searchsorted(b.ends, a.ends) + 1 - first
    close = np.cumsum(counts)
    return np.repeat(np.arange(len(a.ids)), counts), np.repeat(first - close + counts, counts) + np.arange(close[-1] if len(close) else 0)


def grouped_text(a: TokenRow, b: TokenRow) -> tuple[list[str], np.ndarray]:
    """The ids in the order ``a1,a2|b1;a3|b2,b3;``, and the word of each. A group ends where tokens of both rows do."""
    common = np.intersect1d(a.ends, b.ends)
    groups = [np.searchsorted(common, row.ends) for row in (a, b)]
    order = np.argsort(np.concatenate((2 * groups[0], 2 * groups[1] + 1)), kind="stable")
    parts = []
    for row, within, sign in ((a, groups[0], "|"), (b, groups[1], ";")):
        parts += [f"{i}{sign if last else ','}" for i, last in zip(row.ids.tolist(), (common[within] == row.ends).tolist(), strict=True)]
    return [parts[place] for place in order.tolist()], np.concatenate((a.words, b.words))[order]


class Aligner:
    """Aligned words of two tokenizers: A from a byte-level ``.json`` file, B from a ``.model`` file."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = load_tokenizer(a_path, special_as_text=True), SentencePieceProcessor(model_file=b_path)
        symbols, vocabulary = byte_of_symbol(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(symbols[character] for character in token if character in symbols)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, decoded), np.int64) for decoded in (self.a_bytes, self.b_bytes))
        # Texts may be cut only where no token of either vocabulary crosses the cut.
        pieces = [piece.replace(_SPACE_MARK, " ") for i, piece in enumerate(pieces) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        self.by_word = cuts_words(json.loads(self.a.to_str())) and not any(" " in piece.lstrip(" ") or "\n" in piece for piece in pieces)
        crossed = {second for piece in pieces for first, second in zip(piece, piece[1:], strict=False) if first.isascii() and first.isalnum()}
        self.signs = "".join(sorted(set(string.punctuation + "\n") - crossed - {"_"}))
        self.kept = self._nothing_kept()

    @staticmethod
    def _nothing_kept() -> KeptRuns:
        return KeptRuns(np.int64, np.int64, np.uint8)

    def _aligned(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """For some words: their counts (tokens of A, of B, groups), linked id pairs and groups as text, each as values and sizes.

        The words are encoded as one text, each where a token may begin. The result
        is None if a tokenizer changes the text or joins words.
        """
        before = ["" if word[0] == " " else " a" if word[0] in self.signs else " a\n" for word in words]
        text = "".join(map("".join, zip(before, words, strict=True)))
        data = text.encode()
        sizes = np.fromiter((len(word.encode()) for word in words), np.int64, len(words))
        ends = np.cumsum(sizes + np.fromiter(map(len, before), np.int64, len(words)))
        starts = ends - sizes
        bytes_before = np.arange(len(text) + 1)
        if len(data) > len(text):
            bytes_before = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        encoded = self.a.encode(text, add_special_tokens=False)
        pieces = self.b.encode(text[1:], return_type="proto").pieces  # B puts the space before a text itself
        a_ids, b_ids = encoded.ids, [piece.id for piece in pieces]
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != data or b"".join(map(self.b_bytes.__getitem__, b_ids)) != data:
            return None
        a = TokenRow(a_ids, bytes_before[[end for _, end in encoded.offsets]], self.a_sizes)
        b = TokenRow(b_ids, np.array([piece.end for piece in pieces]) + 1, self.b_sizes)
        bounds = np.concatenate((starts[starts > 0], ends))
        if not (np.isin(bounds, a.ends).all() and np.isin(bounds, b.ends).all()):
            return None
        a.keep(starts, ends)
        b.keep(starts, ends)
        a_places, b_places = linked_tokens(a, b)
        parts, part_words = grouped_text(a, b)
        groups = a.words[np.isin(a.ends, b.ends)]
        counts = np.stack([np.bincount(values, minlength=len(words)) for values in (a.words, b.words, groups)], axis=1)
        part_sizes = np.bincount(part_words, np.fromiter(map(len, parts), np.int64, len(parts)), len(words)).astype(np.int64)
        return [
            (counts.ravel(), np.full(len(words), 3)),
            (a.ids[a_places] << 32 | b.ids[b_places], np.bincount(a.words[a_places], minlength=len(words))),
            (np.frombuffer("".join(parts).encode(), np.uint8), part_sizes),
        ]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Align new words, most of them many at a time; one that a tokenizer changes is kept with no tokens."""
        alone = [word[-1].isspace() or " " in word[1:] or _SPACE_MARK in word for word in words]
        runs = [[place] for place, single in enumerate(alone) if single]
        rest = [place for place, single in enumerate(alone) if not single]
        runs += [rest[start : start + RUN_WORDS] for start in range(0, len(rest), RUN_WORDS)]
        nothing = [(np.zeros(3, np.int64), np.array([3])), (np.empty(0, np.int64), np.array([0])), (np.empty(0, np.uint8), np.array([0]))]
        found, places = [], []
        while runs:
            run = runs.pop()
            aligned = self._aligned([words[place] for place in run])
            if aligned is None and len(run) > 1:
                runs += [run[: len(run) // 2], run[len(run) // 2 :]]
                continue
            found.append(aligned or nothing)
            places += run
        if found:
            columns = [tuple(map(np.concatenate, zip(*column, strict=True))) for column in zip(*found, strict=True)]
            self.kept.add_unsorted(keys[places], *columns)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """For each text of a block: its tokens of A and of B, groups, linked pairs in order, and the hash of its groups."""
        if not len(data):
            yield from [(0, 0, 0, np.empty(0, np.int64), "")] * (len(offsets) - 1)
            return
        starts = word_starts(data, offsets, self.signs) if self.by_word else np.unique(offsets[:-1][offsets[:-1] < len(data)])
        ends = np.append(starts[1:], len(data))
        keys = part_hashes(data, starts, ends)
        # A text's first word has no space of its own yet, so it must not be taken for an equal one that has.
        first = np.isin(starts, offsets[:-1])
        keys[first] = ~keys[first]
        keys, at, numbers = np.unique(keys, return_index=True, return_inverse=True)
        if self.kept.nbytes() > KEPT_BYTES:
            self.kept = self._nothing_kept()
        new, text = self.kept.missing(keys), data.tobytes()
        self._learn(keys[new], [(" " if first[i] else "") + text[starts[i] : ends[i]].decode() for i in at[new].tolist()])
        (counts, _), (pairs, pair_sizes), (groups, group_sizes) = (self.kept.runs(keys, numbers, column) for column in range(3))
        counts = counts.reshape(-1, 3)
        bounds = np.searchsorted(starts, offsets)
        pair_ends, group_ends = (np.concatenate(([0], np.cumsum(sizes)))[bounds].tolist() for sizes in (pair_sizes, group_sizes))
        sums = np.diff(np.concatenate((np.zeros((1, 3), np.int64), np.cumsum(counts, axis=0)))[bounds], axis=0).tolist()
        changed = np.diff(np.concatenate(([0], np.cumsum(counts[:, 0] == 0)))[bounds]).tolist()
        groups = groups.tobytes()
        for row, (n_a, n_b, n_groups) in enumerate(sums):
            if changed[row] or not n_a:
                yield 0, 0, 0, np.empty(0, np.int64), ""
            else:
                digest = hashlib.sha256(groups[group_ends[row] : group_ends[row + 1] - 1]).hexdigest()
                yield n_a, n_b, n_groups, pairs[pair_ends[row] : pair_ends[row + 1]], digest


def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two files, loaded once per worker."""
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


_DOCUMENT = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(), "block": pa.int64(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}
_DOCUMENT_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, pairs array<long>, times array<int>"


def _aligned(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each document's counts, its block, and its distinct linked pairs with how often each occurs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                rows, pairs, times = [], [], []
                for n_a, n_b, n_groups, linked, digest in aligner(a_path, b_path).documents(data, offsets):
                    found, counts = np.unique(linked, return_counts=True)
                    rows.append((n_a, n_b, n_groups, len(linked), digest, block))
                    pairs.append(found)
                    times.append(counts.astype(np.int32))
                cuts = pa.array(np.concatenate(([0], np.cumsum([len(found) for found in pairs]))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(values))) for values in (pairs, times)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), list(_DOCUMENT.values())[1:7], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), *columns, *lists], names=list(_DOCUMENT))
                block += 1

    return documents.select("doc_id", "text").mapInArrow(align, _DOCUMENT_COLUMNS)


def _block_pairs(aligned: DataFrame) -> DataFrame:
    """The distinct pairs of each block, with how many of its documents hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end > begin:
                    pairs, documents = np.unique(batch.column(1).slice(begin, end - begin).flatten().to_numpy(), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[begin])), pa.array(pairs), pa.array(documents)], names=["block", "pair", "n"])

    return aligned.select("block", "pairs").mapInArrow(count, "block long, pair long, n long")


def aligned_documents(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of every whole text under two tokenizers.

    Both see the text behind one space. Tokens link where their bytes overlap, and
    the bytes at which tokens of both end cut them into groups. Returns doc_id,
    n_a and n_b (tokens), n_groups, n_links, n_best (links to the partner that most
    documents of the corpus give to that token of A, ties included), count_sum
    (over the links, how many documents hold their pair) and groups_sha256 (of
    ``a1,a2|b1;a3|b2,b3`` in order).

    Null and empty texts, and those that a tokenizer changes, have no tokens:
    zeros and an empty string. Each row counts for itself, even where ids repeat
    or are null. Further columns are ignored.
    """
    aligned = written_table(_aligned(documents, a_path, b_path), "zstd")
    pairs = written_table(_block_pairs(aligned))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("n"))
    best = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    returned = pairs.select("block", "pair").join(counts.withColumn("best", F.col("n") == best), "pair")

    def score(rows: pa.Table, counted: pa.Table) -> pa.Table:
        pair, n, is_best = (counted.column(name).to_numpy() for name in ("pair", "n", "best"))
        order = np.argsort(pair)
        held = rows.column("pairs").combine_chunks()
        sizes = np.diff(np.concatenate(([0], np.cumsum(held.value_lengths().to_numpy()))))
        places = order[np.searchsorted(pair, held.flatten().to_numpy(), sorter=order)]
        times = rows.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        sums = [np.diff(np.concatenate(([0], np.cumsum(values)))[bounds]) for values in (times * is_best[places], times * n[places])]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
        return pa.table([*(rows.column(name) for name in names), *map(pa.array, sums), rows.column("groups_sha256")], names=[*names, "n_best", "count_sum", "groups_sha256"])

    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(score, result)
