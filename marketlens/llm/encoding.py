"""Token ids of whole texts with each distinct word encoded once.

A corpus repeats its words. Texts are cut at places that no token can cross, and
only words that the worker has not met yet go to the tokenizer. Ids are kept in
arrays under the hashes of their words and put together with array operations.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from marketlens.llm.text import part_hashes, text_blocks

#: Texts that go to the tokenizer at once.
BATCH_BYTES = 256 << 10
#: Memory for the words that a worker keeps; one that reaches it starts afresh.
KEPT_BYTES = 64 << 20

_SPACE, _LINE_BREAK = 32, 10
#: Bytes that blanks begin with: those of ASCII, and the first bytes of all others in UTF-8.
_BLANKS = np.zeros(256, bool)
_BLANKS[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[list((string.ascii_letters + string.digits).encode())] = True

_encoders: dict[str, WordEncoder] = {}


def balanced_batches(texts: Iterable[str], batch_bytes: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Cut a run of texts into batches of about ``batch_bytes``; a longer text makes a batch of its own."""
    batch: list[str] = []
    filled = 0
    for text in texts:
        size = len(text) if text.isascii() else len(text.encode())
        if batch and filled + size > batch_bytes:
            yield batch
            batch, filled = [], 0
        batch.append(text)
        filled += size
    if batch:
        yield batch


def word_starts(data: np.ndarray, offsets: np.ndarray, signs: str = "") -> np.ndarray:
    """Where the words of a block of texts begin: at each text's start and at single spaces before visible characters.

    With ``signs``, a sign behind an ASCII letter or digit and the line after a
    single line break begin words as well.
    """
    if not len(data):
        return np.empty(0, np.int64)
    before, after = np.roll(data, 1), np.roll(data, -1)
    cut = (data == _SPACE) & (before != _SPACE) & ~_BLANKS[after]
    cut[offsets[1:][offsets[1:] > 0] - 1] = False  # what follows the last character of a text is another text
    if signs:
        listed = np.zeros(256, bool)
        listed[list(signs.encode())] = True
        cut |= listed[data] & _LETTERS[before]
        cut |= (before == _LINE_BREAK) & ~_BLANKS[np.roll(data, 2)] & ~_BLANKS[data]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    # A cut needs the character before it in the same text.
    second = offsets[:-1][np.diff(offsets) > 1] + 1
    cut[second] &= data[second] != _SPACE
    cut[second] &= data[second - 1] != _LINE_BREAK
    return np.flatnonzero(cut)


def load_tokenizer(path: str, special_as_text: bool = False):
    """A tokenizers ``.json`` file without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def cuts_words(settings: dict) -> bool:
    """Whether a tokenizer is known to part tokens at spaces and between a word and the sign behind it.

    That holds for byte-level vocabularies with their usual pattern, and for a
    pattern that keeps letters apart and removes blanks.
    """
    steps = settings.get("pre_tokenizer") or {}
    first = steps.get("pretokenizers", [steps])[0]
    pattern = str((first.get("pattern") or {}).get("Regex"))
    byte_level = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
    by_pattern = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and r"[\p{L}]+" in pattern and r"[^\s\p{L}\p{N}]+" in pattern
    normalizer = settings.get("normalizer") or {"normalizers": []}
    plain = {"NFC", "Lowercase", "Replace"} if by_pattern else set()
    special = [token["content"] for token in settings["added_tokens"]]
    return bool(byte_level or by_pattern) and all(step["type"] in plain for step in normalizer.get("normalizers", [normalizer])) and " " not in "".join(special)


class KeptRuns:
    """Runs of numbers, one in each column, under the 64-bit hash of their word.

    With one column of ids a million words take about 40 MB. Two of a million
    words share a hash with a chance of about 3e-8.
    """

    def __init__(self, *kinds: type) -> None:
        self.keys = np.empty(0, np.uint64)
        self.columns = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, kind)) for kind in kinds]

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """The places of the keys, which are sorted, that are not kept yet."""
        places = np.searchsorted(self.keys, keys)
        known = places < len(self.keys)
        known[known] = self.keys[places[known]] == keys[known]
        return np.flatnonzero(~known)

    def add(self, keys: np.ndarray, *runs: tuple[np.ndarray, np.ndarray]) -> None:
        """Keep new keys, which are sorted, with the values of their runs, one after the other, and the sizes of the runs."""
        places = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, places, keys)
        for column, (values, sizes) in enumerate(runs):
            starts, kept_sizes, kept = self.columns[column]
            starts = np.insert(starts, places, len(kept) + np.cumsum(sizes) - sizes)
            self.columns[column] = (starts, np.insert(kept_sizes, places, sizes), np.concatenate((kept, values)))

    def add_unsorted(self, keys: np.ndarray, *runs: tuple[np.ndarray, np.ndarray]) -> None:
        """Like ``add`` for keys in any order."""
        order = np.argsort(keys)
        moved = []
        for values, sizes in runs:
            starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
            ends = np.cumsum(sizes)
            moved.append((values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])], sizes))
        self.add(keys[order], *moved)

    def runs(self, keys: np.ndarray, chosen: np.ndarray, column: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``keys[chosen]`` one after the other, and their sizes; the keys are sorted and kept."""
        starts, sizes, values = self.columns[column]
        places = np.searchsorted(self.keys, keys)
        sizes = sizes[places][chosen].astype(np.int64)
        ends = np.cumsum(sizes)
        return values[np.repeat(starts[places][chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def nbytes(self) -> int:
        return self.keys.nbytes + sum(array.nbytes for column in self.columns for array in column)


class WordEncoder:
    """The ids of texts under one ``tokenizers`` file, as its library gives them without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        settings = json.loads(self.tokenizer.to_str())
        self.by_word = cuts_words(settings)
        # Special strings are found before a text is cut into words, so no cut may fall into one.
        special = "".join(token["content"] for token in settings["added_tokens"])
        self.signs = "".join(set(string.punctuation + "\n") - set(special) - {"_"})
        vocabulary, suffix = self.tokenizer.get_vocab(), settings["model"].get("end_of_word_suffix")
        # The tokens that end a word, or else those that begin one with its space ("Ġ" in byte-level vocabularies).
        self.marks_end = bool(suffix)
        self.marks = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marks[[i for token, i in vocabulary.items() if (token.endswith(suffix) if suffix else token[:1] == "Ġ")]] = True
        self.kept = KeptRuns(np.uint32)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts one after the other, and how many each has."""
        ids = [array("I", encoding.ids) for batch in balanced_batches(texts) for encoding in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        return np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encoded`` for letters behind a space, many to a text, which is parted again at the tokens that mark words."""
        ids, _ = self._encoded(["".join(words[start : start + 50]) for start in range(0, len(words), 50)])
        marked = np.flatnonzero(self.marks[ids])
        ends = marked + 1 if self.marks_end else np.append(marked[1:], len(ids))
        return (ids, np.diff(ends, prepend=0)) if len(marked) == len(words) else self._encoded(words)

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts, and how many each text has."""
        starts = word_starts(data, offsets, self.signs)
        ends = np.append(starts[1:], len(data))
        keys, first, numbers = np.unique(part_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if self.kept.nbytes() > KEPT_BYTES:
            self.kept = KeptRuns(np.uint32)
        new = self.kept.missing(keys)
        at, text = first[new], data.tobytes()
        words = [text[start:end].decode() for start, end in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        plain = np.fromiter((word[0] == " " and word[1:].isalpha() and word.isascii() for word in words), bool, len(words))
        for chosen, encoded in ((plain, self._encoded_words), (~plain, self._encoded)):
            if chosen.any():
                self.kept.add(keys[new[chosen]], encoded([words[place] for place in np.flatnonzero(chosen)]))
        ids, sizes = self.kept.runs(keys, numbers)
        before = np.concatenate(([0], np.cumsum(sizes)))
        return ids, np.diff(before[np.searchsorted(starts, offsets)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of about a megabyte of texts: the first row, all ids one after the other, and how many each text has.

        Ids are unsigned 32-bit numbers. A null text has none.
        """
        for row, data, offsets in text_blocks(texts):
            if self.by_word and len(data):
                yield row, *self._block(data, offsets)
            else:
                yield row, *self._encoded([text or "" for text in texts.slice(row, len(offsets) - 1).to_pylist()])


def encoder(path: str) -> WordEncoder:
    """The encoder of a file, loaded once per worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
