"""Words and word shingles of whole Arrow batches, found with array operations.

An Arrow string column is one byte buffer with an offset for each text, so the
words of every text in a batch are found and hashed at once. Buffers are walked
in blocks of about a megabyte, which bounds memory whatever the batch holds; a
text longer than a block forms a block of its own.

Hashes are 64 bits wide. Equal words and shingles always have equal hashes;
two different shingles collide with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_EXACT_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(12).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
BLANKS = bytes([32, *range(9, 14)])

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that their order is pseudorandom."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers_up_to(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    if len(_powers[0]) < count:
        size = max(count, BLOCK_BYTES + 1)
        for slot, factor in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[slot] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, offsets) blocks of whole texts; a null text is empty."""
    if len(column) > SLICE_ROWS:  # casts copy, so they get a part at a time
        for begin in range(0, len(column), SLICE_ROWS):
            for row, data, offsets in text_blocks(column.slice(begin, SLICE_ROWS)):
                yield begin + row, data, offsets
        return
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, ASCII case ignored, and each text's first place among them (one more at the end)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    finishes = offsets[1:][offsets[1:] > 0] - 1
    last[finishes] = inside[finishes]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes; one with fewer than ``width`` words has its whole sequence as one shingle."""
    count = max(len(words) - width + 1, 0)
    windows = np.zeros(count, np.uint64)
    for place in range(width):
        windows += words[place : place + count] * _PLACES[place]
    windows = mixed(windows)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= width:
            found = np.sort(windows[begin : end - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > begin:
            short = (words[begin:end] * _PLACES[: end - begin]).sum(dtype=np.uint64)
            yield mixed(np.array([short ^ _PLACES[32 + end - begin]], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def column_shingles(column: pa.Array, width: int = 5, separators: bytes = BLANKS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a string column, in order."""
    for _, data, offsets in text_blocks(column):
        yield from shingles(*word_hashes(data, offsets, separators), width)


def part_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts ``data[start:end]`` of a block, byte by byte as they stand."""
    powers, inverses = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])
