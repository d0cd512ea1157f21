"""Words, word hashes and shingles of whole text columns.

The functions work on the Arrow buffers of a text column, many documents at a
time, so their cost is a few passes over the bytes. A word is a run of bytes
other than ASCII white space; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 21

_STEP = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    return mixed((letters + np.uint64(1)) * np.uint64(_STEP))


_CODES = _byte_codes()


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse, from 0."""
    tables = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        table = np.full(length, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table))
    return tables[0], tables[1]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into blocks of whole texts, of about ``size`` bytes.

    Yields the first row, the texts' offsets from 0 (one more than texts) and
    the bytes. A null text is an empty one.
    """
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        until = int(np.searchsorted(ends, ends[row] + size, side="right")) - 1
        until = min(max(until, row + 1), len(column))
        yield row, ends[row : until + 1] - ends[row], data[ends[row] : ends[until]]
        row = until


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one more than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    turns = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(turns & inside[1:]), np.flatnonzero(turns & inside[:-1])
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that touch without white space between
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    size = 1 << max(21, int(len(data) + 1).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and each text's first run.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    starts = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], runs)
    end = np.repeat(first[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(length, np.uint64))
    for k in range(length):
        factor = np.uint64((_STEP * (2 * k + 1)) % (1 << 64))
        total += np.where(at + k < end, padded[at + k] * factor, np.uint64(0))
        total = (total << np.uint64(7)) | (total >> np.uint64(57))
    return mixed(total), starts


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a binary column."""
    for _, offsets, data in text_blocks(column):
        starts, ends, first = word_spans(offsets, data)
        runs, begins = shingle_hashes(word_hashes(starts, ends, data), first, length)
        for k in range(len(offsets) - 1):
            yield np.unique(runs[begins[k] : begins[k + 1]])
