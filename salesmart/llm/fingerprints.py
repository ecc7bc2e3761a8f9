"""Words and 64-bit fingerprints of text columns, computed on whole Arrow buffers.

A text column arrives from Spark as one buffer of UTF-8 bytes with row offsets. Every
separator the operators use is an ASCII character, so words can be cut on the bytes, and
the fingerprint of any run of bytes or of words follows from one running sum: a
polynomial hash modulo 2**64 over random codes, mixed at the end. The cost is a few
vector operations per byte whatever the length of the run.

Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough that the arrays made from one slice stay in a processor's cache.
SLICE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(max(size, SLICE_BYTES), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = np.uint64(_BASE_INVERSE)
        _inverses = np.cumprod(steps)
    return _powers, _inverses


class RunHasher:
    """Fingerprints of runs ``codes[start:end]``, equal exactly for equal runs (up to 64-bit chance)."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverses = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def every(self, size: int) -> np.ndarray:
        """Fingerprints of the runs of ``size`` codes from each position on."""
        sums = self._sums[size:] - self._sums[: max(0, len(self._sums) - size)]
        return mix(sums * self._inverses[: len(sums)])


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and a code per byte (equal for bytes that compare equal)."""

    inside: np.ndarray
    codes: np.ndarray


def _rule(separators: bytes, fold_case: bool) -> WordRule:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    codes = BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    return WordRule(inside, codes)


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Runs without white space, compared as they are.
SPACED = _rule(WHITE_SPACE, fold_case=False)
#: Runs without white space, compared without regard to the case of A-Z.
SPACED_FOLDED = _rule(WHITE_SPACE, fold_case=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, without regard to the case of A-Z.
ALPHANUMERIC_FOLDED = _rule(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Words:
    """The words of one slice of texts: byte positions, row within the slice, fingerprint."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    """For each row, and one past the last, the index of its first word."""

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and fingerprint of each run of ``size`` words within one row."""
        last = len(self.rows) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.rows[:last] == self.rows[size - 1 :])
        return at, RunHasher(self.hashes).every(size)[at]


def text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``max_bytes``.

    Yields the first row's index, the bytes, and the rows' offsets into them. A text longer
    than ``max_bytes`` forms a slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        fits = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(len(column), max(row + 1, fits))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Cut the rows of a slice into words."""
    size = len(data)
    inside = rule.inside[data]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    closes = np.zeros(size + 1, bool)
    closes[1:] = inside
    closes[1:size] &= ~inside[1:]
    later = row_starts[row_starts > 0]
    closes[later] = inside[later - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes)
    rows = np.searchsorted(offsets, starts, "right") - 1
    hashes = RunHasher(rule.codes[data])(starts, ends)
    firsts = np.searchsorted(rows, np.arange(len(offsets)))
    return Words(starts, ends, rows, hashes, firsts)
