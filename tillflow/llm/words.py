"""Words, word hashes and shingle sets of whole Arrow text columns in numpy.

A text column arrives as one byte buffer with row offsets. Everything here
works on that buffer at once, in pieces of about a megabyte, so that there is
no Python call per word. A single longer text is one piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Letters of scripts that put no spaces between words, for Python's and Java's regular expressions.
# Each of them counts as a word: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
UNSPACED = "\u0e01-\u0e5b\u0e81-\u0edf\u0f40-\u0fbc\u1000-\u109f\u1780-\u17d3\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0xC4CEB9FE1A85EC53)

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
# A fixed random value for each byte, the same for both cases of A-Z.
_VALUES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]

# Bytes that words consist of. Texts are UTF-8, so bytes from 0x80 are parts of
# characters beyond ASCII.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LETTERS_DIGITS = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_LOWER >= 0x61) & (_LOWER <= 0x7A)) | (_BYTES >= 0x80)
)

_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse; kept for the longest piece so far."""
    global _powers
    if _powers.shape[1] < n:
        out = np.empty((2, n), np.uint64)
        for row, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            out[row] = np.multiply.accumulate(steps)
        _powers = out
    return _powers[:, :n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


def unused(name: str, columns: list[str]) -> str:
    """``name``, longer by underscores if a table has a column of that name in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


@dataclass
class Piece:
    """Some neighbouring rows of a text column, their bytes and their words."""

    data: np.ndarray  # bytes of all rows
    offsets: np.ndarray  # where each row starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    hashes: np.ndarray  # a hash of each word, blind to the case of A-Z
    first: np.ndarray  # number of each row's first word, and the number of words

    def rows(self) -> int:
        return len(self.offsets) - 1

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes().lower()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def cut_rows(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes, each of at least one row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, to
        row = to


def pieces(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Iterator[Piece]:
    """The rows of a text column with their words, in order."""
    data, offsets = text_buffers(texts)
    for a, b in cut_rows(offsets, PIECE_BYTES):
        yield _piece(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], word_bytes)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, alike wherever it stands and blind to the case of A-Z."""
    powers, inverses = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def _piece(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Piece:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    row_edge = np.zeros(len(data) + 1, bool)
    row_edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_edge[1:])) + 1
    return Piece(data, offsets, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring words; rows aren't told apart."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out = out * _STEP + hashes[j : j + n]
    return mix(out + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row, the sorted hashes of its distinct shingles of ``width`` words.

    A text of fewer words has one shingle, of all its words; a text without
    words has none.
    """
    for piece in pieces(texts):
        hashes = window_hashes(piece.hashes, width)
        for a, b in zip(piece.first[:-1].tolist(), piece.first[1:].tolist()):
            if b - a >= width:
                yield np.unique(hashes[a : b - width + 1])
            elif b > a:
                yield window_hashes(piece.hashes[a:b], b - a)
            else:
                yield np.zeros(0, np.uint64)
