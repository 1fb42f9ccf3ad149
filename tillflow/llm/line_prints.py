"""Fingerprints of the lines of texts, worked out for a whole Arrow column at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

from tillflow.llm.words import UNSPACED, Piece, mix, pieces

# Put around each letter of a script without spaces, so that it is a word but the line gets no longer.
_EDGE = 0x01
_BYTES = np.arange(256)
_LETTERS = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_CHARACTERS = _LETTERS & ((_BYTES & 0xC0) != 0x80)  # the first byte of each letter
_FIRST_UNSPACED_BYTE = 0xE0
# Lines of up to so many words keep all runs, also those that leave a word out.
_FEW_WORDS, _RUNS = 16, 8
_LINE_BITS = 20  # a piece of a megabyte has fewer lines than this allows

LINES = T.ArrayType(
    T.StructType(
        [
            T.StructField("at", T.IntegerType()),
            T.StructField("line", T.LongType()),
            T.StructField("size", T.IntegerType()),
            T.StructField("bits", T.LongType()),
            T.StructField("runs", T.ArrayType(T.LongType())),
        ]
    )
)


def lettered(lines: pa.Array) -> pa.Array:
    """The lines in lower case, with no characters beyond ASCII but letters."""
    lines = pc.utf8_lower(lines.cast(pa.large_string()))
    data = lines.buffers()[2]
    highest = np.frombuffer(data, np.uint8).max() if data is not None and data.size else 0
    if highest >= 0x80:
        lines = pc.replace_substring_regex(lines, r"[^\p{L}\x00-\x7F]+", " ")
    if highest >= _FIRST_UNSPACED_BYTE:
        lines = pc.replace_substring_regex(lines, f"([{UNSPACED}])", f"{chr(_EDGE)}\\1{chr(_EDGE)}")
    return lines


def simhashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each line, the bits that more than half of its words' hashes have."""
    half = np.diff(np.append(starts, len(hashes))).astype(np.uint64) // np.uint64(2)
    out = np.zeros(len(starts), np.uint64)
    for bit in map(np.uint64, range(32)):
        # Votes for two bits at a time, in the halves of a 64-bit number.
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1 << 32 | 1), starts)
        out |= ((votes & np.uint64(0xFFFFFFFF)) > half).astype(np.uint64) << bit
        out |= ((votes >> np.uint64(32)) > half).astype(np.uint64) << (bit + np.uint64(32))
    return out


def runs_of_words(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of three words by which lines are compared, and how many each line has."""
    sizes = np.diff(np.append(starts, len(hashes)))
    line = np.repeat(np.arange(len(starts)), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(hashes))
    few = sizes <= _FEW_WORDS
    plain, gapped = np.flatnonzero(left >= 3), np.flatnonzero((left >= 4) & few[line])
    run = lambda at, second, third: mix(mix(mix(hashes[at]) + hashes[at + second]) + hashes[at + third])
    runs = np.concatenate([run(plain, 1, 2), run(gapped, 1, 3), run(gapped, 2, 3)])
    line = np.concatenate([line[plain], line[gapped], line[gapped]])
    order = np.argsort((line.astype(np.uint64) << np.uint64(64 - _LINE_BITS)) | (runs >> np.uint64(_LINE_BITS)))
    runs, line = runs[order], line[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])
    runs, line = runs[new], line[new]
    kept = few[line] | (np.arange(len(line)) - np.searchsorted(line, line) < _RUNS)
    return runs[kept], np.bincount(line[kept], minlength=len(starts))


def _lengths(piece: Piece) -> np.ndarray:
    """The length of each line's words with one space wherever something but an edge is between two."""
    letters = np.append(0, np.cumsum(_CHARACTERS[piece.data]))
    spaces = np.append(0, np.cumsum(~_LETTERS[piece.data] & (piece.data != _EDGE)))
    gaps = np.append(0, np.cumsum(spaces[piece.starts[1:]] > spaces[piece.ends[:-1]]))
    last = np.maximum(piece.first[1:] - 1, piece.first[:-1])
    within = gaps[np.minimum(last, len(gaps) - 1)] - gaps[np.minimum(piece.first[:-1], len(gaps) - 1)]
    return letters[piece.offsets[1:]] - letters[piece.offsets[:-1]] + within


def _prints(piece: Piece, least_words: int) -> tuple[np.ndarray, pa.StructArray]:
    """Which rows of a piece have enough words, and the fingerprints of these."""
    sizes = np.diff(piece.first)
    long = sizes >= max(1, least_words)
    hashes = piece.hashes[np.repeat(long, sizes)]
    starts = np.cumsum(sizes[long]) - sizes[long]
    if len(starts):
        place = np.arange(len(hashes)) - np.repeat(starts, sizes[long])
        lines = mix(np.add.reduceat(mix(hashes + mix(place.astype(np.uint64))), starts))
        bits, (runs, counts) = simhashes(hashes, starts), runs_of_words(hashes, starts)
    else:
        lines, bits, runs, counts = hashes, hashes, hashes, starts
    columns = [
        pa.array(lines.view(np.int64)),
        pa.array(_lengths(piece)[long].astype(np.int32)),
        pa.array(bits.view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(runs.view(np.int64))),
    ]
    return long, pa.StructArray.from_arrays(columns, ["line", "size", "bits", "runs"])


def line_prints(texts: pa.Array, least_words: int) -> pa.Array:
    """The lines of each text that have at least ``least_words`` words, with their fingerprints.

    Words are runs of letters in lower case; each letter of a script without
    spaces is one. ``at`` is the line's number in its text, ``line`` a hash of its
    words, ``size`` their length with single spaces between them, ``bits`` the
    line's SimHash and ``runs`` hashes of some of its runs of three words. A null
    text has no lines.
    """
    split = pc.split_pattern(texts, "\n")
    counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = [_prints(piece, least_words) for piece in pieces(lettered(split.flatten()), _LETTERS)]
    long = np.concatenate([np.zeros(0, bool), *(rows for rows, _ in found)])
    offsets = np.append(0, np.cumsum(np.bincount(text[long], minlength=len(texts))))
    names = [field.name for field in LINES.elementType]
    if found:
        prints = pa.concat_arrays([lines for _, lines in found]).flatten()
    else:
        prints = [pa.array([], kind) for kind in (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
    lines = pa.StructArray.from_arrays([pa.array(at[long].astype(np.int32)), *prints], names)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)
