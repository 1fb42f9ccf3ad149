"""A counting quotient filter that is exact: compact, mergeable counts of short runs of word ids.

A run of up to three word ids of ``bits`` bits each is one packed number. An
invertible permutation spreads these numbers evenly, then the upper ``bits`` are
the quotient and all the others the remainder. The filter keeps its entries in
order of quotient and remainder: for each quotient the length of its run of
remainders, for each remainder a counter. Nothing is cut off, so the ids come
back from the filter and counts are never mixed up.

Filters of different shards have the same order, so they are merged like sorted
lists, and each range of quotients can be merged apart from the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillflow.llm.words import mix

MOST_BITS = 32

_ODD = 0x9E3779B97F4A7C15
_SMALL = 255  # counters from here on are kept apart


@dataclass
class Filter:
    """Entries in order of quotient and remainder, each once, with their counts."""

    quotients: np.ndarray  # uint64
    remainders: np.ndarray  # uint64
    counts: np.ndarray  # int64

    def __len__(self) -> int:
        return len(self.counts)


def split_ids(first: np.ndarray, second: np.ndarray, third: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders of runs of ids (``uint64``, below ``2**bits``)."""
    if bits > MOST_BITS:
        raise ValueError(f"word ids of {bits} bits don't fit: {MOST_BITS} at most")
    upper, lower = _mask(bits), _mask(2 * bits)
    rest = (second << np.uint64(bits)) | third
    quotients = (first + mix(rest)) & upper
    return quotients, (rest * np.uint64(_ODD) + mix(quotients)) & lower


def join_ids(quotients: np.ndarray, remainders: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ids that ``split_ids`` was given."""
    inverse = np.uint64(pow(_ODD, -1, 1 << 64))
    rest = ((remainders - mix(quotients)) * inverse) & _mask(2 * bits)
    return (quotients - mix(rest)) & _mask(bits), rest >> np.uint64(bits), rest & _mask(bits)


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def merge(parts: list[Filter]) -> Filter:
    """One filter with the summed counts of all parts; their entries may be in any order."""
    quotients, remainders, counts = (np.concatenate([getattr(p, c) for p in parts]) for c in ("quotients", "remainders", "counts"))
    order = np.lexsort((remainders, quotients))  # quick on parts that are in order already
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    starts = np.flatnonzero(new)
    summed = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return Filter(quotients[starts], remainders[starts], summed)


def pack(part: Filter, low: int, high: int, bits: int) -> tuple[bytes, bytes, bytes, bytes]:
    """The entries with quotients from ``low`` to below ``high``: run lengths, remainders, counters, large counts."""
    a, b = np.searchsorted(part.quotients, np.array([low, high], np.uint64))
    runs = np.bincount((part.quotients[a:b] - np.uint64(low)).astype(np.int64), minlength=high - low)
    remainders = part.remainders[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _width(bits)]
    counts = part.counts[a:b]
    return (
        runs.astype(np.min_scalar_type(int(runs.max(initial=0)))).tobytes(),
        remainders.tobytes(),
        np.minimum(counts, _SMALL).astype(np.uint8).tobytes(),
        counts[counts >= _SMALL].astype("<i8").tobytes(),
    )


def unpack(packed: tuple[bytes, bytes, bytes, bytes], low: int, high: int, bits: int) -> Filter:
    """The entries that ``pack`` was given."""
    runs, remainders, counters, large = packed
    lengths = np.frombuffer(runs, f"<u{len(runs) // (high - low)}")
    counts = np.frombuffer(counters, np.uint8).astype(np.int64)
    counts[counts == _SMALL] = np.frombuffer(large, "<i8")
    wide = np.zeros((len(counts), 8), np.uint8)
    wide[:, : _width(bits)] = np.frombuffer(remainders, np.uint8).reshape(len(counts), -1)
    quotients = np.repeat(np.arange(low, high, dtype=np.uint64), lengths)
    return Filter(quotients, wide.view("<u8").reshape(-1).astype(np.uint64), counts)


def _width(bits: int) -> int:
    """Bytes of a remainder."""
    return -(-2 * bits // 8)
