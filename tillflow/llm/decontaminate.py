"""Find benchmark items in training texts, word window by word window.

Each benchmark item gives its windows of neighbouring words. Their hashes are
a small set that every task holds, and each text is scanned against it once,
without a shuffle. A hit counts only after its words were compared with the
item's.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.words import LETTERS_DIGITS, Piece, pieces, window_hashes
from tillflow.session import materialize

_FILTER_BITS = 20

_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField(
            "spans", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("after", T.LongType())]))
        ),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


_ARROW_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


@dataclass
class ItemWindows:
    """Where benchmark items have each window hash, and a bit table that rules out most others."""

    width: int
    ids: list[str] = field(default_factory=list)
    words: list[list[bytes]] = field(default_factory=list)
    places: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    hashes: np.ndarray = None
    maybe: np.ndarray = None

    def close(self) -> "ItemWindows":
        self.hashes = np.array(sorted(self.places), np.uint64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return self

    def found(self, piece: Piece) -> Iterator[tuple[int, int, set[str]]]:
        """Row, word number and items of each window of a text that is an item's."""
        windows = window_hashes(piece.hashes, self.width)
        at = np.flatnonzero(self.maybe[windows >> np.uint64(64 - _FILTER_BITS)])
        at = at[np.isin(windows[at], self.hashes)]
        rows = np.searchsorted(piece.first, at, "right") - 1
        inside = at + self.width <= piece.first[rows + 1]
        for row, i in zip(rows[inside].tolist(), at[inside].tolist()):
            words = [piece.word(j) for j in range(i, i + self.width)]
            places = self.places[int(windows[i])]
            if items := {self.ids[k] for k, j in places if self.words[k][j : j + self.width] == words}:
                yield row, i - int(piece.first[row]), items


def item_windows(ids: list[str], texts: list[str | None], width: int) -> list[ItemWindows]:
    """The windows of benchmark items, a table for each width.

    An item of fewer than ``width`` words, but not none, is one window of its
    own width.
    """
    tables: dict[int, ItemWindows] = {}
    row = 0
    for piece in pieces(pa.array(texts, pa.string()), LETTERS_DIGITS):
        for a, b in zip(piece.first[:-1].tolist(), piece.first[1:].tolist()):
            own = min(width, b - a)
            if own:
                table = tables.setdefault(own, ItemWindows(own))
                for j, h in enumerate(window_hashes(piece.hashes[a:b], own).tolist()):
                    table.places[h].append((len(table.ids), j))
                table.ids.append(ids[row])
                table.words.append([piece.word(i) for i in range(a, b)])
            row += 1
    return [t.close() for t in tables.values()]


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, after in sorted(spans):
        if out and first <= out[-1]["after"]:
            out[-1]["after"] = max(out[-1]["after"], after)
        else:
            out.append({"first": first, "after": after})
    return out


def _scan(shared: Broadcast):
    """A column function that adds what texts share with the broadcast items to earlier findings."""

    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, at = [], 0
        for piece in pieces(texts, LETTERS_DIGITS):
            spans, items = defaultdict(list), defaultdict(set)
            for table in shared.value:
                for row, word, ids in table.found(piece):
                    spans[row].append((word, word + table.width))
                    items[row] |= ids
            for row, n in enumerate(np.diff(piece.first).tolist()):
                before = earlier[at].as_py() or {"spans": [], "items": []}
                own = [(s["first"], s["after"]) for s in before["spans"]] + spans[row] if row in spans else None
                rows.append(
                    {
                        "n_words": n,
                        "spans": _merged(own) if own else before["spans"],
                        "items": sorted(items[row].union(before["items"])) if row in items else before["items"],
                    }
                )
                at += 1
        return pa.array(rows, _ARROW_FOUND)

    return scan


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    out: str = "leaks",
    width: int = 10,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    broadcast_chars: int = 2_000_000,
) -> DataFrame:
    """Add a column ``out`` with what each text shares with the benchmark.

    It holds ``n_words``, ``spans`` (word ranges ``first`` to before ``after``
    that windows of items cover, in order and apart from each other) and
    ``items`` (distinct ids, as strings in ascending order, of the items that
    occur). Words are runs of letters, digits and characters beyond ASCII; the
    case of A-Z doesn't count. Null and empty texts have no words. Items
    without text or id are ignored; a repeated item counts once.

    Every task holds all windows of at most ``broadcast_chars`` characters of
    benchmark text. A larger benchmark is scanned in as many passes as that
    takes, each with its share of the items, and the passes' results are joined
    in the row.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // broadcast_chars + 1
    for i in range(passes):
        share = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).collect()
        shared = spark.sparkContext.broadcast(item_windows([r[0] for r in share], [r[1] for r in share], width))

        known = F.col(out) if i else F.lit(None).cast(_FOUND)
        docs = docs.withColumn(out, F.arrow_udf(_scan(shared), _FOUND)(F.col(text), known))
        if i + 1 < passes:
            docs = materialize(docs, "benchmark-pass")
    return docs
