"""Exact Jaccard similarity join of texts on word shingles, in a metric space.

The Jaccard distance obeys the triangle inequality. Pivots divide documents
into regions, and a document near a border is copied to each region where a
partner may be. Regions are joined one by one, recursively and exactly.

Unrelated texts all have a distance of nearly 1 from each other, so pivots
among them can't keep them apart. The first regions therefore come from the
symmetric difference, which bounds the Jaccard distance. All shingles are
divided into slices, a few more than two linked documents can differ in. By the
pigeonhole principle linked documents agree on a whole slice. The smallest
document of all that share a slice is the pivot of their region, and a document
belongs to the region of each of its slices' pivots. Only near copies meet
there, which is where distances to pivots tell documents apart.

Within a region, documents go to the nearest of a few pivots and to every other
one that the triangle inequality allows, again and again until few are left or
they can't be divided further. Documents that are known to be connected needn't
be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.graph import connected_components
from tillflow.llm.words import mix, shingle_sets
from tillflow.session import materialize, scratch_dir
from tillflow.sources import fs

_FEW = 48
_PIVOTS = 8
_CLASS_RATIO = 1.25


@dataclass(frozen=True)
class Slices:
    """Slice hashes of shingle sets, alike for documents that agree on a slice.

    Sizes are divided into classes. A pair is found in the class of its smaller
    document. The larger one may be in a higher class, so a document has slices
    in each class that a smaller partner can be in.
    """

    percent: int

    @cached_property
    def bounds(self) -> np.ndarray:
        """The smallest size of each class."""
        out = [1]
        while out[-1] < 1 << 40:
            out.append(max(out[-1] + 1, int(out[-1] * _CLASS_RATIO)))
        return np.array(out)

    def differing(self, size: int) -> int:
        """In how many shingles a document of at most this size and a larger partner can differ."""
        return size * (100 - self.percent) // self.percent

    def hashes(self, shingles: np.ndarray) -> np.ndarray:
        """``shingles`` are the sorted hashes of a document's set."""
        n = len(shingles)
        if not n:
            return np.zeros(0, np.int64)
        smallest = -(-n * self.percent // 100)
        low, high = np.searchsorted(self.bounds, [smallest, n], "right") - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        out = []
        for own in range(low, high + 1):
            most = self.differing(int(self.bounds[own + 1]) - 1)
            # Some more slices than differences, so that one that agrees is seldom empty.
            spare = 1 + most // 16
            slices = most + spare
            ends = np.append(np.searchsorted(shingles, _cuts(slices)), n)
            hashes = mix((sums[ends[1:]] - sums[ends[:-1]]) + mix(np.arange(slices, dtype=np.uint64) + np.uint64(own << 32)))
            filled = ends[1:] > ends[:-1]
            # At least ``spare`` slices agree. With fewer empty ones, a filled one is among them.
            out.append(hashes[filled] if slices - filled.sum() < spare else hashes)
        return np.concatenate(out).view(np.int64)


@lru_cache(maxsize=4096)
def _cuts(slices: int) -> np.ndarray:
    """Where each slice of the hash range starts."""
    return np.array([(i << 64) // slices for i in range(slices)], np.uint64)


class Region:
    """Joins the documents of one region and keeps track of which are connected."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        known, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(known), bool)
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def compare(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Distances from one document to others; those that link with it join its group."""
        own = self.shingles[self.starts[pivot] : self.starts[pivot + 1]]
        self.marked[own] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[others] - (ends - sizes), sizes)
        shared = np.add.reduceat(self.marked[self.shingles[places]].astype(np.int64), ends - sizes)
        self.marked[own] = False
        either = sizes + len(own) - shared
        for other in others[(100 * shared >= self.percent * either) & (self.group[others] != self.group[pivot])].tolist():
            if self.group[other] != self.group[pivot]:
                self.links.append((pivot, other))
                self.group[self.group == self.group[other]] = self.group[pivot]
        return 1 - shared / either

    def join(self, docs: np.ndarray) -> None:
        """Connect all documents of ``docs`` that links connect, by way of smaller regions where they divide."""
        reach = 1 - self.percent / 100 + 1e-9
        if len(docs) > _FEW:
            pivots = docs[np.linspace(0, len(docs) - 1, _PIVOTS).astype(int)]
            distances = np.array([self.compare(p, docs) for p in pivots.tolist()])
            near = distances <= distances.min(0) + 2 * reach
            if near.sum(1).max() <= 0.7 * len(docs) and near.sum() <= 2 * len(docs):
                for cell in near:
                    self.join(docs[cell])
                return
        first = None
        while len(docs) > 1:
            groups, sizes = np.unique(self.group[docs], return_counts=True)
            if len(groups) == 1:
                return
            # Only documents outside of the largest group have to be compared with all others.
            pivot = int(docs[self.group[docs] != groups[np.argmax(sizes)]][0])
            if first is None:
                first = self.compare(pivot, docs)
            else:
                own = first[np.flatnonzero(docs == pivot)[0]]
                others = docs[(np.abs(first - own) <= reach) & (self.group[docs] != self.group[pivot])]
                if len(others):
                    self.compare(pivot, others)
            kept = docs != pivot
            docs, first = docs[kept], first[kept]


def _shingle_summary(percent: int, width: int):
    slices = Slices(percent)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                own = batch.slice(at, 1024)
                sizes, prints, hashes = [], [], []
                for shingles in shingle_sets(own.column(1), width):
                    sizes.append(len(shingles))
                    # Two sums of differently mixed hashes: 128 bits that tell sets apart.
                    prints.append((int(mix(shingles).sum()), int(mix(shingles ^ np.uint64(0x5555555555555555)).sum())))
                    hashes.append(slices.hashes(shingles))
                prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum([len(h) for h in hashes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.ascontiguousarray(prints[:, 0])),
                        pa.array(np.ascontiguousarray(prints[:, 1])),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(hashes))),
                    ],
                    ["id", "n_shingles", "print_a", "print_b", "slices"],
                )

    return summary


def _region_links(percent: int, width: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids = table["id"].to_numpy()
        region = Region(list(shingle_sets(table["text"].combine_chunks(), width)), percent)
        region.join(np.argsort(ids))
        ends = np.array(region.links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], ["a", "b"])

    return links


def similar_documents(
    docs: DataFrame, width: int = 3, percent: int = 90, text: str = "text", key: str = "doc_id", region_shingles: int = 2_000_000
) -> DataFrame:
    """Groups of documents that links connect: ``id``, ``n_shingles`` and ``component``.

    A document's set holds its distinct runs of ``width`` words, in which the
    case of A-Z doesn't count; a shorter text is one run. Two documents link
    when their sets share at least ``percent`` hundredths of what either holds.
    ``component`` is the smallest key that a document reaches by links, its own
    included. Texts without words (null and empty ones too) link with nothing.
    There is one row for each document with a key; keys are integers.

    Documents with equal sets are one document here until the end. A region
    with more than ``region_shingles`` shingles is joined in blocks, each pair of
    blocks in a task of its own.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    columns = "id long, n_shingles long, print_a long, print_b long, slices array<long>"
    spark = docs.sparkSession
    with_slices = scratch_dir(spark, "slices")
    texts.mapInArrow(_shingle_summary(percent, width), columns).write.parquet(with_slices)
    sliced = spark.read.parquet(with_slices)
    equal = ["n_shingles", "print_a", "print_b"]
    summary = materialize(sliced.select("id", *equal), "shingles")
    firsts = materialize(summary.where("n_shingles > 0").groupBy(*equal).agg(F.min("id").alias("first")), "equal-sets")

    distinct = sliced.where("n_shingles > 0").groupBy(*equal).agg(F.min("id").alias("id"), F.first("slices").alias("slices"))
    # Dealt out once, for the pivots and for the members that meet them.
    slices = distinct.select("id", F.explode("slices").alias("slice")).repartition("slice")
    shared = slices.groupBy("slice").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    members = materialize(slices.join(shared.select("slice", "pivot"), "slice").select("pivot", "id").distinct(), "regions")
    fs.delete(spark, with_slices)  # by far the largest intermediate table
    members = members.join(firsts.select(F.col("first").alias("id"), "n_shingles"), "id")
    blocks = members.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / region_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pair = lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)
    placed = members.join(blocks, "pivot").select(
        "pivot", "id", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)).alias("cell")
    )
    # Regions grow with the corpus, so they are never sent whole to each executor.
    links = (
        placed.hint("merge")
        .join(texts, "id")
        .groupBy("pivot", "cell")
        .applyInArrow(_as_table(_region_links(percent, width)), "a long, b long")
    )
    components = connected_components(links)
    classes = firsts.join(components, firsts["first"] == components["node"], "left").select(
        *equal, F.coalesce("component", "first").alias("component")
    )
    return (
        summary.select("id", *equal)
        .join(classes, equal, "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
    )


def _as_table(links):
    def of(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(links(iter(table.to_batches())))

    return of
