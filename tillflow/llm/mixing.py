"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, its
source's target over its source's size. Documents are lined up by source and
size, and the running sum of expected copies, shifted by one random offset for
each source, crosses whole numbers as it grows. A document is taken once for
each number that it crosses. Since neighbours in line are of nearly the same
size, the words taken stay within about one document of the target. Of a few
evenly spaced offsets, a source gets the one that comes nearest, which matters
where it has few documents.

Only DataFrame operations run here. The line is split into ranges, so a source
may hold any share of the rows, and places within it come from each row's
number in its range and from the small table of range counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id has the partition above the row number
_OFFSETS = 8


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, limit: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, have ``weights`` in turn and share
    ``total`` times all sizes by weight. No target is above ``limit`` times its
    source's size. What a source can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    # In order of the level at which sources fill up: what is left for a source
    # and those after it, once all before it are full.
    level = F.col("source_size") * F.lit(float(limit)) / F.col("_weight")
    filling = Window.orderBy(level, F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = F.coalesce(
        F.sum(F.col("source_size") * F.lit(float(limit))).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    after = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everything) * F.lit(float(total)) - before) / after
    shared = weighted.withColumn("_full", level).withColumn("_share", share)
    open_level = F.max(F.when(F.col("_share") < F.col("_full"), F.col("_share"))).over(everything)
    full = F.col("source_size") * F.lit(float(limit))
    return shared.withColumn("target", F.least(full, F.coalesce(open_level * F.col("_weight"), full))).drop(
        "_weight", "_full", "_share"
    )


def mix_sources(
    docs: DataFrame,
    out: str = "mix",
    weights: Sequence[float] = (5, 2, 1),
    total: float = 1.5,
    limit: float = 2.0,
    seed: int = 0,
    source: str = "source",
    size: Column | None = None,
    key: str = "doc_id",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a column ``out`` that says how often each document is taken.

    It holds ``size`` (words of the column ``text`` unless given), the
    ``source_size`` and ``target`` of the document's source, and ``copies``, a
    whole number of at most ``limit`` rounded up. Documents of size 0 (null or
    empty texts) count 0 words however often they are taken. Documents without
    source are a source of their own. Of the other columns only those in
    ``keep`` are returned, or all. The same rows and seed give the same
    copies, in any layout; of rows alike in source, size and key, any may be
    the one that is taken.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != out]
    rows = docs.select(
        F.struct(*kept).alias("doc"),
        F.col(source).alias("source"),
        (word_count(F.col("text")) if size is None else size).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_tie"),
    )
    line = [F.col("source").asc_nulls_last(), F.col("size"), F.col("_tie")]
    placed = materialize(
        rows.repartitionByRange(*line)
        .sortWithinPartitions(*line)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_row", _ROW_BITS))
        .drop("_tie"),
        "mix-line",
    )
    # A source's rows are neighbours within a range: a count and a first row tell all places.
    ranges = placed.groupBy("source", "_range").agg(
        F.count("*").alias("_docs"), F.min("_row").alias("_first"), F.sum("size").alias("_size")
    )
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_docs").over(earlier), F.lit(0)))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, total, limit)
    sources = sources.withColumn("_offset", F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30))
    sources = sources.withColumnRenamed("source", "_source")
    plan = ranges.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source",
        F.col("_range").alias("_own_range"),
        (F.col("_before") - F.col("_first")).alias("_shift"),
        "source_size",
        "target",
        "_offset",
    )
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    place = F.col("_row") + F.col("_shift")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_own_range"))

    def copies(offset: Column) -> Column:
        return F.floor(each * (place + 1) + offset) - F.floor(each * place + offset)

    tries = [(F.col("_offset") + i / _OFFSETS) % 1 for i in range(_OFFSETS)]
    misses = (
        placed.join(plan, same)
        .groupBy("_source")
        .agg(F.first("_offset").alias("_offset"), *[F.abs(F.sum(F.col("size") * copies(o)) - F.first("target")).alias(f"_miss{i}") for i, o in enumerate(tries)])
    )
    least = F.least(*[F.col(f"_miss{i}") for i in range(_OFFSETS)])
    chosen = F.coalesce(*[F.when(F.col(f"_miss{i}") == least, o) for i, o in enumerate(tries)])
    chosen = misses.select(F.col("_source").alias("_chosen_source"), chosen.alias("_chosen"))
    plan = plan.join(chosen, F.col("_source").eqNullSafe(F.col("_chosen_source")))
    mixed = placed.join(plan, same)
    taken = F.struct("size", "source_size", "target", copies(F.col("_chosen")).alias("copies")).alias(out)
    return mixed.select(*[F.col("doc")[c].alias(c) for c in kept], taken)


def take_copies(mixed: DataFrame, column: str = "mix") -> DataFrame:
    """The mixed documents themselves: each row as often as ``mix_sources`` says."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col(column)["copies"].cast("int")))
    return mixed.select("*", copies.alias("_copy")).drop("_copy", column)
