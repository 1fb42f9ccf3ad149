"""Compare the vocabularies of a corpus's sources within each language.

Each task folds whole documents into hash stripes, one for each term of a
language: the number of documents that hold the term and its occurrences in
each source. Stripes are spilled when there are many and merged by term, so a
frequent term costs a task one row and not one for each occurrence. The merged
stripes hold all that the divergences need.

All shares are whole billionths and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import materialize

_CELLS = 1 << 20  # of a block of terms by sources that is compared at once

# Bytes of terms, with A-Z in lower case; all others become spaces. Bytes from
# 0x80 belong to characters beyond ASCII.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_STRIPE = pa.schema(
    [
        ("lang", pa.string()),
        ("term", pa.binary()),
        ("docs", pa.int64()),
        ("sources", pa.list_(pa.string())),
        ("counts", pa.list_(pa.int64())),
    ]
)
_STRIPE_DDL = "lang string, term binary, docs long, sources array<string>, counts array<long>"


def fold_documents(batches: Iterator[pa.RecordBatch], most_entries: int) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents in ``batches`` of lang, source and text.

    For each language one more row, without a term, names its sources, so that
    sources without terms are known too.
    """
    docs: dict[str, Counter] = defaultdict(Counter)
    sources: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = text.translate(_TERM_BYTES).split()
            counts = sources[lang][source]
            held -= len(docs[lang]) + len(counts)
            docs[lang].update(set(terms))
            counts.update(terms)
            held += len(docs[lang]) + len(counts)
            if held >= most_entries:
                yield from _spill(docs, sources)
                docs.clear()
                sources.clear()
                held = 0
    yield from _spill(docs, sources)


def _spill(docs: dict[str, Counter], sources: dict[str, dict[str, Counter]]) -> Iterator[pa.RecordBatch]:
    for lang, by_source in sources.items():
        terms = docs[lang]
        number = dict(zip(terms, range(len(terms)))).__getitem__
        of_term = [np.fromiter(map(number, counts), np.int64, len(counts)) for counts in by_source.values()]
        of_source = np.repeat(np.arange(len(by_source)), [len(t) for t in of_term])
        counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in by_source.values()])
        names, nothing = pa.array(by_source, pa.string()), np.zeros(len(by_source), np.int64)
        yield _stripes(pa.array([lang]), pa.array([None], pa.binary()), nothing[:1], nothing, names, np.arange(len(names)), nothing)
        langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(terms), np.int64)))
        totals = np.fromiter(terms.values(), np.int64, len(terms))
        yield _stripes(langs, pa.array(terms, pa.binary()), totals, np.concatenate(of_term), names, of_source, counts)


def _stripes(
    langs: pa.Array, terms: pa.Array, docs: np.ndarray, of_term: np.ndarray, names: pa.Array, of_source: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Stripes from counts in any order, each with the numbers of its term and of its source; equal ones are added up."""
    cell = of_term * len(names) + of_source
    order = np.argsort(cell, kind="stable")
    cell = cell[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    summed = np.add.reduceat(counts[order], first) if len(first) else counts
    of_term, of_source = np.divmod(cell[first], max(1, len(names)))
    bounds = pa.array(np.searchsorted(of_term, np.arange(len(terms) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, values) for values in (names.take(pa.array(of_source)), pa.array(summed))]
    return pa.RecordBatch.from_arrays([langs, terms, pa.array(docs), *lists], schema=_STRIPE)


def merge_stripes(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Merge stripes that come sorted by lang and term; keep terms of at least ``least_docs`` documents."""

    def frequent(stripes: pa.RecordBatch) -> pa.RecordBatch:
        return stripes.filter(pc.or_(stripes["term"].is_null(), pc.greater_equal(stripes["docs"], least_docs)))

    last = None  # more of its term may come
    for batch in batches:
        if len(batch):
            merged = _merge_neighbours(pa.concat_batches([last, batch]) if last else batch)
            yield frequent(merged[:-1])
            last = merged[-1:]
    if last:
        yield frequent(last)


def _merge_neighbours(rows: pa.RecordBatch) -> pa.RecordBatch:
    langs, terms = rows["lang"], rows["term"].fill_null(b"")
    new = np.ones(len(rows), bool)
    new[1:] = pc.or_(pc.not_equal(langs[1:], langs[:-1]), pc.not_equal(terms[1:], terms[:-1])).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(new)
    names = rows["sources"].flatten().dictionary_encode()
    of_term = np.repeat(np.cumsum(new) - 1, rows["sources"].value_lengths().to_numpy())
    return _stripes(
        langs.take(pa.array(starts)),
        rows["term"].take(pa.array(starts)),
        np.add.reduceat(rows["docs"].to_numpy(), starts),
        of_term,
        names.dictionary,
        names.indices.to_numpy(),
        rows["counts"].flatten().to_numpy(),
    )


def billionths(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), by long division in base 1000."""
    rest, size = counts + 2, total + 2 * terms
    share = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // size
        rest = rest % size
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """A term's part of the triangular discrimination of two distributions, in billionths."""
    return (p - q) ** 2 // (p + q)


def _emit_divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergences of each term from its language, and sums over terms for each pair of sources."""
    sums: dict[str, tuple[list[str], np.ndarray]] = {}
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.take(pa.array(np.flatnonzero(langs.indices.to_numpy() == code)))
            names, totals, terms = own.column(2)[0].as_py(), np.array(own.column(3)[0].as_py(), np.int64), own.column(5)[0].as_py()
            pairs = sums.setdefault(lang, (names, np.zeros((len(names), len(names)), np.int64)))[1]
            step = max(1, _CELLS // len(names))
            for at in range(0, len(own), step):
                part = own.slice(at, step)
                counts = part.column(4).flatten().to_numpy().reshape(len(part), len(names))
                shares = billionths(counts, totals, terms)
                usual = billionths(counts.sum(axis=1), totals.sum(), terms)
                for i, name in enumerate(names):
                    pairs[i] += divergence(shares[:, i : i + 1], shares).sum(axis=0)
                    typical = np.flatnonzero((counts[:, i] > 0) & (shares[:, i] > usual))
                    value = divergence(shares[typical, i], usual[typical])
                    yield _divergence_rows(lang, name, "term", part.column(1).take(pa.array(typical)).cast(pa.string()), value)
    for lang, (names, pairs) in sums.items():
        for i, name in enumerate(names):
            others = [j for j in range(len(names)) if j != i]
            yield _divergence_rows(lang, name, "pair", pa.array([names[j] for j in others], pa.string()), pairs[i, others])


def _divergence_rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([value] * len(items), pa.string()) for value in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def audit_sources(
    docs: DataFrame,
    least_docs: int = 10,
    typical_terms: int = 10,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    most_entries: int = 1_500_000,
) -> DataFrame:
    """How far each source's vocabulary is from those of the other sources of its language.

    Terms are runs of letters, in lower case (only A-Z change). Of each language
    those in at least ``least_docs`` documents count. For each source of a
    language the result has one row for each other source (part ``pair``, with
    the divergence over all terms) and its ``typical_terms`` most typical terms
    (part ``term``, with the term's divergence from the language), ranked by
    value, then item.

    A null text, language or source counts as an empty one. A source without
    terms is compared like any other; a language without terms gives 0 for each
    pair. Repeated rows count as often as they occur. Other columns are ignored,
    and an empty table gives no rows. Tasks hold up to ``most_entries`` counts
    before they spill. The number of sources of a language should fit a report:
    the result grows with its square.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)]
    rows = docs.select(filled[0].alias("lang"), filled[1].alias("source"), filled[2].cast("binary").alias("text"))
    folded = rows.mapInArrow(lambda batches: fold_documents(batches, most_entries), _STRIPE_DDL)
    merged = (
        folded.repartition("lang", "term")
        .sortWithinPartitions("lang", "term")
        .mapInArrow(lambda batches: merge_stripes(batches, least_docs), _STRIPE_DDL)
    )
    stripes = materialize(merged, "source-stripes")

    held = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("held"))
    totals = held.groupBy("lang", F.col("held.sources").alias("source")).agg(F.sum("held.counts").alias("total"))
    groups = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    groups = groups.join(stripes.groupBy("lang").agg(F.count("term").alias("terms")), "lang")

    # A language may hold most terms, so its groups are copied to each part of them.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    by_source = F.map_from_arrays("sources", "counts")
    aligned = (
        stripes.where("term IS NOT NULL")
        .withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
        .join(copies, ["lang", "part"])
        .select(
            "lang",
            "term",
            F.col("groups.source").alias("names"),
            F.col("groups.total").alias("totals"),
            F.transform("groups.source", lambda s: F.coalesce(F.try_element_at(by_source, s), F.lit(0))).alias("counts"),
            "terms",
        )
    )
    found = materialize(
        aligned.mapInArrow(_emit_divergences, "lang string, source string, part string, item string, value long"), "source-divergences"
    )
    nothing = groups.select("lang", F.explode("groups.source").alias("source"), "groups").select(
        "lang", "source", F.explode("groups.source").alias("item"), F.lit(0).cast("long").alias("value")
    )
    pairs = found.where("part = 'pair'").select("lang", "source", "item", "value").unionByName(nothing.where("source != item"))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= typical_terms)
    return pairs.select("*", F.lit("pair").alias("part"), F.row_number().over(best).alias("rank")).select(columns).unionByName(terms.select(columns))
