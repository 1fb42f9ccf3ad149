from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from rows import documents

from tillflow.llm.mixing import mix_sources, take_copies, word_count


def _targets(sizes: dict, weights=(5, 2, 1), total=1.5, limit=2.0) -> dict:
    """Share by weight, and share again what full sources can't take."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        rest = [s for s in names if s not in full]
        left = total * sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > limit * sizes[s]]
        if not over:
            return full | share
        full |= {s: limit * sizes[s] for s in over}


def _rows(seed: int):
    rng = random.Random(seed)
    sources = ["web"] * 60 + ["books", "Éditions", "code", None, "tiny"]
    rows = [(i, "w " * rng.randint(1, 80), rng.choice(sources[:-1])) for i in range(3000)]
    return rows + [(5000, "one two", "tiny"), (5001, None, "web"), (5002, "", "empty"), (None, "a b", "web"), (5, "a b", "web"), (5, "a b", "web")]


def test_sources_come_near_their_targets(spark):
    docs = documents(spark, _rows(41))
    mixed = mix_sources(docs)
    rows = mixed.collect()
    assert mixed.columns == [*docs.columns, "mix"] and len(rows) == docs.count()
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        assert r.mix.size == len((r.text or "").split()) and 0 <= r.mix.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.mix.size
        taken[r.source] = taken.get(r.source, 0) + r.mix.size * r.mix.copies
    targets = _targets(sizes)
    for r in rows:
        assert r.mix.target == pytest.approx(targets[r.source]) and r.mix.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 80 for s in sizes)
    assert take_copies(mixed).count() == sum(r.mix.copies for r in rows)


def test_same_mix_in_any_layout(spark):
    docs = documents(spark, _rows(42)).where("doc_id IS NOT NULL")
    copies = lambda d: sorted((r.doc_id, r.mix.copies) for r in mix_sources(d).collect())
    assert copies(docs) == copies(docs.repartition(7).orderBy(F.desc("text")))


def test_clashing_columns_and_empty_table(spark):
    docs = documents(spark, [(1, "a b", "s")]).withColumns({"size": F.lit("x"), "target": F.lit(1), "doc": F.lit(2), "mix": F.lit(3)})
    row = mix_sources(docs).first()
    assert (row["size"], row.target, row.doc, row.mix.size) == ("x", 1, 2, 2)
    assert mix_sources(docs.where("false")).count() == 0
    words = spark.createDataFrame([("a\x0bb\u00a0c d\n",), (None,), (" ",)], "t string").select(word_count(F.col("t")))
    assert [r[0] for r in words.collect()] == [3, 0, 0]
