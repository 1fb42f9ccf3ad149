from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillflow.llm import jobs
from tillflow.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, value int"


def _plain_audit(rows: list[tuple], least: int, ranks: int) -> set[tuple]:
    """The report by its definition, in whole numbers."""
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    found = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(held: Counter) -> dict[str, int]:
            size = sum(held[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (held[t] + 2) // size for t in kept}

        def value(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        usual = shares(sum(sources.values(), Counter()))
        for source, held in sources.items():
            own = shares(held)
            pairs = []
            for other, others in sources.items():
                if other != source:
                    q = shares(others)
                    pairs.append((other, sum(value(own[t], q[t]) for t in kept)))
            terms = [(t, value(own[t], usual[t])) for t in kept if held[t] > 0 and own[t] > usual[t]]
            for part, items, last in (("pair", pairs, len(pairs)), ("term", terms, ranks)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:last]
                found |= {(lang, source, part, item, v, rank) for rank, (item, v) in enumerate(ranked, 1)}
    return found


def _rows(rng: random.Random) -> list[tuple]:
    words = ["the", "The", "été", "É", "stock", "till", "fern", "x1y", "don't", "東京", "rare" * 3, "Zoo", "a-b"]
    rows = []
    for i in range(300):
        source = rng.choice(["a", "a", "b", "ç", None, ""])
        text = " ".join(rng.choices(words, weights=range(1, 14) if source == "a" else range(14, 1, -1), k=rng.randint(0, 30)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), source, 1))
    rows += [(900, None, "en", "silent", 1), (901, "12 34", "xx", "a", 1), (902, "", "xx", "b", 1), (903, "seldom", "yy", None, 1)]
    return rows + rows[:20]


@pytest.mark.parametrize("most_entries", [20, 1_000_000])
def test_equals_the_definition(spark, most_entries):
    rows = _rows(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = audit_sources(docs, least_docs=10, typical_terms=3, most_entries=most_entries)
    assert {tuple(r) for r in found.collect()} == _plain_audit(rows, 10, 3)


def test_job_and_an_empty_table(spark, tmp_dir):
    rows = _rows(random.Random(8))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    found = jobs.source_divergences(spark, tmp_dir)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(_plain_audit(rows, 10, 10))
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
