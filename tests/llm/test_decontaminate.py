from __future__ import annotations

import random
import re

import pytest
from rows import documents, sentence

from tillflow.llm.decontaminate import find_benchmark_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("broadcast_chars", [2_000_000, 300])
def test_same_hits_as_comparing_all_windows(spark, broadcast_chars):
    rng = random.Random(31)
    items = [(str(i), sentence(rng, rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(12)]
    table = spark.createDataFrame(items + [items[4], (None, "x y"), ("99", None), ("98", "..."), ("44", items[4][1])], "item_id string, text string")
    texts = [None, "", "?!", sentence(rng, 50), items[0][1]]
    for _, item in items:
        words = item.split()
        texts.append(f"{sentence(rng, 9)} {item.upper()}, {sentence(rng, 5)} {', '.join(words[:10])}")
        texts.append(f"{' '.join(words[:9])} gap {' '.join(words[9:])}")
    found = find_benchmark_items(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), table, broadcast_chars=broadcast_chars)
    for r in found.collect():
        words, hit, ids = _words(texts[r.doc_id]), set(), set()
        for item, text in items + [("44", items[4][1])]:
            own = _words(text)
            width = min(10, len(own))
            windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)}
            for i in range(len(words) - width + 1):
                if tuple(words[i : i + width]) in windows:
                    hit |= set(range(i, i + width))
                    ids.add(item)
        spans = {w for s in r.leaks.spans for w in range(s.first, s.after)}
        assert (r.leaks.n_words, spans, r.leaks["items"]) == (len(words), hit, sorted(ids))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, [(1, "a b c", "a")])
    assert find_benchmark_items(docs, none).first().leaks["items"] == []
    assert find_benchmark_items(docs.where("false"), none).count() == 0
