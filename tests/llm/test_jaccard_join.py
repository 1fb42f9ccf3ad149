from __future__ import annotations

import random
import re

import numpy as np
import pytest
from rows import documents, sentence

from tillflow.llm.graph import connected_components
from tillflow.llm.jaccard_join import Region, similar_documents


def _set(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def _groups(sets: dict, percent: int) -> dict:
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def _near_copies(rng: random.Random, n: int) -> list[str]:
    """Originals of many sizes with copies that differ in a few words."""
    out = []
    for _ in range(n):
        words = sentence(rng, rng.choice([1, 2, 3, 5, 12, 40, 150, 400])).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("width,percent,region_shingles", [(3, 90, 4_000_000), (5, 80, 600)])
def test_same_groups_as_all_pairs(spark, width, percent, region_shingles):
    rng = random.Random(21)
    texts = _near_copies(rng, 90) + [None, "", "  \n", "One two", "one TWO", "one two"]
    order = rng.sample(range(5000), len(texts))
    sets = {i: _set(t, width) for i, t in zip(order, texts)}
    docs = documents(spark, [(i, t, "a") for i, t in zip(order, texts)] + [(None, "no key", "a")])
    found = {r.id: r for r in similar_documents(docs, width, percent, region_shingles=region_shingles).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component for i, r in found.items()} == _groups(sets, percent)


def test_region_divides_exactly():
    rng = np.random.default_rng(4)
    centres = [rng.choice(100_000, 120, replace=False) for _ in range(12)]
    sets = []
    for centre in centres:
        for _ in range(25):
            own = centre.copy()
            own[rng.integers(0, 120, rng.integers(0, 12))] = rng.integers(0, 100_000)
            sets.append(np.unique(own).astype(np.uint64))
    region = Region(sets, 90)
    region.join(np.arange(len(sets)))
    expected = _groups({i: frozenset(s.tolist()) for i, s in enumerate(sets)}, 90)
    found = {}
    for i, g in enumerate(region.group.tolist()):
        found.setdefault(g, set()).add(i)
    groups = {}
    for i, g in expected.items():
        groups.setdefault(g, set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    assert similar_documents(documents(spark, [])).count() == 0
