from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillflow.llm import collocations, jobs
from tillflow.llm.collocations import _score, find_collocations
from tillflow.llm.counting_filter import Filter, join_ids, merge, pack, split_ids, unpack

SCHEMA = "doc_id long, text string, lang string, id int, word string"


def _plain_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The report by its definition, in whole numbers."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for width in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    found = []
    for lang, f in counts.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= least]
        longer = [p for p in often if len(p) == 3]
        kept = []
        for p in often:
            a = f[p]
            if len(p) == 2 and any(p in (t[:2], t[1:]) and 100 * f[t] >= 50 * a for t in longer):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(found)


def _rows(rng: random.Random) -> list[tuple]:
    words = ["the", "The", "new", "york", "times", "été", "É", "of", "a-b", "it's", "x\x00y", "東京"]
    rows = []
    for i in range(400):
        parts = [rng.choice([rng.choice(words), "new york times", "san  josé", "of the", "ha ha ha ha"]) for _ in range(rng.randint(0, 25))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", " - "]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "de", None, "und", ""]), 1, "w"))
    return [*rows, (900, None, "en", 1, "w"), (901, "only once", "xx", 1, "w"), *rows[:30]]


@pytest.mark.parametrize("bits", [1, 5, 17, 21, 32])
def test_filter_gives_back_ids_and_counts(bits):
    rng = np.random.default_rng(bits)
    runs = rng.integers(0, 1 << bits, (3, 4000), dtype=np.uint64)
    runs = np.concatenate([runs, runs[:, :1500], np.repeat(runs[:, :1], 700, axis=1)], axis=1)
    quotients, remainders = split_ids(*runs, bits)
    assert [r.tolist() for r in join_ids(quotients, remainders, bits)] == runs.tolist()
    ones = np.ones(len(quotients), np.int64)
    halves = [merge([Filter(quotients[i::2], remainders[i::2], ones[i::2])]) for i in (0, 1)]
    whole = merge(halves)
    found = Counter(dict(zip(zip(*(r.tolist() for r in join_ids(whole.quotients, whole.remainders, bits))), whole.counts.tolist())))
    assert found == Counter(zip(*runs.tolist()))
    if bits <= 21:
        middle = 1 << (bits - 1)
        parts = [unpack(pack(whole, a, b, bits), a, b, bits) for a, b in ((0, middle), (middle, 1 << bits))]
        for column in ("quotients", "remainders", "counts"):
            assert np.concatenate([getattr(p, column) for p in parts]).tolist() == getattr(whole, column).tolist()


def test_score_is_exact_beyond_64_bits(spark):
    rows = [(10**12 + 7, 3 * 10**12 + 1, 2 * 10**12 + 9), (10**13, 10**13, 10**13), (3, 7, 5)]
    table = spark.createDataFrame(rows, "a long, l long, r long")
    found = table.select("*", _score(table.a, table.l, table.r).alias("score")).collect()
    assert all(r.score == 10**6 * r.a * r.a // (r.l * r.r) for r in found)


def test_counts_phrases_across_cuts(monkeypatch):
    rng = np.random.default_rng(1)
    codes = (rng.integers(0, 4, 500).astype("<u4") << 1) | (rng.random(500) < 0.1)
    ids = np.array([0, 1, 2, 3], np.uint64)
    whole = merge(list(collocations.count_phrases(codes.tobytes(), ids, 2)))
    monkeypatch.setattr(collocations, "_WORDS_AT_A_TIME", 7)
    parts = merge(list(collocations.count_phrases(codes.tobytes(), ids, 2)))
    assert whole.counts.tolist() == parts.counts.tolist() and whole.remainders.tolist() == parts.remainders.tolist()


@pytest.mark.parametrize("most_entries", [50, 6_000_000])
def test_equals_the_definition(spark, most_entries):
    rows = _rows(random.Random(3))
    found = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), top=25, most_entries=most_entries)
    assert sorted(map(tuple, found.collect())) == _plain_phrases(rows, 10, 25)


def test_job_and_an_empty_table(spark, tmp_dir):
    rows = _rows(random.Random(9))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    found = jobs.common_phrases(spark, tmp_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _plain_phrases(rows, 10, 2000)
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
