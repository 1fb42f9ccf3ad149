from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from rows import documents, sentence

from tillflow.llm.edits import within_edits
from tillflow.llm.line_dedup import normalised, remove_repeated_lines, run_keys
from tillflow.llm.line_prints import line_prints, simhashes
from tillflow.llm.passage_dedup import remove_repeated_passages


def test_passages_stay_once(spark):
    rng = random.Random(11)
    passage = sentence(rng, 60)
    plain = [sentence(rng, 120) for _ in range(20)]
    rows = [(i, t, "a") for i, t in enumerate(plain)]
    rows += [(20 + i, f"{sentence(rng, 30 + 7 * i)} {passage} {sentence(rng, 30)}", "a") for i in range(6)]
    rows += [(30, None, "a"), (31, "", "a"), (32, "short", "a"), (33, "short", "a"), (3, plain[3], "a")]
    found = remove_repeated_passages(documents(spark, rows).withColumn("_cut", F.lit(1)).drop("_cut")).collect()
    text = {r.doc_id: r.text for r in found}
    assert len(found) == len(rows)
    assert all(text[i] == t for i, t in enumerate(plain))
    assert passage in text[20] and text[30] is None and text[31] == "" and text[33] == "short"
    middle = " ".join(passage.split()[20:40])
    for r in found:
        if 21 <= r.doc_id <= 25:
            assert middle not in r.text and r.repeats.words >= 25
            before = dict((i, t) for i, t, _ in rows)[r.doc_id]
            cut = "".join(before[s.start : s.end] for s in r.repeats.spans)
            assert len(r.text) + len(cut) == len(before)


def test_other_columns_may_have_any_name(spark):
    rng = random.Random(13)
    line = sentence(rng, 60)
    docs = documents(spark, [(1, line, "a"), (2, line, "a")])
    for name in ("_key", "_known", "_cut", "_row", "_removed", "a.b"):
        docs = docs.withColumn(name, F.lit(7))
    for clean in (remove_repeated_passages, remove_repeated_lines):
        found = clean(docs)
        assert found.columns[:-1] == docs.columns
        rows = sorted(found.collect(), key=lambda r: r.doc_id)
        assert [r.text for r in rows] == [line, ""] and all(set(r[5:-1]) == {7} for r in rows)


def test_lines_stay_once(spark):
    rng = random.Random(12)
    own = [sentence(rng, 30) for _ in range(12)]
    line = sentence(rng, 200)
    near = line.replace(line.split()[50], "another", 1)
    texts = [f"{own[0]}\n{line}\nOk.", f"{line.upper()}!\n{own[1]}\nOk.", f"{own[2]}\n{near}", None, "", "\n\n", own[3]]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(None, own[4], None)]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert found[0].text == texts[0]
    assert found[1].text == f"{own[1]}\nOk." and found[1].removed_lines == 1
    assert [found[i].text for i in (3, 4, 5, 6)] == [None, "", "\n\n", own[3]]
    assert found[2].text == own[2] and found[2].removed_lines == 1


def test_lines_with_several_other_words_stay_once(spark):
    rng = random.Random(14)
    rows, n = [], 0
    for size, changed in ((6, 1), (12, 1), (30, 3), (80, 8), (300, 30)):
        for _ in range(8):
            words = sentence(rng, size).split()
            other = list(words)
            for at in rng.sample(range(size), changed):
                other[at] = other[at][::-1] if len(other[at]) < 4 else other[at][:-2] + "zz"
            rows += [(n, " ".join(words), "a"), (n + 1, " ".join(other), "a")]
            n += 2
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert all(found[i] == (t if i % 2 == 0 else "") for i, t, _ in rows)


def test_lines_that_share_only_a_common_run_do_not_meet(spark):
    runs = [[7, 1000 + i] for i in range(100)] + [[7, 5], [7, 5], [7, 8, 2000], [7, 8, 2001], [6, 2002], [6, 2003]]
    lines = spark.createDataFrame([(i, 30, 0, r) for i, r in enumerate(runs)], "line long, size int, bits long, runs array<long>")
    shared = [(7, 104), (8, 1000), (5, 2), (6, 2)]
    keys = run_keys(lines, spark.createDataFrame(shared, "run long, lines long"))
    a, b = keys.alias("a"), keys.alias("b")
    pairs = a.join(b, F.expr("a.key = b.key AND a.line < b.line")).groupBy("a.line", "b.line").agg(F.sum("a.stands_for"))
    assert {tuple(r) for r in pairs.collect()} == {(100, 101, 3), (102, 103, 2)}


def test_scripts_without_spaces(spark):
    # Random letters made up for the test.
    rng = random.Random(15)
    for first, last in ((0x4E00, 0x9000), (0x3042, 0x3093), (0x0E01, 0x0E2E)):
        letters = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
        passage = letters(120)
        texts = [f"{letters(40)}{passage}{letters(40)}", f"{letters(50)}{passage}{letters(30)}"]
        table = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
        found = {r.doc_id: r for r in remove_repeated_passages(table).collect()}
        assert found[0].text == texts[0] and passage[40:80] not in found[1].text and found[1].repeats.words >= 25
    lines = [letters(30), letters(30)]
    table = documents(spark, [(0, "\n".join(lines), "a"), (1, f"{lines[0]}\n{lines[1][:-1]}\u0e01", "a")])
    assert {r.doc_id: r.removed_lines for r in remove_repeated_lines(table).collect()} == {0: 0, 1: 2}


def test_simhash_is_the_majority_of_word_bits():
    rng = np.random.default_rng(13)
    sizes = np.array([1, 2, 9, 100, 255, 256, 700])
    hashes = rng.integers(0, 1 << 64, sizes.sum(), dtype=np.uint64)
    found = simhashes(hashes, np.cumsum(sizes) - sizes)
    for bits, own in zip(found.tolist(), np.split(hashes, np.cumsum(sizes)[:-1])):
        votes = [sum(h >> b & 1 for h in own.tolist()) for b in range(64)]
        assert bits == sum(1 << b for b, v in enumerate(votes) if v > len(own) // 2)


def test_line_lengths_are_those_of_their_normalised_forms(spark):
    texts = ["One, two -- three\u2014four (5) \u00c9cole", "  a b\n\nc! ", "\u5929\u5730 \u7384 x\u9ec4y", "", None, "12\n\u20ac"]
    table = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    forms = table.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select("doc_id", normalised(F.col("line")).alias("form"))
    wanted = sorted((r.doc_id, len(r.form)) for r in forms.collect() if r.form)
    found = line_prints(pa.array(texts), 1).to_pylist()
    assert wanted == sorted((i, line["size"]) for i, lines in enumerate(found) for line in lines or [])


def test_edit_distance_against_the_full_table():
    rng = random.Random(16)
    for _ in range(400):
        a = "".join(rng.choices("ab\u00e9 ", k=rng.randint(0, 90)))
        b = "".join(c for c in a if rng.random() > 0.1) if rng.random() < 0.6 else "".join(rng.choices("ab ", k=rng.randint(0, 90)))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        for most in {0, max(0, row[-1] - 1), row[-1], row[-1] + 1}:
            assert within_edits(a, b, most) == (row[-1] <= most)


def test_empty_tables(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert remove_repeated_lines(documents(spark, [])).count() == 0
