from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F
from rows import documents, sentence

from tillflow.llm.quality import QualityModel, fit_quality_model, quality_score, text_statistics


def _texts(rng: random.Random, n: int):
    """Plain sentences, and junk made up for the test: shouted words between symbols."""
    for i in range(n):
        text = sentence(rng, rng.randint(20, 200)).capitalize() + "."
        good = rng.random() < 0.7
        yield i, text if good else text.upper().replace(" ", "!! "), int(good)


def test_tells_held_out_junk_from_prose(spark):
    rows = list(_texts(random.Random(1), 600))
    docs = documents(spark, [(i, t, "a") for i, t, _ in rows] + [(None, "x", "a"), (9000, None, None), (9001, "", "a")])
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(model, F.col("text")).alias("score")).collect()}
    right = [(scores[i] >= 0.7) == bool(q) for i, _, q in rows if i >= 400]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 603


def test_without_labels_every_text_scores_alike(spark):
    docs = documents(spark, [(1, "some text", "a"), (2, None, "a")])
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality_score(model, F.col("text"))).collect()] == [0.5, 0.5]


def test_statistics_of_odd_texts_are_finite():
    texts = pa.array(["", None, "\n\n", "é" * 10, "a " * 2_000_000, "!!!"])
    stats = text_statistics(texts)
    assert stats.shape[0] == 6 and (stats == stats).all()
    assert (stats[0] == stats[1]).all()
    assert QualityModel(0.0).score(stats).tolist() == [0.5] * 6
