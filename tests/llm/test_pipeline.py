from __future__ import annotations

import random

import corpus_pipeline
from rows import documents, sentence

LABELS = "doc_id long, quality int, toxic int"
ITEMS = "item_id string, text string"


def _tables(spark, folder: str, rows: list[tuple], labels: list[tuple], items: list[tuple]) -> None:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages_on_odd_rows(spark, tmp_dir):
    rng = random.Random(1)
    good = {i: sentence(rng, rng.randint(60, 200)) + "." for i in range(200)}
    # Junk made up for the test: shouted words between symbols.
    junk = {i: sentence(rng, 80).upper().replace(" ", "!! ") for i in range(200, 300)}
    item = sentence(rng, 30)
    rows = [(i, t, "a") for i, t in (good | junk).items()]
    rows += [(400, good[3], "a"), (401, good[4] + " end", "b"), (5, good[5], "a"), (5, good[5], "a")]  # copies of earlier ones
    rows += [(402, f"{sentence(rng, 40)} {item} {sentence(rng, 40)}", "a")]
    unnamed = sentence(rng, 100) + "."
    rows += [(None, unnamed, "a"), (None, unnamed, "a"), (None, good[6], None), (403, None, "a"), (404, "", None)]
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in junk] + [(None, 1, 0)]
    _tables(spark, tmp_dir, rows, labels, [("q1", item), ("q2", None)])

    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, tmp_dir), "pipeline-test")
        assert docs.columns == columns
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]

    ids = [i for i, _ in kept["quality classifier"]]
    assert not set(ids) & set(junk) and set(good) <= set(ids) and ids.count(5) == 3 and ids.count(None) == 3
    once = kept["near duplicates"]
    ids = [i for i, _ in once]
    assert not {400, 401} & set(ids) and ids.count(5) == 1
    assert sum(t == unnamed for _, t in once) == 1 and sum(t == good[6] for _, t in once) == 1
    assert set(once) - set(kept["benchmark decontamination"]) == {next((i, t) for i, t, _ in rows if i == 402)}
    assert {t for _, t in kept["source mixing"]} <= {t for _, t in once}


def test_run_gives_places_and_an_empty_table_gives_none(spark, tmp_dir):
    rng = random.Random(2)
    _tables(spark, f"{tmp_dir}/some", [(i, sentence(rng, 50), "a") for i in range(30)], [(i, 1, 0) for i in range(30)], [])
    places = sorted((r.start, r.n_tokens) for r in corpus_pipeline.run(spark, f"{tmp_dir}/some").collect())
    assert places and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    _tables(spark, f"{tmp_dir}/none", [], [], [])
    assert corpus_pipeline.run(spark, f"{tmp_dir}/none").count() == 0
