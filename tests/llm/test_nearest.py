from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm.nearest import chi_square_point, chi_square_share, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def _exact(rows, query, k):
    own = np.array(rows[query], float)
    scored = sorted((-float((np.array(v, float) * own).sum()), i) for i, v in rows.items() if i != query)
    return [i for _, i in scored[:k]]


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(500, 24)), rng.normal(size=24) + 0.05 * rng.normal(size=(300, 24)), np.ones((300, 24))])
    rows = {i: [float(np.float32(x)) for x in v] for i, v in enumerate(points)}
    odd = [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [float("nan")] * 24, 1), (None, [1.0] * 24, 1), (2003, [1.0, None] * 12, 1)]
    table = spark.createDataFrame([(i, v, None) for i, v in rows.items()] + odd, SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, part_rows=128).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by_query) == {i for i in rows if i % 20 == 0}
    hits = [len(set(_exact(rows, q, 10)) & set(own)) / 10 for q, own in by_query.items()]
    assert np.mean(hits) >= 0.9
    # Copies of one vector tie, so the smallest ids come first.
    assert by_query[1000] == _exact(rows, 1000, 10)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (20, [0.0, 2.0], 1), (3, [3.0, 1.0], 1)], SCHEMA)
    longer = spark.createDataFrame([(40, [1.0, 1.0, 1.0], 1)], SCHEMA)  # takes no part
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_neighbours(table.union(longer), F.col("vec_id") % 20 == 0).collect()}
    assert found == {(0, 1): (3, 3.0), (0, 2): (20, 0.0), (20, 1): (3, 2.0), (20, 2): (0, 0.0)}
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_chi_square():
    assert abs(chi_square_share(15.507, 8) - 0.95) < 1e-4
    assert abs(chi_square_point(0.95, 8) - 15.507) < 1e-3
