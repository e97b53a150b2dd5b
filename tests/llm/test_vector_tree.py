"""Tree search against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from solvestats.llm.vector_tree import nearest_vectors


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8)) * 4
    vectors = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 8))).astype(np.float32)
    vectors[1000:2000] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [None] * 8), (5400, [1.0] * 9), (None, rows[0][1]), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict = {}
    for row in nearest_vectors(df, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    assert sorted(found) == list(range(0, 3000, 100))
    exact, hits = vectors.astype(float), 0
    for query, own in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(3000), distance))[:10]
        hits += len({i for i, _ in own.values()} & set(want.tolist()))
        assert sorted(own) == list(range(1, 11)) and all(abs(s - distance[i]) < 1e-9 for i, s in own.values())
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0
