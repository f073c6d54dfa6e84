"""Hard negatives against scores of all pairs; all vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives
from ledgerflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, positives=5, negatives=10, lowest=30, highest=90):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = []
    for a in (i for i in rows if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(v, rows[a][1])) for i, (_, v) in rows.items() if len(v) == len(rows[a][1])}
        order = sorted((i for i in scores if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:positives]:
            fit = [i for i in order if rows[i][0] != rows[a][0] and lowest * scores[p] <= 100 * scores[i] <= highest * scores[p]]
            found += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fit[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("coarse", [False, True])
def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch, coarse):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 13)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 6)) + rng.normal(size=(5, 6))[rng.integers(0, 5, 400)]
    if coarse:  # many equal scores, and some zero vectors
        vectors = np.round(vectors / 2)
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_odd_rows(spark):
    good = [(i, [1.0, i / 10], i % 2) for i in range(20)] + [(30, [1.0, 1.0, 1.0], 0), (32, [1.0, 1.0, 0.5], 0), (33, [0.5, 0.5, 0.5], 1)]
    bad = [(40, None, 0), (50, [1.0, None], 0), (60, [1.0, math.nan], 1), (70, [math.inf, 1.0], 1), (80, [1.0, 1.0], None),
           (None, [1.0, 1.0], 0), (4, [1.0, 0.4], 0), (5, [9.0, 9.0], 3)]
    vectors = spark.createDataFrame(good + bad, SCHEMA).withColumns({c: F.lit("other") for c in ("id", "codes", "row", "score", "block")})
    assert sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == _expected(good)
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
    assert mine_hard_negatives(vectors, F.lit(False)).collect() == []
