"""Nearest examples of the block-max index against cosines with all examples; the vectors are made up for the test."""

import numpy as np

from ledgerflow.llm import toxicity
from ledgerflow.llm.toxicity import ToxicityModel


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(6)
    n, terms = 900, 40
    counts = rng.poisson(0.2, (n, terms)) * (rng.random((n, terms)) < 0.7)
    counts[:300] = counts[rng.integers(0, 5, 300)]  # many ties
    counts[counts.sum(axis=1) == 0, 0] = 1
    example, term = np.nonzero(counts)
    idf = rng.random(terms) + 1
    model = ToxicityModel(np.arange(terms, dtype=np.uint64), idf, np.arange(n), rng.integers(0, 2, n), example, term,
                          counts[example, term].astype(float), np.ones(2), 0.1)
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    for i in range(0, n, 7):
        found = np.flatnonzero(counts[i])
        best, cosine = model.nearest(found, vectors[i][found])
        every = vectors @ vectors[i]
        assert np.allclose(cosine, np.sort(every)[::-1][:toxicity.NEIGHBOURS][:len(cosine)])
        assert np.allclose(every[best], cosine)
        assert len(best) == min(toxicity.NEIGHBOURS, (every > 0).sum())


def test_model_without_terms():
    none = np.zeros(0, np.int64)
    model = ToxicityModel(none.astype(np.uint64), np.zeros(0), none, none, none, none, np.zeros(0), np.ones(2), 0.25)
    assert model.score(np.array([[5]], np.uint64)) == {"score": 0.25, "neighbours": []}
