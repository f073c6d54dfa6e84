"""Near-duplicate groups against a comparison of all pairs; all texts are made up for the test."""

import random
import re

import numpy as np
import pytest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.near_duplicates import _may_reach, _parities, near_duplicates


def _shingles(text, size):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(rows, size, threshold):
    sets = {i: _shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size, threshold", [(5, 80), (3, 85)])
def test_groups_equal_all_pairs(spark, size, threshold):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=120)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(120)] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", "  \n", "One two", "one TWO", "one", "É a b c d e", "é a b c d e", " ".join(words * 40)]
    rows = list(enumerate(rows))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(
        table, shingle_words=size, threshold=threshold).collect()}
    assert got == _expected(rows, size, threshold)


def test_isolated_pairs_among_texts_with_a_common_passage(spark):
    rng = random.Random(11)
    passage = " ".join(f"p{i}" for i in range(150))
    rows, pairs = [], {}
    for i in range(4000):
        own = [f"w{rng.randrange(10 ** 6)}" for _ in range(50)]
        rows.append((i, f"{passage} {' '.join(own)}"))
        if i % 40 == 0:
            # 30 new words at the end of 200 leave a similarity of 0.74, 20 leave 0.82.
            own[-20 if i % 80 else -30:] = [f"v{rng.randrange(10 ** 6)}" for _ in range(20 if i % 80 else 30)]
            rows.append((10_000 + i, f"{passage} {' '.join(own)}"))
            pairs[10_000 + i] = i if i % 80 else 10_000 + i
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: pairs.get(i, i) for i, _ in rows}


def test_long_texts_are_compared_however_few_they_are(spark, monkeypatch):
    # Each pair is more than a leaf takes, as two books would be.
    monkeypatch.setattr("ledgerflow.llm.near_duplicates.LEAF_SHINGLES", 300)
    rows = []
    for i in range(60):
        words = [f"t{i}w{j}" for j in range(204)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-20] + [f"t{i}v{j}" for j in range(20)]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(120)}


def test_many_copies_repeated_ids_and_empty_table(spark):
    rows = [(i, "the same five words again here") for i in range(500)] + [(3, "the same five words again here"), (None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(table).collect()
    assert len(got) == 501 and {r.component_id for r in got} == {0}
    assert near_duplicates(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def test_parities_never_rule_out_a_link(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(600):
        a = np.unique(rng.integers(0, 2**63, rng.integers(1, 400)).astype(np.uint64))
        kept = a[rng.random(len(a)) < rng.choice([0.5, 0.8, 0.9, 1.0])]
        b = np.unique(np.concatenate([kept, rng.integers(0, 2**63, rng.integers(0, 30)).astype(np.uint64)]))
        if len(b):
            common = len(np.intersect1d(a, b))
            rows.append((len(a) + len(b), _parities(a), _parities(b), 100 * common >= 80 * (len(a) + len(b) - common)))
    pairs = spark.createDataFrame(rows, "n long, a binary, b binary, linked boolean")
    found = pairs.select("linked", _may_reach(80)("n", "a", "b").alias("may")).collect()
    assert all(r.may for r in found if r.linked)
    assert sum(not r.may for r in found) > 0.8 * sum(not r.linked for r in found)
