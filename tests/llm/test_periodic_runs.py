"""Runs of words against a search over all periods; all texts are made up for the test."""

import random
import re
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.common_prefix import CommonPrefixes
from ledgerflow.llm.periodic_runs import periodic_runs


def _expected(text, least=12):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    n, runs = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    runs.setdefault((start, i + period - start), period)
                start = i + 1
    found = sorted(((s, size, p) for (s, size), p in runs.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for s, size, p in found for i in range(s + p, s + size)}
    return n, found, " ".join(w for i, w in enumerate(words) if i not in dropped)


def _check(spark, rows, **columns):
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns(columns)
    found = sorted(((r.doc_id, (r.n_words, [tuple(x) for x in r.runs], r.collapsed)) for r in periodic_runs(documents).collect()), key=str)
    assert found == sorted(((i, _expected(t)) for i, t in rows), key=str)


def test_runs_equal_search_over_all_periods(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        words = rng.choices(["a", "bb", "é", "\U0001F600"][:rng.randint(1, 4)], k=rng.randint(0, 120))
        if words and i % 2:
            period = rng.randint(1, len(words))
            words = [words[j % period] for j in range(rng.randint(1, 200))]
            words[rng.randrange(len(words))] = "other"
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words) + rng.choice(["", " "])))
    _check(spark, rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a " * 12), (4, "a " * 12), (None, "a b " * 6), (5, "a " * 11), (6, "x y " * 12)]
    _check(spark, rows, id=F.lit("other"), runs=F.lit(1))
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_worker_that_has_loaded_nothing_else():
    # Even pa.array() loads other modules, so the texts are made without it.
    code = """
import pyarrow as pa
from ledgerflow.llm.periodic_runs import _pieces
batch = pa.RecordBatch.from_arrays([pa.nulls(2, pa.int64()), pa.nulls(2, pa.string())], ["id", "text"])
print([piece.num_rows for piece in _pieces(batch)])
"""
    found = subprocess.run([sys.executable, "-c", code], env={"PYTHONPATH": ":".join(sys.path)}, capture_output=True, text=True)
    assert found.stdout == "[2]\n", found.stderr


def test_long_text_that_repeats_a_long_phrase(spark):
    # Longer than a piece of text that a task takes at once.
    phrase = random.Random(1).choices([f"w{i}" for i in range(5000)], k=70_000)
    text = " ".join(["first", *phrase * 5, "last"])
    found = periodic_runs(spark.createDataFrame([(1, text), (2, "short text")], "doc_id long, text string"))
    row = found.where("doc_id = 1").first()
    assert [tuple(r) for r in row.runs] == [(1, 350_000, 70_000)]
    assert row.collapsed == " ".join(["first", *phrase, "last"])


def test_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n = int(rng.integers(1, 300))
        values = np.append(rng.integers(0, 2, n)[np.arange(n) % rng.integers(1, n + 1)], 9)
        a, b = rng.integers(0, n + 1, (2, 100))
        a, b = a[a != b], b[a != b]
        expected = [next(k for k in range(n + 1) if max(x, y) + k > n or values[x + k] != values[y + k]) for x, y in zip(a, b)]
        assert CommonPrefixes(values).length(a, b).tolist() == expected
