"""Exact duplicates against a plain grouping of all texts; all texts are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.exact_duplicates import exact_duplicates

WHITE = str.maketrans("", "", " \t\n\x0b\x0c\r")


def _expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(WHITE), []).append((-len(text or ""), i is None, i or 0, i))
    return sorted((i, min(g)[3], len(g), i == min(g)[3], hashlib.sha256(c.encode()).hexdigest())
                  for c, g in groups.items() for *_, i in g)


def _texts():
    rng = random.Random(3)
    words = ["ab", "abc", "é", "\U0001F600", "x" * 30]
    rows = [(i, rng.choice([" ", "\n", "\t ", ""]).join(rng.choices(words, k=rng.randint(0, 3)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, " \r\n"), (403, "a b"), (404, "a b"), (405, "word " * 200_000), (406, "word" * 200_000)]
    return rows


# With a digest of two values, nearly all texts meet texts that differ.
@pytest.mark.parametrize("digest", [None, lambda c: F.pmod(F.length(c), F.lit(2)).cast("string")])
def test_groups_equal_plain_grouping(spark, digest):
    rows = _texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = exact_duplicates(documents, **({"digest": digest} if digest else {})).collect()
    columns = slice(0, 5 if digest is None else 4)
    assert sorted(tuple(r)[columns] for r in found) == sorted(r[columns] for r in _expected(rows))


def test_hot_group_repeated_rows_and_null_ids(spark):
    # More than a thousandth of the rows are copies of one text.
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)] + [(5, "same text"), (None, "same text"), (None, "alone")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents = documents.withColumns({c: F.lit("other") for c in ("id", "digest", "content", "group_size")})
    found = {}
    for r in exact_duplicates(documents).collect():
        found.setdefault(r.doc_id, []).append((r.keep_id, r.group_size, r.kept))
    assert found[5] == [(1, 2002, False)] * 2
    assert found[1] == [(1, 2002, True)]
    assert sorted(found[None], key=str) == [(1, 2002, False), (None, 1, True)]
    assert found[3] == [(3, 1, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
