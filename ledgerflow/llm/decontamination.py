"""Find benchmark items inside documents by greedy string tiling.

A document and a benchmark item are compared when they share a run of five
words. The longest common run of words becomes a tile, its words are marked in
both, and the search goes on among unmarked words until no run of five is left
(running Karp-Rabin: runs of one length are compared by rolling hashes). The
share of the item's words that lie in tiles is its coverage. Tiles may stand in
any order, so a passage is found even where its sentences were moved.

Documents are never shuffled or compared with each other. The benchmark is
taken in blocks of bounded size, each broadcast for one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import ALPHANUMERIC, hash_words, shingles

SEED_WORDS = 5
COVERAGE = 0.8
# Words of benchmark text in one broadcast block: at most 24 bytes each.
BLOCK_WORDS = 2_000_000

_RADIX = 0x2545F4914F6CDD1D
_UNRADIX = pow(_RADIX, -1, 1 << 64)
_FILTER_BITS = 22

MATCH = ("array<struct<item_id: long, coverage: double, "
         "tiles: array<struct<document_word: int, item_word: int, words: int>>>>")
_ARROW_MATCH = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("document_word", pa.int32()), ("item_word", pa.int32()),
                                  ("words", pa.int32())])))]))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(_RADIX, len(words)))))
    runs = sums[length:] - sums[:-length]
    return runs * _powers(_UNRADIX, len(runs))


def greedy_tiles(document: np.ndarray, item: np.ndarray, longest: int,
                 least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (document word, item word, words) of two word-hash arrays, longest first.

    ``longest`` is an upper bound on the length of a common run. Ties go to
    the run that starts first in the item, then in the document.
    """
    tiles = []
    free_document, free_item = np.ones(len(document), bool), np.ones(len(item), bool)

    def unmarked(free: np.ndarray, length: int) -> np.ndarray:
        taken = np.concatenate(([0], np.cumsum(~free)))
        return np.flatnonzero(taken[length:] == taken[:-length])

    for length in range(min(longest, len(item), len(document)), least - 1, -1):
        in_item, in_document = unmarked(free_item, length), unmarked(free_document, length)
        if not len(in_item) or not len(in_document):
            continue
        sought, runs = _rolling(item, length)[in_item], _rolling(document, length)[in_document]
        found = np.isin(runs, sought)
        if not found.any():
            continue
        runs, at = runs[found], in_document[found]
        for start, run in zip(in_item, sought):
            if not free_item[start:start + length].all():
                continue
            for place in at[runs == run]:
                if free_document[place:place + length].all() and (
                        document[place:place + length] == item[start:start + length]).all():
                    tiles.append((int(place), int(start), length))
                    free_document[place:place + length] = False
                    free_item[start:start + length] = False
                    break
    return tiles


class _Block:
    """Word hashes of some benchmark items and an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.words, at = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.at, self.ids = at, ids
        seeds = [shingles(self.words[a:b], SEED_WORDS) if b - a >= SEED_WORDS else self.words[:0]
                 for a, b in zip(at, at[1:])]
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), [len(s) for s in seeds])
        seed = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(seed, kind="stable")
        self.seed, self.owner = seed[order], owner[order]
        self.may_match = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.may_match[self.seed >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, document: np.ndarray, coverage: float) -> list[dict]:
        if len(document) < SEED_WORDS:
            return []
        seeds = shingles(document, SEED_WORDS)
        places = np.flatnonzero(self.may_match[seeds >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.seed, seeds[places], "left")
        high = np.searchsorted(self.seed, seeds[places], "right")
        real = high > low
        if not real.any():
            return []
        places = places[real]
        breaks = np.flatnonzero(np.diff(places) != 1)
        runs = np.diff(np.concatenate(([-1], breaks, [len(places) - 1])))
        longest = int(runs.max()) + SEED_WORDS - 1
        # A seed that occurs often in the document counts once.
        spans = np.unique(np.stack((low[real], high[real])), axis=1).T
        shared = np.concatenate([self.owner[a:b] for a, b in spans])
        out = []
        for item, count in zip(*np.unique(shared, return_counts=True)):
            a, b = self.at[item], self.at[item + 1]
            if count * SEED_WORDS < coverage * (b - a):
                continue
            tiles = greedy_tiles(document, self.words[a:b], longest)
            share = sum(t[2] for t in tiles) / int(b - a)
            if share >= coverage:
                names = ("document_word", "item_word", "words")
                out.append({"item_id": self.ids[item], "coverage": share,
                            "tiles": [dict(zip(names, t)) for t in tiles]})
        return out


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[_Block]:
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(id_column).cast("long"), F.col(text_column)).where(F.col(text_column).isNotNull())
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text) // 2 + 1
        if size >= BLOCK_WORDS:
            yield _Block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _Block(ids, texts)


def _matcher(spark, block: _Block, coverage: float):
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(MATCH)
    def matches(text: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(text), 500):
            part = text.slice(at, 500)
            words, ends = hash_words(part, ALPHANUMERIC)
            out += [shared.value.matches(words[a:b], coverage) for a, b in zip(ends, ends[1:])]
        return pa.array(out, _ARROW_MATCH)

    return matches


def find_contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item whose coverage reaches ``coverage``.

    Words are runs of letters and digits with A-Z lower-cased. Null texts and
    items of fewer than five words match nothing; rows that repeat an id are
    reported each. Returns the document's id, ``item_id``, ``coverage`` and
    ``tiles`` (start in the document, start in the item and length, in words).
    """
    found = documents.sparkSession.createDataFrame([], f"{id_column} long, m {MATCH[6:-1]}")
    for block in _blocks(benchmark, item_id_column, item_text_column):
        matches = _matcher(documents.sparkSession, block, coverage)(F.col(text_column))
        found = found.unionByName(documents.select(F.col(id_column), F.explode(matches).alias("m")))
    return found.select(id_column, "m.*")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                        text_column: str = "text", item_id_column: str = "item_id",
                        item_text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark item reaches ``coverage``; cases as in ``find_contamination``."""
    for block in _blocks(benchmark, item_id_column, item_text_column):
        matches = _matcher(documents.sparkSession, block, coverage)(F.col(text_column))
        documents = documents.where(F.size(matches) == 0)
    return documents
