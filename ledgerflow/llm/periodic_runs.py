"""Stretches of text that repeat a phrase over and over.

A run is a stretch of words that repeats with some period at least twice and can't
be extended. For each period, the words at its multiples form a grid, and
every run of that period covers two neighbouring points of the grid with equal
words. From each such pair, the longest common extensions to both sides give
the run. All grids together have n log n points, and a difference cover answers
each extension in constant time (see ``common_prefix``).

Tasks take texts in pieces of a few megabytes, joined by separators that equal
nothing, so that short texts cost no calls of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common_prefix import CommonPrefixes
from ledgerflow.llm.words import NOT_SPACE, find_words, hash_spans, text_buffer

# Bytes of text per piece; a longer text is a piece of its own.
PIECE_BYTES = 2_000_000
# Grid pairs that are extended together.
PAIRS = 250_000

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(values: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` values, by start and period.

    The first and the last value, and any that separates two sequences, must
    occur only once. No sequence is longer than ``longest``.
    """
    n = len(values)
    forward, backward = CommonPrefixes(values), CommonPrefixes(values[::-1])
    runs = np.zeros((0, 3), np.int64)
    held, count = [], 0
    for period in range(1, longest // 2 + 1):
        at = np.flatnonzero(values[:-period:period] == values[period::period])
        if len(at):
            held.append((at * period, np.full(len(at), period)))
            count += len(at)
        if count and (count >= PAIRS or period == longest // 2):
            at, periods = (np.concatenate(x) for x in zip(*held))
            held, count = [], 0
            before = backward.length(n - at, n - at - periods)
            length = periods + forward.length(at, at + periods) + before
            found = length >= np.maximum(least, 2 * periods)
            found = np.stack([at - before, length, periods], axis=1)[found]
            runs = np.concatenate([runs, found])
            runs = runs[np.lexsort(runs.T[::-1])]
            # A run also repeats with each multiple of its period.
            fresh = np.ones(len(runs), bool)
            fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
            runs = runs[fresh]
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    return start, length, period


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """A string for each text: its words, joined by one space."""
    last = np.ones(len(starts), bool)
    last[:-1] = text[1:] != text[:-1]
    size = ends - starts + ~last
    to = np.cumsum(size)
    source = np.arange(to[-1] if len(to) else 0) + np.repeat(starts - (to - size), size)
    out = data[np.minimum(source, max(0, len(data) - 1))]
    out[to[~last] - 1] = ord(" ")
    offsets = np.zeros(texts + 1, np.int64)
    np.add.at(offsets, text + 1, size)
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(np.cumsum(offsets)), pa.py_buffer(out)).cast(pa.string())


def _describe(column: pa.Array, least: int) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text of a piece."""
    data, offsets = text_buffer(column)
    starts, ends = find_words(data, offsets, NOT_SPACE)
    first = np.searchsorted(starts, offsets, "left")
    words, texts = np.diff(first), len(column)
    text = np.repeat(np.arange(texts), words)
    hashes = hash_spans(np.concatenate([data, np.zeros(8, np.uint8)]), starts, ends)
    # A separator stands before the words of each text, and one at the end.
    place = np.arange(len(starts)) + text + 1
    values = np.empty(len(starts) + texts + 1, np.int64)
    values[first + np.arange(texts + 1)] = len(starts) + np.arange(texts + 1)
    values[place] = np.unique(hashes, return_inverse=True)[1]
    start, length, period = find_runs(values, int(words.max(initial=0)), least)

    # Words that a run covers after its first period.
    cover = np.zeros(len(values) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    kept = np.cumsum(cover)[place] == 0
    owner = np.searchsorted(first + np.arange(texts + 1), start, "right") - 1
    start = start - (first[owner] + owner + 1)
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    ends_of_runs = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
    return [pa.array(words), pa.ListArray.from_arrays(pa.array(ends_of_runs), runs),
            _joined(data, starts[kept], ends[kept], text[kept], texts)]


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Texts of similar size together, in pieces of bounded size."""
    size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    order = np.argsort(size, kind="stable")
    number = np.cumsum(size[order]) // PIECE_BYTES
    for rows in np.split(order, np.flatnonzero(number[1:] != number[:-1]) + 1):
        yield batch.take(pa.array(rows))


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least: int = 12) -> DataFrame:
    """Find the runs of every text, and the text without their repetitions.

    Words are separated by ASCII white space and compared as they are. A run is a
    stretch of at least ``least`` words and two periods, where words one
    period apart are equal, and that no neighbouring word extends. It is reported
    once, with its smallest period.

    Returns a row per document: the id, ``n_words``, ``runs`` (start, counted in
    words from 0, length and period, ordered by start and period) and
    ``collapsed``, the words that no run covers after its first period, joined by one
    space. A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows and null ids are kept as they come; an empty table gives an
    empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for piece in _pieces(batch):
                    yield pa.record_batch([piece.column(0), *_describe(piece.column(1), least)],
                                          ["id", "n_words", "runs", "collapsed"])

    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_column)
