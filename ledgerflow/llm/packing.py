"""Pack tokenised documents into sequences of one length.

A document's tokens end with an end token. Documents longer than a sequence
are cut into pieces that fill sequences, and a remainder. Pieces are packed best
fit decreasing: the longest first, each into the sequence with the least room
that still holds it, found in a segment tree over the amounts of room left.

Each task packs what it reads, a bounded number of tokens at a time, so nothing
is shuffled and memory does not depend on the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tokenizer import TextEncoder, read_ranks

LENGTH = 2048
# Tokens packed together in one task.
WINDOW = 2_000_000

SCHEMA = ("sequence_id long, input_ids array<int>, segment_ends array<int>, position_ids array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")


class RoomTree:
    """Segment tree over room left, 0 to ``most``: which amounts occur among open sequences."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.has = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.has[node]:
            self.has[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove a sequence with the least room that is at least ``length``."""
        node = length + self.leaves
        while not self.has[node]:
            # The next subtree to the right, a level up where this one is a right child.
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.has[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.has[node] = False
            while node > 1 and not self.has[node ^ 1]:
                node >>= 1
                self.has[node] = False
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Group pieces into sequences of at most ``most`` tokens; returns the pieces of each sequence."""
    rooms, sequences = RoomTree(most), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = rooms.take(length)
        if found is None:
            found = most, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        if room > length:
            rooms.add(room - length, sequence)
    return sequences


def _lists(values: list[np.ndarray], kind) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), kind))


def _packed(pieces: list[tuple], length: int, pad: int, first: int) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(p[2]) for p in pieces])
    sequences = best_fit_decreasing(sizes, length)
    for at in range(0, len(sequences), 256):
        ids, ends, positions, documents, offsets = [], [], [], [], []
        for members in sequences[at:at + 256]:
            used = sizes[members]
            rest = length - int(used.sum())
            ids.append(np.concatenate([*(pieces[m][2] for m in members), np.full(rest, pad, np.int32)]))
            ends.append(np.cumsum(used).astype(np.int32))
            positions.append(np.concatenate([*(np.arange(n, dtype=np.int32) for n in used), np.zeros(rest, np.int32)]))
            documents += [pieces[m][0] for m in members]
            offsets.append(np.array([pieces[m][1] for m in members], np.int64))
        number = np.arange(first + at, first + at + len(ids))
        segments = _lists(ends, pa.int32())
        yield pa.record_batch(
            [pa.array(number), _lists(ids, pa.int32()), segments, _lists(positions, pa.int32()),
             pa.ListArray.from_arrays(segments.offsets, pa.array(documents, pa.int64())), _lists(offsets, pa.int64())],
            ["sequence_id", "input_ids", "segment_ends", "position_ids", "doc_ids", "doc_offsets"])


def pack_documents(documents: DataFrame, length: int = LENGTH, ranks: bytes | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sequences of ``length`` token ids that hold all documents.

    ``ranks`` is a vocabulary as ``tokenizer.read_ranks`` returns it; the end
    token, also used as padding, is the first id it leaves free. One row per
    sequence:

    - ``input_ids``: the tokens, padded to ``length``
    - ``segment_ends``: cumulative lengths of the segments, without padding
    - ``position_ids``: positions, starting again at 0 with each segment
    - ``doc_ids`` and ``doc_offsets``: each segment's document, and the place
      of its first token in that document

    Joining a document's segments by offset gives its tokens back. A null or
    empty text is a segment of the end token alone; a null id stays null.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(ranks or read_ranks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder.value
        end = np.array([coder.size], np.int32)
        pieces, held = [], 0
        # Every task numbers its sequences in a range of its own.
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch.column("id"), batch.column("text")):
                tokens = np.concatenate((coder.encode(text.as_py()), end))
                for at in range(0, len(tokens), length):
                    pieces.append((doc.as_py(), at, tokens[at:at + length]))
                held += len(tokens)
                if held >= WINDOW:
                    for out in _packed(pieces, length, coder.size, first):
                        first += out.num_rows
                        yield out
                    pieces, held = [], 0
        if pieces:
            yield from _packed(pieces, length, coder.size, first)

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, SCHEMA)
