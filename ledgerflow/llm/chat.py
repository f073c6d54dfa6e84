"""Format conversations as token ids with a loss mask.

Every turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers
are reserved ids that no text encodes to; role and text are encoded on their
own and the ids are spliced between them. Which tokens count for the loss
follows from running totals of the segment lengths.

So that the formatted text can be read as a string too, control strings that
occur in a role or text are broken by a backslash after their first character.
One that already holds backslashes there gets one more, so it can be undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import groups
from ledgerflow.llm.tokenizer import TextEncoder, read_ranks

MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
# Strings that common chat templates give a meaning.
CONTROL = (*MARKERS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_ANY = "|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in CONTROL)
_ESCAPE = re.compile(_ANY)
_UNESCAPE = re.compile(_ANY.replace("(\\\\*)", "(\\\\+)"))

SCHEMA = "conv_id long, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Break control strings so that none is left in the text."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(lambda m: m[0][1:], text)


def format_conversations(conversations: DataFrame, ranks: bytes | None = None,
                         loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``input_ids`` and ``loss_mask``.

    ``conversations`` has conv_id, turn, role and text. Rows are ordered by
    turn (null first), then role and text, and all are kept. Null roles and
    texts are empty; rows without a conv_id form one conversation. The mask is
    true for the text of turns in ``loss_roles``, not for markers or roles.

    Turns are encoded where they are read; a task then joins the turns of one
    conversation at a time.
    """
    encoder = conversations.sparkSession.sparkContext.broadcast(TextEncoder(ranks or read_ranks()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder.value
        for batch in batches:
            ids = [[coder.encode(escape(v or "")).tobytes() for v in batch.column(c).to_pylist()]
                   for c in ("role", "text")]
            learn = pa.array([r in loss_roles for r in batch.column("role").to_pylist()], pa.bool_())
            yield pa.record_batch([*batch.columns, *(pa.array(i, pa.binary()) for i in ids), learn],
                                  [*batch.schema.names, "role_ids", "text_ids", "learn"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, separator, end = (np.array([encoder.value.size + i], np.int32) for i in range(3))
        for table in groups(batches, "key"):
            parts, counts = [], []
            for role, text, learn in zip(*(table.column(c).to_pylist() for c in ("role_ids", "text_ids", "learn"))):
                segments = [start, np.frombuffer(role, np.int32), separator, np.frombuffer(text, np.int32), end]
                parts += segments
                counts.append([sum(map(len, segments[:3])), len(segments[3]) if learn else 0,
                               1 if learn else len(segments[3]) + 1])
            # Segments alternate between outside and inside the mask.
            ids, at = np.concatenate(parts), np.cumsum(np.array(counts).ravel())
            change = np.zeros(len(ids) + 1, np.int32)
            np.add.at(change, at[0::3], 1)
            np.add.at(change, at[1::3], -1)
            mask = np.cumsum(change[:-1]) > 0
            yield pa.record_batch([table.column("conv_id").combine_chunks()[:1], pa.array([ids], pa.list_(pa.int32())),
                                   pa.array([mask], pa.list_(pa.bool_()))], ["conv_id", "input_ids", "loss_mask"])

    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), key.alias("key"),
                                 F.col("turn").cast("long").alias("turn"), "role", "text")
    encoded = turns.mapInArrow(encode, "conv_id long, key string, turn long, role string, text string, "
                                       "role_ids binary, text_ids binary, learn boolean")
    order = encoded.repartition("key").sortWithinPartitions("key", "turn", "role", "text").drop("turn", "role", "text")
    return order.mapInArrow(join, SCHEMA)


def read_turns(ids: np.ndarray, mask: np.ndarray, coder: TextEncoder) -> Iterator[tuple[str, str, str]]:
    """Role, text and text under the loss mask of each turn of a formatted conversation."""
    starts, separators, ends = (np.flatnonzero(ids == coder.size + i) for i in range(3))
    for a, b, c in zip(starts, separators, ends):
        inside = ids[b + 1:c]
        learned = inside[mask[b + 1:c]]
        yield (unescape(coder.decode(ids[a + 1:b])), unescape(coder.decode(inside)), unescape(coder.decode(learned)))


def formatted_text(ids: np.ndarray, coder: TextEncoder) -> str:
    """The conversation as one string, with markers written out."""
    cuts = np.flatnonzero(ids >= coder.size)
    out, at = [], 0
    for cut in cuts:
        out += [coder.decode(ids[at:cut]), MARKERS[ids[cut] - coder.size]]
        at = cut + 1
    return "".join(out)
