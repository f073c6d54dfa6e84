"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased, every other character counts as a gap, and runs of
one to three characters are hashed into a fixed number of buckets. Learning
sums the buckets per language over all labelled texts; each task sends only its
sums. The matrix of log probabilities is small (buckets times languages) and
broadcast, and batches of texts are scored with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_buffer

BUCKETS = 1 << 15
SMOOTHING = 0.5
UNKNOWN = "und"
# More label values than this are taken for a faulty column.
MAX_LANGUAGES = 1000
# Characters scored at a time.
PIECE = 1 << 18

_FOLD: np.ndarray | None = None


def _fold_table() -> np.ndarray:
    # For each character of the basic plane its lower-case form, or 0 if it is no letter.
    global _FOLD
    if _FOLD is None:
        _FOLD = np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(1 << 16)], np.uint32)
    return _FOLD


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts, each text followed by a gap, and where each text begins."""
    data, offsets = text_buffer(column)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    folded = _fold_table()[np.minimum(points, 0xFFFF)]
    for i in np.flatnonzero(points > 0xFFFF):
        folded[i] = points[i] if chr(points[i]).isalpha() else 0
    return np.insert(folded, starts[1:], 0), starts + np.arange(len(starts))


def _buckets(folded: np.ndarray) -> np.ndarray:
    """Buckets of the one-, two- and three-letter runs that begin at each letter; shape (3, letters)."""
    at = np.flatnonzero(folded)
    padded = np.concatenate((folded, np.zeros(2, np.uint32))).astype(np.uint64)
    h = padded[at] * np.uint64(0x9E3779B97F4A7C15)
    out = [h]
    for i in (1, 2):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + padded[at + i]
        out.append(h * np.uint64(0x94D049BB133111EB))
    return np.stack(out) >> np.uint64(64 - 15)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for at in range(0, batch.num_rows, 500):
            folded, starts = letters(batch.column("text").slice(at, 500))
            for i, (a, b) in enumerate(zip(starts, starts[1:])):
                name = names[at + i]
                total = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                texts[name] = texts.get(name, 0) + 1
                for c in range(a, b, PIECE):
                    total += np.bincount(_buckets(folded[c:min(b, c + PIECE)]).ravel().astype(np.int64),
                                         minlength=BUCKETS)
    for name, total in sums.items():
        used = np.flatnonzero(total)
        # Bucket -1 holds the number of texts.
        yield pa.record_batch([pa.array([name] * (len(used) + 1), pa.string()),
                               pa.array(np.append(used, -1), pa.int32()),
                               pa.array(np.append(total[used], texts[name]), pa.int64())],
                              ["lang", "bucket", "n"])


class LanguageModel:
    """Log probabilities of the buckets for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray):
        self.languages = languages
        smooth = counts + SMOOTHING
        self.bucket = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self.prior = np.log(texts / texts.sum()) if len(texts) else texts

    def score(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most probable language of each text and its posterior probability."""
        names, scores = [UNKNOWN] * len(column), np.zeros(len(column))
        if not self.languages:
            return names, scores
        folded, starts = letters(column)
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            if not folded[a:b].any():
                continue
            logs = self.prior.copy()
            for c in range(a, b, PIECE):
                counts = np.bincount(_buckets(folded[c:min(b, c + PIECE)]).ravel().astype(np.int64))
                used = np.flatnonzero(counts)
                logs += counts[used] @ self.bucket[used].astype(np.float64)
            best = int(logs.argmax())
            names[i], scores[i] = self.languages[best], 1 / np.exp(logs - logs[best]).sum()
        return names, scores


def train_language_model(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language; other rows are ignored."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    sums = (rows.where("text is not null and lang is not null")
            .mapInArrow(_count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).checkpoint()
    names = [r.lang for r in sums.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()]
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"column {lang_column} has more than {MAX_LANGUAGES} languages")
    place = {name: i for i, name in enumerate(names)}
    counts, texts = np.zeros((len(names), BUCKETS)), np.zeros(len(names))
    for lang, bucket, n in sums.toLocalIterator():
        if bucket < 0:
            texts[place[lang]] = n
        else:
            counts[place[lang], bucket] = n
    return LanguageModel(names, counts, texts)


def predict_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """Column with the fields ``lang`` and ``score`` for each text of ``documents``.

    A null text, or one without letters, gets the language ``und`` and score
    0, as does every text if the model has learned nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(text), 500):
            some, values = shared.value.score(text.slice(at, 500))
            names += some
            scores.append(values)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang", "score"])

    return predict(F.col(text_column))
