"""Toxicity of a text from its nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors. The terms are words
and their first letters (so that unseen inflections still match); kept are
those whose frequency differs between the two labels beyond chance, because
the few telling words of a long text would drown among all others.

The examples are held in an inverted index cut into blocks, with the largest
weight of every term in each block. A text looks first at the blocks that could
reach the largest cosine, then at all others that can still improve its nearest
examples, so the neighbours are exact. They vote with weights that grow with
nearness. Because the sample of examples holds the rarer label more often than
the labelled rows do, votes are scaled back to the true shares; a text without
any telling term gets the share of toxic texts among examples without one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import ALPHANUMERIC, distinct, find_words, hash_spans, lower_ascii, mix, shingles, text_buffer

# Labelled examples used at most, for each label.
EXAMPLES = 10_000
# Telling terms used at most; how many standard errors their frequencies under
# the two labels must differ by, and how many times one must exceed the other.
TERMS = 20_000
DIFFERENCE = 6.0
RATIO = 3.0
NEIGHBOURS = 15
BLOCK = 64
# Most promising blocks, which a text looks at before it rules out others.
FIRST_BLOCKS = 4
PREFIXES = (4, 5, 6)

_KEYS = mix(np.arange(11, 14, dtype=np.uint64)) | np.uint64(1)

RESULT = "struct<score: double, neighbours: array<struct<doc_id: long, similarity: double, toxic: int>>>"
_ARROW_RESULT = pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))])


def text_terms(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of all terms of each text: a row for its words and one for each length of prefix.

    Words shorter than a prefix have 0 in its row.
    """
    for row in range(0, len(column), 500):
        data, offsets = text_buffer(column.slice(row, 500))
        starts, ends = find_words(data, offsets, ALPHANUMERIC)
        lowered = lower_ascii(data)
        kinds = [hash_spans(lowered, starts, ends)]
        for n in PREFIXES:
            long = ends - starts >= n
            kinds.append(np.where(long, mix(hash_spans(lowered, starts, np.minimum(ends, starts + n)) + np.uint64(n)), 0))
        terms = np.stack(kinds)
        at = np.searchsorted(starts, offsets, "left")
        for a, b in zip(at, at[1:]):
            yield terms[:, a:b]


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each example with their counts, and three minwise shingles to know its copies by."""
    for batch in batches:
        for i, terms in enumerate(text_terms(batch.column("text"))):
            runs = shingles(terms[0], 3)
            keys = [int((runs * k).min().view(np.int64)) if len(runs) else 0 for k in _KEYS]
            terms = np.sort(terms[terms != 0])
            found = distinct(terms)
            counts = np.diff(np.append(np.searchsorted(terms, found), len(terms)))
            yield pa.record_batch([batch.column("id")[i:i + 1], batch.column("toxic")[i:i + 1],
                                   pa.array([keys], pa.list_(pa.int64())),
                                   pa.array([found.view(np.int64)], pa.list_(pa.int64())),
                                   pa.array([counts], pa.list_(pa.int32()))],
                                  ["id", "toxic", "keys", "terms", "counts"])


def _without_copies(sample: DataFrame) -> DataFrame:
    """Examples less their near copies, whose chance words would look telling: ids by minwise shingles."""
    left = sample.select("id", "toxic", "keys")
    for i in range(len(_KEYS)):
        first = F.min(F.struct("id", "keys")).alias("r")
        left = left.groupBy("toxic", F.col("keys")[i].alias("k")).agg(first).select("toxic", "r.id", "r.keys")
    return left.select("id", "toxic")


class ToxicityModel:
    """Labelled examples in a block-max inverted index over telling terms."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray,
                 example: np.ndarray, term: np.ndarray, count: np.ndarray, scale: np.ndarray, base: float):
        self.terms, self.idf, self.ids, self.toxic, self.scale, self.base = terms, idf, ids, toxic, scale, base
        weight = (1 + np.log(count)) * idf[term]
        norm = np.sqrt(np.bincount(example, weight ** 2, minlength=len(ids)))
        weight = weight / norm[example]
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        self.blocks = max(1, -(-len(ids) // BLOCK))
        # Postings are sorted by example, so a term's postings of one block lie together.
        posting_term = term[order]
        self.most = np.zeros((len(terms), self.blocks), dtype=np.float32)
        np.maximum.at(self.most, (posting_term, self.example // BLOCK), self.weight.astype(np.float32) * 1.0001)
        sizes = np.bincount(posting_term * self.blocks + self.example // BLOCK, minlength=len(terms) * self.blocks)
        # Where the postings of each term and block begin.
        self.begin = np.append(0, np.cumsum(sizes))

    def _cosines(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples of some blocks that share a term with a unit vector, and their cosines."""
        cell = (term[:, None] * self.blocks + blocks).ravel()
        size = self.begin[cell + 1] - self.begin[cell]
        posting = np.arange(size.sum()) + np.repeat(self.begin[cell + 1] - np.cumsum(size), size)
        cosine = np.bincount(self.example[posting], np.repeat(np.repeat(weight, len(blocks)), size) * self.weight[posting])
        some = np.flatnonzero(cosine)
        return some, cosine[some]

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the largest cosine to a unit vector, nearest first, ties to the smaller position."""
        bound = weight @ self.most[term]
        order = np.argsort(-bound, kind="stable")
        best, score = self._cosines(term, weight, order[:FIRST_BLOCKS])
        least = np.sort(score)[-NEIGHBOURS] if len(score) >= NEIGHBOURS else 0
        left = order[FIRST_BLOCKS:]
        left = left[(bound[left] > 0) & (bound[left] >= least)]
        if len(left):
            more, cosine = self._cosines(term, weight, left)
            best, score = np.append(best, more), np.append(score, cosine)
        keep = np.lexsort((best, -score))[:NEIGHBOURS]
        return best[keep], score[keep]

    def score(self, terms: np.ndarray) -> dict:
        terms = terms[terms != 0]
        place = np.searchsorted(self.terms, terms)
        place = place[self.terms[np.minimum(place, len(self.terms) - 1)] == terms] if len(self.terms) else place[:0]
        if not len(place):
            return {"score": self.base, "neighbours": []}
        found, counts = np.unique(place, return_counts=True)
        weight = (1 + np.log(counts)) * self.idf[found]
        near, cosine = self.nearest(found, weight / np.sqrt((weight ** 2).sum()))
        vote = cosine / (1.05 - np.minimum(cosine, 1)) * self.scale[self.toxic[near]]
        # One weak vote for the base rate keeps scores from a few far examples moderate.
        prior = 0.01 * self.scale.min()
        score = ((vote * self.toxic[near]).sum() + prior * self.base) / (vote.sum() + prior)
        return {"score": float(score), "neighbours": [
            {"doc_id": int(self.ids[i]), "similarity": float(min(c, 1.0)), "toxic": int(self.toxic[i])}
            for i, c in zip(near, cosine)]}


def train_toxicity_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", label_column: str = "toxic",
                         examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from a sample of at most ``examples`` labelled texts of each label.

    The sample takes the ids with the smallest hashes, and of near copies one. Labels other than 0 and
    1, and labels of unknown documents, are ignored. Without both labels the
    model has no terms and gives every text the same score: the share of 1.
    """
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("toxic"))
    known = known.where("toxic in (0, 1) and id is not null").dropDuplicates(["id"])
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(examples)
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # The sample has a fixed bound, so it may be broadcast.
    sample = texts.join(F.broadcast(chosen), "id").mapInArrow(
        _sample_terms, "id long, toxic int, keys array<long>, terms array<long>, counts array<int>").checkpoint()
    single = _without_copies(sample).checkpoint()
    taken = {r.toxic: r["count"] for r in single.groupBy("toxic").count().collect()}
    taken = {t: taken.get(t, 0) for t in (0, 1)}
    sample = (sample.join(F.broadcast(single.select("id")), "id")
              .select("id", "toxic", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
              .select("id", "toxic", F.col("t.terms").alias("term"), F.col("t.counts").alias("n")))
    total = sum(shares.values())
    rate = shares.get(1, 0) / total if total else 0.0

    toxic, clean = F.sum(F.col("toxic")), F.sum(1 - F.col("toxic"))
    both = float(taken[0] + taken[1])
    share = (F.col("a") + F.col("b")) / both
    spread = F.sqrt(share * (1 - share) * (1 / max(taken[1], 1) + 1 / max(taken[0], 1)))
    rates = F.col("a") / max(taken[1], 1), F.col("b") / max(taken[0], 1)
    gap = F.abs(rates[0] - rates[1])
    telling = sample.groupBy("term").agg(toxic.alias("a"), clean.alias("b"))
    telling = (telling.where((gap > DIFFERENCE * spread) & (F.greatest(*rates) > RATIO * F.least(*rates))).orderBy((gap / spread).desc(), "term").limit(TERMS)
               if taken[0] and taken[1] else telling.limit(0))
    telling = telling.checkpoint()
    rows = telling.toPandas()
    order = np.argsort(rows.term.to_numpy(np.int64).view(np.uint64))
    terms = rows.term.to_numpy(np.int64).view(np.uint64)[order]
    idf = np.log(both / np.maximum((rows.a + rows.b).to_numpy(float)[order], 1)) + 1 if both else np.zeros(0)

    postings = sample.join(F.broadcast(telling.select("term")), "term").toPandas().sort_values(["id", "term"])
    ids, example = np.unique(postings.id.to_numpy(np.int64), return_inverse=True)
    label = np.zeros(len(ids), np.int64)
    label[example] = postings.toxic.to_numpy(np.int64)
    term = np.searchsorted(terms, postings.term.to_numpy(np.int64).view(np.uint64))
    scale = np.array([shares.get(t, 0) / taken[t] if taken[t] else 1.0 for t in (0, 1)])
    if len(terms):
        silent = np.array([taken[t] - (label == t).sum() for t in (0, 1)]) * scale
        rate = float((silent[1] + rate) / (silent.sum() + 1))
    return ToxicityModel(terms, idf, ids, label, example, term, postings.n.to_numpy(float), scale, rate)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> Column:
    """Column with ``score`` (0 to 1) and ``neighbours``, the nearest examples as evidence, for each text.

    A null or empty text has no terms and gets the base rate.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def score(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(terms) for terms in text_terms(text)], _ARROW_RESULT)

    return score(F.col(text_column))
