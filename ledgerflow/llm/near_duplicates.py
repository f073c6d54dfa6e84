"""Near-duplicate documents by an exact set similarity join.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; linked documents form groups.

1. Every text becomes its set of shingle hashes and a signature of minwise
   tokens. Documents with equal sets are one point from here on, so copies
   cost nothing, however many there are.
2. Several independent trees branch the points: a node picks positions of the
   signature, and points with the same minwise tokens there stay together. Two
   points of similarity s stay together for a token with a chance of s. A node
   that holds few points is a leaf; only larger ones branch on. Nodes too
   alike to branch are cut into leaves that all hold the node's first point.
3. In a leaf, signatures tell which points may be linked; for those the full
   shingle sets are fetched and compared exhaustively. A pair that meets in
   several trees is compared in the first.
4. Confirmed links are passed on as one star per leaf, never as all pairs, and
   merged into groups.
5. The trees join most of each group cheaply, but may miss a pair. The rest is
   found by a prefix filter: with the shingles of all sets in one order, rarest
   first, two sets that reach the threshold share one of the first few. Points
   that share one and are in different groups by now are compared in full,
   unless small bitmaps of their sets already differ by too much.

The last step makes the groups complete, whatever the trees missed: neither the
length of the texts nor the number of similar ones changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import groups
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.membership import member_filter
from ledgerflow.llm.words import distinct, mix, shingle_sets

TREES = 8
TOKENS = 128
# A leaf holds at most this many points and this many shingles.
LEAF_POINTS = 200
LEAF_SHINGLES = 4_000_000
# Counters for the frequency of shingles; those that share one only blur the order.
COUNTERS = 1 << 18
# Branching steps added per pass over the large nodes; then they are cut.
STEPS = (2, 2, 4, 8, 16)

_MULTIPLY = mix(np.arange(101, 101 + TOKENS, dtype=np.uint64)) | np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (_MULTIPLY[:, None] * shingles[None, at:at + 4096]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                n, first, second, tokens = [], [], [], []
                for found in shingle_sets(batch.column(1), size):
                    n.append(len(found))
                    first.append(int(mix(found).sum(dtype=np.uint64)))
                    second.append(int(mix(found ^ np.uint64(0xA5A5)).sum(dtype=np.uint64)))
                    tokens.append(_signature(found))
                ends = np.arange(0, TOKENS * (len(n) + 1), TOKENS, dtype=np.int32)
                yield pa.record_batch(
                    [batch.column(0), pa.array(n, pa.int64()),
                     pa.array(np.array(first, np.uint64).view(np.int64)),
                     pa.array(np.array(second, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(ends, np.concatenate(tokens))],
                    ["id", "n_shingles", "set_a", "set_b", "tokens"])

    return run


def _branch(node, tokens, steps: int):
    """The node reached from ``node`` by ``steps`` minwise tokens, at positions that the node picks."""
    picked = [F.get(tokens, F.pmod(F.xxhash64(node, F.lit(i)), F.lit(TOKENS)).cast("int")) for i in range(steps)]
    return F.xxhash64(node, *picked)


def _leaves(points: DataFrame) -> DataFrame:
    """Rows of (id, tree, node): every leaf with more than one point; tree -1 where a node was cut."""
    roots = F.array(*[_branch(F.xxhash64(F.lit(t)), F.col("tokens"), STEPS[0]) for t in range(TREES)])
    now = points.select("id", "n_shingles", F.posexplode(roots).alias("tree", "node"))
    found, tokens = None, points.select("id", "tokens")
    for steps in (*STEPS[1:], None):
        sizes = now.groupBy("node").agg(F.count("*").alias("points"), F.sum("n_shingles").alias("weight"),
                                        F.min("id").alias("lowest")).where("points > 1")
        now = now.join(sizes, "node").checkpoint()
        small = (F.col("points") <= LEAF_POINTS) & (F.col("weight") <= LEAF_SHINGLES)
        leaves = now.where(small).select("id", "tree", "node")
        found = leaves if found is None else found.unionByName(leaves)
        now = now.where(~small)
        if now.isEmpty():
            return found
        if steps is not None:
            tokens = tokens.where(member_filter(now)).checkpoint()  # the large nodes shrink from step to step
            now = (now.select("id", "n_shingles", "tree", "node").join(tokens, "id")
                   .select("id", "n_shingles", "tree", _branch(F.col("node"), F.col("tokens"), steps).alias("node")))
    parts = F.greatest(F.ceil(F.col("points") / (LEAF_POINTS - 1)),
                       F.ceil(2 * F.col("weight") / LEAF_SHINGLES)).cast("int")
    own = F.array(F.pmod(F.xxhash64("id"), parts).cast("int"))
    part = F.explode(F.when(F.col("id") == F.col("lowest"), F.sequence(F.lit(0), parts - 1)).otherwise(own))
    cut = now.select("id", "node", part.alias("part")).select(
        "id", F.lit(-1).alias("tree"), F.xxhash64("node", "part").alias("node"))
    return found.unionByName(cut)


def _promising(threshold: int):
    """Of each leaf, the points that may be linked to another and did not meet it in an earlier tree."""
    # Four standard deviations below the threshold.
    share = threshold / 100
    least = TOKENS * share - 4 * (TOKENS * share * (1 - share)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "node"):
            m = table.num_rows
            if m < 2:
                continue
            tokens = table.column("tokens").combine_chunks().flatten().to_numpy().reshape(m, TOKENS)
            nodes = table.column("nodes").combine_chunks().flatten().to_numpy().reshape(m, TREES)
            tree = table.column("tree")[0].as_py()
            keep = np.zeros(m, dtype=bool)
            for i in range(m - 1):
                near = (tokens[i + 1:] == tokens[i]).sum(axis=1) >= least
                if near.any() and tree > 0:
                    near &= ~((nodes[i + 1:, :tree] == nodes[i, :tree]) & (nodes[i, :tree] != 0)).any(axis=1)
                keep[i] |= near.any()
                keep[i + 1:] |= near
            if keep.any():
                yield from table.select(["id", "node"]).filter(pa.array(keep)).to_batches()

    return run


def _with_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
                yield pa.record_batch([batch.column("id"), batch.column("leaves"), pa.array(sets, pa.binary())],
                                      ["id", "leaves", "shingles"])

    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two different sets."""
    m = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    counts = np.zeros((m, m), dtype=np.float64)
    # As many columns of the membership matrix at a time as make 4M cells.
    width = max(1, 4_000_000 // m)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(column, column[at] + width, "left"))
        used, inverse = np.unique(column[at:to], return_inverse=True)
        member = np.zeros((m, len(used)), dtype=np.float32)
        member[owner[at:to], inverse] = 1
        counts += member @ member.T
        at = to
    return counts


def _links(threshold: int):
    """Compare the sets of each leaf exhaustively; link every member of a group to its lowest id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "node"):
            if table.num_rows < 2:
                continue
            ids = table.column("id").to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
            size = np.array([len(s) for s in sets])
            common = _common(sets)
            linked = 100 * common >= threshold * (size[:, None] + size[None, :] - common)
            np.fill_diagonal(linked, True)
            group = np.arange(len(ids))
            for i in range(len(ids)):
                joined = np.unique(group[linked[i]])
                group[np.isin(group, joined)] = joined[0]
            low = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(low, group, ids)
            low = low[group]
            if (low != ids).any():
                yield pa.record_batch([pa.array(ids[low != ids]), pa.array(low[low != ids])], ["a", "b"])

    return run


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each counter occur in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = list(shingle_sets(batch.column(0).slice(at, 500), size))
                np.add.at(total, np.concatenate(sets) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used])], ["counter", "n"])

    rows = texts.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return total


def _parities(shingles: np.ndarray) -> bytes:
    """A bitmap of the counters that an odd number of shingles falls on; it has a bit or two per shingle."""
    bits = max(64, 1 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _may_reach(threshold: int):
    """Whether two sets may reach the threshold, by their sizes and parities; false only if they don't.

    Only shingles that one of the sets lacks can make two parities differ, so
    no more counters differ than there are such shingles.
    """
    @F.arrow_udf("boolean")
    def near(sizes: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for total, *maps in zip(sizes.to_pylist(), a.to_pylist(), b.to_pylist()):
            short, long = sorted((np.frombuffer(m, np.uint64) for m in maps), key=len)
            # Counters of the shorter bitmap are those of the longer one taken together.
            differ = int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())
            # The union holds half of both sizes and of what differs.
            out.append(100 * (total - differ) >= threshold * (total + differ))
        return pa.array(out, pa.bool_())

    return near


def _prefixes(size: int, threshold: int, shared):
    """The parities of each set, and its first shingles, rarest first: a set that reaches the threshold with it holds one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                n, first, odd = [], [], []
                for found in shingle_sets(batch.column("text"), size):
                    odd.append(_parities(found))
                    order = np.lexsort((found, frequency[found % np.uint64(COUNTERS)]))
                    n.append(len(found))
                    first.append(found[order[:len(found) + 1 - -(-threshold * len(found) // 100)]].view(np.int64))
                yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(first, pa.list_(pa.int64())),
                                       pa.array(odd, pa.binary())], ["id", "n", "first", "odd"])

    return run


def _unmet(texts: DataFrame, points: DataFrame, size: int, threshold: int) -> DataFrame:
    """Pairs (a, b) of points of different components that may reach the threshold; none that does is left out."""
    shared = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, size))
    first = texts.mapInArrow(_prefixes(size, threshold, shared), "id long, n long, first array<long>, odd binary")
    first = first.where("n > 0").join(points.select("id", "component").distinct(), "id").checkpoint()
    held = first.select("id", "n", "component", F.posexplode("first").alias("at", "shingle"))
    across = (held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low <> high").select("shingle"))
    held = held.where(member_filter(across, "shingle"))
    a, b = held.alias("a"), held.alias("b")
    # What both sets still hold from the shared shingle on bounds their intersection.
    left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    pairs = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                    & (F.col("a.component") != F.col("b.component"))
                    & ((100 + threshold) * left >= threshold * (F.col("a.n") + F.col("b.n"))))
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    of = first.select("id", "n", "odd")
    for side in ("a", "b"):
        pairs = pairs.join(of.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("odd").alias(f"odd_{side}")), side)
    near = _may_reach(threshold)(F.col("n_a") + F.col("n_b"), "odd_a", "odd_b")
    return pairs.where(near).select("a", "b").distinct().checkpoint()


def _compared(texts: DataFrame, leaves: DataFrame, size: int, threshold: int) -> DataFrame:
    """Links (a, b) between the points of each leaf; ``leaves`` has id and node."""
    wanted = leaves.groupBy("id").agg(F.collect_set("node").alias("leaves")).checkpoint()
    sets = texts.where(member_filter(wanted)).join(wanted, "id").mapInArrow(
        _with_sets(size), "id long, leaves array<long>, shingles binary")
    return (sets.select("id", "shingles", F.explode("leaves").alias("node"))
            .repartition("node").sortWithinPartitions("node")
            .mapInArrow(_links(threshold), "a long, b long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text with fewer words than a shingle is one shingle; a null
    text or one without words has no shingles and is linked with nothing.
    ``threshold`` is the least Jaccard similarity of a link, in percent.

    Returns one row per document with a non-null id: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, the own included)
    and ``kept``, true where the two are equal. Rows that repeat an id are
    reported as often as they occur and share one component.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.where("id is not null")
    described = texts.mapInArrow(
        _describe(shingle_words),
        "id long, n_shingles long, set_a long, set_b long, tokens array<int>").checkpoint()
    points = (described.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
              .agg(F.min("id").alias("id"), F.min_by("tokens", "id").alias("tokens"))).checkpoint()

    leaves = _leaves(points).checkpoint()
    per_tree = [F.coalesce(F.max(F.when(F.col("tree") == t, F.col("node"))), F.lit(0)) for t in range(TREES)]
    met = leaves.where("tree >= 0").groupBy("id").agg(F.array(*per_tree).alias("nodes"))
    rows = (met.join(points.where(member_filter(leaves)).select("id", "tokens"), "id")
            .select("id", "tokens", "nodes", F.posexplode("nodes").alias("tree", "node")).where("node <> 0"))
    promising = (rows.repartition("node").sortWithinPartitions("node")
                 .mapInArrow(_promising(threshold), "id long, node long")
                 .unionByName(leaves.where("tree < 0").select("id", "node")))

    merged = connected_components(_compared(texts, promising, shingle_words, threshold))
    joined = points.join(merged, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("component"))
    unmet = _unmet(texts, joined, shingle_words, threshold)
    pairs = unmet.select(F.explode(F.array("a", "b")).alias("id"), F.xxhash64("a", "b").alias("node"))
    more = _compared(texts, pairs, shingle_words, threshold)
    merged = connected_components(merged.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    groups_ = points.join(merged, F.col("id") == F.col("node"), "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return described.drop("tokens").join(groups_, ["n_shingles", "set_a", "set_b"], "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        (component == F.col("id")).alias("kept"))
