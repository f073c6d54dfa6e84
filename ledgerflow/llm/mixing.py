"""Mix document sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position on a line. To take a budget
of words from a source, the positions are cut into buckets and the words of
each bucket are summed; running totals over the buckets show in which one the
budget runs out. Only that boundary bucket is cut again, until it holds a
single position. The mix is then a filter on one threshold per source, without
sorting, and a larger budget takes all that a smaller one takes.

What the boundary document is too long for is filled the same way with shorter
documents from behind the threshold.

Only sums per bucket are shuffled, so a source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions have 48 bits, read as three digits: 65,536 buckets a level.
DIGIT = 16
LEVELS = 3
END = 1 << (DIGIT * LEVELS)
FILLS = 2


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    # Splitting is several times faster than regexp_count, which keeps every match.
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    are ordered by code point, null last, and given the ``weights`` in turn,
    repeating. Together they get ``share`` times all words, in proportion to
    their weights; a target stops at ``most`` times the source's size and the
    excess goes to the others by weight. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, len(weights)))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    # Sources fill up in the order of cap / weight. "level" is what a unit of
    # weight gets if all earlier sources are full and no later one is.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (share * F.sum("source_size").over(all_rows) - full) / rest)
    opened = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(all_rows)
    target = F.least("cap", F.coalesce(opened * F.col("weight"), F.col("cap")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def _cut(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Position at which each source's budget runs out.

    ``budgets`` has source_key, start, longest and budget: documents from
    position ``start`` on and of at most ``longest`` words are counted.
    Returns source_key, stop (the first position not taken), left (what is
    left of the budget) and next_size (words at the stop).
    """
    state = budgets.withColumn("prefix", F.lit(0).cast("long"))
    for level in range(LEVELS):
        below = DIGIT * (LEVELS - 1 - level)
        digit = F.shiftright("position", below)
        sums = (rows.join(state, "source_key")
                .where((F.col("position") >= F.col("start")) & (F.col("size") <= F.col("longest"))
                       & (F.shiftright("position", below + DIGIT) == F.col("prefix")))
                .groupBy("source_key", "budget", digit.alias("bucket")).agg(F.sum("size").alias("size")))
        until = F.sum("size").over(Window.partitionBy("source_key").orderBy("bucket"))
        over = F.when(F.col("until") > F.col("budget"),
                      F.struct("bucket", (F.col("until") - F.col("size")).alias("before"), "size"))
        found = (sums.withColumn("until", until).groupBy("source_key")
                 .agg(F.min(over).alias("edge"), F.max("until").alias("all")))
        # A source whose documents all fit has no edge; its prefix leaves the line.
        state = state.join(found, "source_key", "left").select(
            "source_key", "start", "longest",
            (F.col("budget") - F.coalesce("edge.before", "all", F.lit(0))).alias("budget"),
            F.coalesce("edge.bucket", F.lit(END)).alias("prefix"),
            F.coalesce("edge.size", F.lit(0)).alias("next_size")).checkpoint()
    return state.select("source_key", F.col("prefix").alias("stop"), F.col("budget").alias("left"), "next_size")


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            source_column: str = "source") -> DataFrame:
    """Add source_key, position and size (its words) to each document."""
    source = F.col(source_column).cast("string")
    return documents.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), source), F.lit("")),
        "position": F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 64 - DIGIT * LEVELS),
        "size": count_words(F.col(text_column))})


def thresholds(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
               most: float = 2) -> DataFrame:
    """One row per source that says which of its measured documents to take how often."""
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30)))
    targets = source_targets(named, weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"), "source_size", "target")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = targets.withColumn("passes", passes).checkpoint()
    budgets = plan.select("source_key", F.lit(0).cast("long").alias("start"), F.lit(1 << 62).alias("longest"),
                          (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    first = _cut(rows, budgets)
    plan = plan.join(first.withColumnsRenamed({"stop": "stop_0", "left": "left_0"}), "source_key")
    last = first
    for i in range(1, FILLS + 1):
        last = _cut(rows, last.select("source_key", (F.col("stop") + 1).alias("start"),
                                      F.floor("left").alias("longest"), F.col("left").alias("budget")))
        plan = plan.join(last.select("source_key", F.col("stop").alias(f"stop_{i}"),
                                     F.col("left").alias(f"left_{i}")), "source_key")
    # Where the first document beyond the threshold ends nearer to the budget
    # than the shorter ones do, it is taken and they are not.
    longer = (F.col("next_size") > 0) & (F.col("next_size") - F.col("left_0") < F.col(f"left_{FILLS}"))
    return plan.withColumn("longer", longer)


def copies() -> Column:
    """How often a measured document joined with its source's thresholds is taken."""
    position, fill = F.col("position"), F.lit(False)
    for i in range(1, FILLS + 1):
        fill |= ((position > F.col(f"stop_{i - 1}")) & (position < F.col(f"stop_{i}"))
                 & (F.col("size") <= F.floor(f"left_{i - 1}")))
    once_more = (position < F.col("stop_0")) | F.when(F.col("longer"), position == F.col("stop_0")).otherwise(fill)
    return (F.col("passes") + once_more.cast("int")).cast("long")


def mixing_report(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
                  id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What the mix takes of each document, without the texts.

    Returns per document its id, ``size``, ``source_size``, ``target`` (its
    source's) and ``taken``, the words taken with repeats counted. A null text
    has size 0; a null source is a source of its own; rows that repeat an id
    are taken together; an empty table gives an empty result.
    """
    named = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.col(source_column).alias("source"))
    rows = measure(named, "id", "text", "source").select("id", "source_key", "position", "size").checkpoint()
    return rows.join(thresholds(rows, weights, share, most), "source_key").select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed documents: each row of ``documents`` as often as the mix takes it.

    Cases are as in ``mixing_report``. Documents without words follow their
    position like any other, and a source that has no words at all is kept.
    """
    names = documents.columns
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    rows = measure(whole, f"row.{id_column}", f"row.{text_column}", f"row.{source_column}")
    narrow = rows.select("source_key", "position", "size").checkpoint()
    times = F.when(F.col("source_size") == 0, F.lit(1)).otherwise(copies())
    return (rows.join(thresholds(narrow, weights, share, most), "source_key")
            .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*"))
