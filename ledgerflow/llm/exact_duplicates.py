"""Exact duplicates by salted combining.

Texts are equal when they are identical after white space is taken out. Every
text gets a digest of that content; texts with a digest of their own are
unique and go no further. The others are combined in three stages: within the
task that reads them, then within salted parts of each digest, and last the
winners of the salts. All stages group by digest and full content, so a digest
only decides where texts meet, never whether they are equal. However many copies a
text has, each stage passes on one row for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.membership import member_filter

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Parts in which the copies of one text meet before their winners do.
SALTS = 32
# A group with more than one in so many rows is joined by broadcast; there are no more groups of that size.
LARGE_GROUPS = 1000


def sha256(content: Column) -> Column:
    """Digest of a text as lower-case hexadecimal digits."""
    return F.sha2(content, 256)


def _with_group(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Each row with its group, if it has one; the largest groups don't meet in a task."""
    groups = groups.select(*on, "keep_id", "group_size")
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_GROUPS > rows.count()))
    others = rows.join(large, on, "left_anti").join(groups, on, "left")
    return rows.join(large, on).unionByName(others)


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose texts differ in white space only.

    White space is space, tab, line feed, vertical tab, form feed and carriage
    return. Null counts as an empty text, and all empty texts are equal. Of a
    group, the row whose own text has the most characters stays, then the one
    with the smallest id; a row without an id only stays where no row has one.

    Returns a row per document: the id, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``, the digest of the text without
    white space. Rows that repeat an id count as copies of their own and are
    marked alike. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.length(text).alias("chars"),
                            F.translate(text, WHITE_SPACE, "").alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    narrow = rows.select("id", "digest").checkpoint()
    shared = narrow.groupBy("digest").count().where("count > 1")

    best = F.max("best").alias("best")
    # The complement turns the smallest id into the largest value, without overflow.
    rank = F.struct("chars", F.bitwise_not("id").alias("id"))
    salted = (rows.where(member_filter(shared, "digest"))
              .select("digest", "content", rank.alias("best"), F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"))
              .groupBy("digest", "salt", "content").agg(best, F.count("*").alias("group_size")))
    groups = (salted.repartition("digest").groupBy("digest", "content").agg(best, F.sum("group_size").alias("group_size"))
              .select("digest", "content", F.bitwise_not("best.id").alias("keep_id"), "group_size",
                      F.count("*").over(Window.partitionBy("digest")).alias("contents")))
    found = groups.drop("content").checkpoint()
    if found.where("contents > 1").isEmpty():
        marked = _with_group(narrow, found, ["digest"])
    else:  # different texts share a digest, so only the content tells their rows apart
        marked = _with_group(rows.select("id", "digest", "content"), groups, ["digest", "content"])
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return marked.select(
        F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
