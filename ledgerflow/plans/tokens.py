"""Word counting over comma-separated text lines.

Lines are split exactly as Java's ``String.split(",")`` splits them (see
:mod:`ledgerflow.functions.tokens`), then exploded to one row per token.
Counts aggregate with a partial step per task, so a very frequent token costs
one partial row per task rather than one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.time import MICROS_PER_SECOND, floor_time, truncate_to_hour
from ledgerflow.functions.tokens import split_tokens
from ledgerflow.operators.dedup import drop_repeats
from ledgerflow.operators.windows import top_k_per_group
from ledgerflow.sources import tables
from ledgerflow.sources.sinks import save_report

WINDOW_MICROS = 5 * MICROS_PER_SECOND


def distinct_lines(lines: DataFrame, columns: list[str] = ("line",)) -> DataFrame:
    """Lines with the needed columns, one row per line_id."""
    cols = list(dict.fromkeys(["line_id", *columns]))
    return drop_repeats(lines.select(*cols), "line_id")


def tokenize(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """One row per token: ``line_id``, ``position`` (from 0) and ``token``."""
    p = distinct_lines(lines)
    return p.select(
        "line_id", F.posexplode(split_tokens("line", delimiter)).alias("position", "token")
    ).select("line_id", F.col("position").cast("int"), "token")


def explode_tokens(lines: DataFrame, keep: list[str] = (), delimiter: str = ",") -> DataFrame:
    """Rows of ``keep`` columns and ``token``, one per token."""
    return lines.select(*keep, F.explode(split_tokens("line", delimiter)).alias("token"))


def token_totals(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Occurrences of every token over all lines."""
    toks = explode_tokens(distinct_lines(lines), delimiter=delimiter)
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def windowed_counts(lines: DataFrame, window_micros: int = WINDOW_MICROS, delimiter: str = ",") -> DataFrame:
    """Occurrences of every word per tumbling window of arrival time."""
    p = distinct_lines(lines, ["line", "arrival_ts"])
    toks = explode_tokens(
        p.withColumn("window_start", floor_time("arrival_ts", window_micros)),
        keep=["window_start"], delimiter=delimiter,
    )
    return toks.groupBy("window_start", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    )


def hourly_top_tokens(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens per UTC arrival hour, ties by token."""
    p = distinct_lines(lines, ["line", "arrival_ts"])
    toks = explode_tokens(p.withColumn("hour", truncate_to_hour("arrival_ts")), keep=["hour"])
    counts = toks.groupBy("hour", "token").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["hour"], [F.col("count").desc(), F.col("token").asc()], k)
    return ranked.select("hour", F.col("rank").cast("int"), "token", "count")


def hourly_distinct_tokens(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per UTC arrival hour (HyperLogLog++).

    A relative standard deviation of 1% keeps estimates well inside a 5%
    bound; repeated deliveries cannot change a distinct count, so no
    de-duplication shuffle is needed.
    """
    toks = explode_tokens(
        lines.select("line", truncate_to_hour("arrival_ts").alias("hour")), keep=["hour"]
    )
    return toks.groupBy("hour").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("n_distinct")
    )


def heavy_tokens(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Every token making up at least ``support`` of all token occurrences.

    Counts are exact (a partial aggregate per task keeps the shuffle to one
    row per distinct token and task), so the report has no false positives
    or negatives; the total is a scalar subquery over the same counts.
    """
    counts = token_totals(lines)
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(support) * total).select(
        "token", F.col("count").cast("double").alias("est_count")
    )


# ---------------------------------------------------------------- jobs


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its position."""
    return tokenize(tables.text_lines(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of every token."""
    return token_totals(tables.text_lines(spark, tables_dir))


def window_word_count(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-window word counts written to a result folder."""
    counts = windowed_counts(tables.text_lines(spark, tables_dir))
    return save_report(spark, counts, "window_word_count", out_path)


def top_tokens_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tokens per UTC arrival hour, ranked."""
    return hourly_top_tokens(tables.text_lines(spark, tables_dir))


def approx_distinct_tokens_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens per UTC arrival hour."""
    return hourly_distinct_tokens(tables.text_lines(spark, tables_dir))


def approx_heavy_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 1% of all token occurrences."""
    return heavy_tokens(tables.text_lines(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

# Java split semantics in DuckDB: cut trailing commas, split, and give a line
# of only commas no tokens.
_SPLIT_SQL = """
SELECT *, CASE WHEN line IS NULL THEN NULL
               WHEN length(line) > 0 AND length(rtrim(line, ',')) = 0 THEN []::VARCHAR[]
               ELSE string_split(rtrim(line, ','), ',') END AS toks
FROM (SELECT DISTINCT line_id, line, arrival_ts FROM text_lines) l
"""

TOKENIZE_SQL = f"""
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token
FROM ({_SPLIT_SQL}) s
"""

_TOKENS_SQL = f"SELECT line_id, arrival_ts, unnest(toks) AS token FROM ({_SPLIT_SQL}) s"

TOKEN_COUNTS_SQL = f"SELECT token, count(*) AS count FROM ({_TOKENS_SQL}) t GROUP BY 1"

WINDOW_WORD_COUNT_SQL = f"""
SELECT make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 5000000 + 5000000) % 5000000)
         AS window_start,
       token AS word, count(*) AS count
FROM ({_TOKENS_SQL}) t GROUP BY 1, 2
"""

TOP_TOKENS_HOURLY_SQL = f"""
SELECT hour, rank::INTEGER AS rank, token, count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, token) AS rank
  FROM (SELECT date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') AS hour, token, count(*) AS count
        FROM ({_TOKENS_SQL}) t GROUP BY 1, 2) c
) WHERE rank <= 10
"""
