"""The library's column functions as SQL functions.

``register_sql_functions`` creates session-scoped SQL functions (SQL
user-defined functions, inlined by the optimizer like built-ins, so they stay
in generated code) for use in ``spark.sql`` text and ``selectExpr``:

- ``hour_floor(ts)``: start of the UTC hour;
- ``utc_day(ts)``: UTC calendar date;
- ``floor_to(ts, micros)``: floor to a multiple of ``micros`` since the epoch;
- ``ms_bucket(ts, size_ms)``: bucket index ``floor(epoch_ms / size_ms)``;
- ``parity(v)``: ``v % 2`` keeping the dividend's sign;
- ``split_commas(line)``: comma tokens as Java's ``String.split`` gives them;
- ``cents(amount)``: the amount as ``decimal(38,2)``, null for NaN.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_FUNCTIONS = [
    "hour_floor(ts TIMESTAMP) RETURNS TIMESTAMP RETURN "
    "timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), 3600000000L))",
    "utc_day(ts TIMESTAMP) RETURNS DATE RETURN "
    "date_from_unix_date(CAST((unix_micros(ts) - pmod(unix_micros(ts), 86400000000L)) / 86400000000L AS INT))",
    "floor_to(ts TIMESTAMP, micros BIGINT) RETURNS TIMESTAMP RETURN "
    "timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), micros))",
    "ms_bucket(ts TIMESTAMP, size_ms BIGINT) RETURNS BIGINT RETURN "
    "CAST(floor(floor(unix_micros(ts) / 1000) / size_ms) AS BIGINT)",
    "parity(v BIGINT) RETURNS INT RETURN CAST(v % 2 AS INT)",
    "split_commas(line STRING) RETURNS ARRAY<STRING> RETURN CASE WHEN line IS NULL THEN NULL "
    "WHEN length(line) > 0 AND length(rtrim(',', line)) = 0 THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(rtrim(',', line), ',') END",
    "cents(amount DOUBLE) RETURNS DECIMAL(38,2) RETURN "
    "CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(38,2)) END",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Create (or replace) the session's SQL functions listed above."""
    for body in _FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {body}")
