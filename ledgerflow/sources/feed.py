"""Strict parsing of the payment message feed.

A message is valid when its payload, after removing surrounding JSON white
space, is one JSON object with no member name given twice, whose ``txnId``
and ``accountId`` are JSON integers in signed 64-bit range, whose
``timestamp`` is a JSON integer (epoch milliseconds, within the range a
timestamp can hold) and whose ``amount`` is
a JSON number that is finite as a double. Quoted numbers, ISO dates, ``NaN``
or ``Infinity`` tokens and trailing text all fail.

Spark's JSON reader is lenient exactly where this check must be strict (it
accepts single quotes and non-numeric tokens, silently keeps one of two
repeated members, and reads a quoted number into a numeric field), so the
check is one small Arrow-batched pandas function; everything around it -
retries, routing to the quarantine, aggregation - is ordinary Spark.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Validation outcomes, in the order the checks run; the first failing check
# gives the reason.
REASONS = [
    "null_payload",
    "not_json",
    "not_object",
    "duplicate_member",
    "bad_txn_id",
    "bad_account_id",
    "bad_timestamp",
    "bad_amount",
]

PARSED = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

_JSON_SPACE = " \t\n\r"
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class _Members(list):
    """A JSON object kept as its list of (name, value) pairs."""


def _reject_constant(token: str):
    raise ValueError(f"not a JSON number: {token}")


def _is_long(v) -> bool:
    return type(v) is int and _LONG_MIN <= v <= _LONG_MAX


def _is_finite_number(v) -> bool:
    if type(v) not in (int, float):
        return False
    try:
        return math.isfinite(float(v))
    except OverflowError:
        return False


def check_payload(payload: str | None) -> tuple:
    """``(reason, txn_id, account_id, ts_ms, amount)``; reason is None when valid."""
    if payload is None:
        return ("null_payload", None, None, None, None)
    text = payload.strip(_JSON_SPACE)
    if not text:
        return ("not_json", None, None, None, None)
    try:
        doc = json.loads(text, object_pairs_hook=_Members, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return ("not_json", None, None, None, None)
    if not isinstance(doc, _Members):
        return ("not_object", None, None, None, None)
    names = [name for name, _ in doc]
    if len(set(names)) != len(names):
        return ("duplicate_member", None, None, None, None)
    members = dict(doc)
    txn_id, account_id = members.get("txnId"), members.get("accountId")
    ts_ms, amount = members.get("timestamp"), members.get("amount")
    if not _is_long(txn_id):
        return ("bad_txn_id", None, None, None, None)
    if not _is_long(account_id):
        return ("bad_account_id", None, None, None, None)
    if not _is_long(ts_ms) or abs(ts_ms) > _LONG_MAX // 1000:
        return ("bad_timestamp", None, None, None, None)
    if not _is_finite_number(amount):
        return ("bad_amount", None, None, None, None)
    return (None, txn_id, account_id, ts_ms, float(amount))


@F.pandas_udf(PARSED)
def parse_payload(payload: pd.Series) -> pd.DataFrame:
    """Vectorised wrapper: one struct per payload."""
    rows = [check_payload(p) for p in payload.astype(object).where(payload.notna(), None)]
    cols = list(zip(*rows)) if rows else [[] for _ in PARSED.fields]
    # Build each column from Python values directly: a detour through float64
    # would round 64-bit ids.
    return pd.DataFrame(
        {
            "reason": pd.array(cols[0], dtype="string"),
            "txn_id": pd.array(cols[1], dtype="Int64"),
            "account_id": pd.array(cols[2], dtype="Int64"),
            "ts_ms": pd.array(cols[3], dtype="Int64"),
            "amount": pd.array([float("nan") if v is None else v for v in cols[4]], dtype="float64"),
        }
    )


def parsed(payload: Column | str) -> Column:
    """Validation outcome of a payload column (see :data:`PARSED`)."""
    return parse_payload(F.col(payload) if isinstance(payload, str) else payload)
