"""User code per account: the same rows for any micro-batches, and across a restart."""

import pytest

from ledgerflow.streaming.accounts import ACCOUNT_SESSIONS_SQL, Step, account_sessions_stream, process_accounts
from tests.helpers import assert_matches_sql, stage_files, write_replay

ORDER = ("arrival_ts", "seq")


@pytest.mark.parametrize("which, files, first", [("odd_dir", 7, 3), ("sf0001", 2, 1)])
def test_sessions_across_micro_batches_and_restart(spark, request, tmp_path, which, files, first):
    folder = request.getfixturevalue(which)
    names = write_replay(spark, folder, "transactions", str(tmp_path / "replay"), files, ORDER)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    stage_files(names[:first], src)
    account_sessions_stream(spark, src, out, max_files=1)
    stage_files(names[first:], src)
    found = account_sessions_stream(spark, src, out, max_files=1)
    assert_matches_sql(found, folder, ACCOUNT_SESSIONS_SQL, ["account_id", "session_start"])


class QuietMinutes:
    """Counts payments and sets a timer for each minute without one, until an hour has passed."""

    state = "payments long, quiet long, due long"
    output = "seq long, payments long, quiet long"

    def payment(self, state, payment):
        payments, quiet, _ = state or (0, 0, 0)
        due = payment.arrival_us + 60_000_000
        return Step([(payment.seq, payments + 1, quiet)], (payments + 1, 0, due), due)

    def timer(self, state):
        payments, quiet, due = state
        due += 60_000_000
        return Step([], (payments, quiet + 1, due), due if quiet < 59 else None)

    def end(self, state):
        return []


def test_other_code_gives_the_same_rows_for_any_micro_batches(spark, sf0001, tmp_path):
    names = write_replay(spark, sf0001, "transactions", str(tmp_path / "replay"), 3, ORDER)
    stage_files(names, str(tmp_path / "src"))
    once, thrice = (sorted(map(tuple, process_accounts(spark, str(tmp_path / "src"), str(tmp_path / f"{n}"), QuietMinutes(), n).collect()))
                    for n in (3, 1))
    assert once == thrice
    # Made again from the payments themselves.
    rows = spark.read.parquet(f"{sf0001}/transactions.parquet").where("account_id is not null").dropDuplicates(["txn_id"]).collect()
    expected, last = [], {}
    for r in sorted(rows, key=lambda r: (r.arrival_ts, r.seq)):
        n, at = last.get(r.account_id, (0, r.arrival_ts))
        expected.append((r.account_id, r.seq, n + 1, min(60, int((r.arrival_ts - at).total_seconds() // 60))))
        last[r.account_id] = (n + 1, r.arrival_ts)
    assert once == sorted(expected)
