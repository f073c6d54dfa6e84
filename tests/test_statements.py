"""Account days on a stream: each handed over once, whole, for any micro-batches and across a restart."""

import pytest

from ledgerflow.streaming.statements import ACCOUNT_STATEMENTS_SQL, DayPayments, account_statements_stream, process_account_days, statement
from tests.helpers import assert_matches_sql, stage_files, write_replay

ORDER = ("arrival_ts", "seq")


@pytest.mark.parametrize("which, files, first", [("odd_dir", 7, 3), ("sf0001", 2, 1)])
def test_statements_across_micro_batches_and_restart(spark, request, tmp_path, which, files, first):
    folder = request.getfixturevalue(which)
    names = write_replay(spark, folder, "transactions", str(tmp_path / "replay"), files, ORDER)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    stage_files(names[:first], src)
    account_statements_stream(spark, src, out, max_files=1)
    stage_files(names[first:], src)
    found = account_statements_stream(spark, src, out, max_files=1)
    assert_matches_sql(found, folder, ACCOUNT_STATEMENTS_SQL, ["account_id", "day"])
    if files > 2:  # payments wait only until their day is written
        assert len(list((tmp_path / "out/waiting").iterdir())) < files - 1


def test_other_code_gets_whole_days(spark, sf0001, tmp_path):
    names = write_replay(spark, sf0001, "transactions", str(tmp_path / "replay"), 3, ORDER)
    stage_files(names, str(tmp_path / "src"))
    got = process_account_days(spark, str(tmp_path / "src"), str(tmp_path / "out"), lambda day, _: [
        (seq, len(day)) for seq in day["seq"]], "seq long, n long", max_files=1).collect()
    days = {}
    for r in got:
        days.setdefault((r.account_id, r.day), []).append(r.n)
    assert all(set(n) == {len(n)} for n in days.values())
    rows = spark.read.parquet(f"{sf0001}/transactions.parquet").where("account_id is not null").select("txn_id").distinct()
    assert len(got) == len({r.seq for r in got}) == rows.count()


def test_statement_takes_plain_values_and_stays_exact():
    large = 2**53 + 1
    payments = DayPayments(iter([(0, 1, 1, None, None), (1, 2, 2, large / 100, large), (2, 3, 3, -0.02, -2)]))
    assert statement(payments, 5) == [(3, 5, large + 3, 5, -2)]
