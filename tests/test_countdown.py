import pytest
from ledgerflow.plans import countdown
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_countdown_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(countdown.countdown(spark, d), d, countdown.COUNTDOWN_SQL, ["countdown_id"])


@pytest.mark.parametrize("step", [-1, -3])
def test_closed_form_equals_loop(spark, sf001, step):
    from ledgerflow.sources import tables

    starts = tables.countdowns(spark, sf001)
    a = {tuple(r) for r in countdown.count_down(starts, step).collect()}
    b = {tuple(r) for r in countdown.count_down_by_loop(starts, step).collect()}
    assert a == b and len(a) > 0


def test_countdown_small_cases(spark):
    df = spark.createDataFrame([(1, 0), (2, 3), (3, -4), (4, 1), (5, None), (5, None)],
                               "countdown_id long, start_value long")
    got = {r.countdown_id: (r.final_value, r.steps) for r in countdown.count_down(df).collect()}
    assert got == {1: (-1, 1), 2: (0, 3), 3: (-5, 1), 4: (0, 1)}


def test_countdown_is_exact_above_doubles(spark):
    start = 2**53 + 1
    df = spark.createDataFrame([(1, start)], "countdown_id long, start_value long")
    row = countdown.count_down(df).first()
    assert (row.final_value, row.steps) == (0, start)
