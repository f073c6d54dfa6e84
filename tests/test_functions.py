import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.functions.keys import is_marker, null_default, parity_key
from ledgerflow.functions.sql import register_sql_functions
from ledgerflow.functions.time import epoch_millis, floor_time, time_bucket, truncate_to_hour, utc_date


def test_parity_keeps_dividend_sign(spark):
    df = spark.createDataFrame([(v,) for v in [-3, -2, -1, 0, 1, 2, 3, 2147483647, None]], "v int")
    got = [r.p for r in df.select(parity_key("v").alias("p")).collect()]
    assert got == [-1, 0, -1, 0, 1, 0, 1, 1, None]


def test_time_floors_are_utc_and_floor_before_epoch(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2024, 3, 1, 0, 59, 59, 999999, tzinfo=utc),),
            (dt.datetime(2024, 3, 1, 1, 0, 0, tzinfo=utc),),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    out = df.select(truncate_to_hour("ts").alias("h"), utc_date("ts").alias("d"),
                    epoch_millis("ts").alias("ms"), time_bucket("ts", 400).alias("b"),
                    floor_time("ts", 5_000_000).alias("w")).collect()
    hours = [r.h.replace(tzinfo=None) for r in out]
    assert hours == [dt.datetime(2024, 3, 1, 0, 0), dt.datetime(2024, 3, 1, 1, 0), dt.datetime(1969, 12, 31, 23, 0)]
    assert [r.d for r in out] == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(1969, 12, 31)]
    assert out[2].ms == -1 and out[2].b == -1
    assert out[1].b == 1709254800000 // 400


def test_money_sum_rules(spark):
    df = spark.createDataFrame(
        [(1, 0.1), (1, 0.2), (2, None), (3, float("nan")), (3, 1.0), (4, 10.01), (4, -0.01)],
        "k int, amount double")
    got = {r.k: r.t for r in df.groupBy("k").agg(money.money_sum("amount").alias("t")).collect()}
    assert got[1] == 0.3 and got[2] is None and got[3] != got[3] and got[4] == 10.0


def test_small_helpers(spark):
    df = spark.createDataFrame([(None,), (9,), (10,), (8,)], "v int")
    out = df.select(null_default("v", 0).alias("d"), is_marker("v").alias("m")).collect()
    assert [r.d for r in out] == [0, 9, 10, 8]
    assert [r.m for r in out] == [None, True, True, False]


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 59, 59, tzinfo=dt.timezone.utc), "a,,b,,", -7, 12.34)],
                               "ts timestamp, line string, v long, amount double")
    df.createOrReplaceTempView("fn_probe")
    r = spark.sql("SELECT hour_floor(ts) h, utc_day(ts) d, ms_bucket(ts, 400) b, parity(v) p, "
                  "split_commas(line) t, split_commas(',,') e, cents(amount) c FROM fn_probe").collect()[0]
    c = df.select(truncate_to_hour("ts").alias("h"), time_bucket("ts", 400).alias("b")).collect()[0]
    assert r.h == c.h and r.b == c.b and r.d == dt.date(2024, 3, 1)
    assert r.p == -1 and r.t == ["a", "", "b"] and r.e == [] and float(r.c) == 12.34
    assert df.select(F.lit(1)).count() == 1


def test_cluster_conf_scales_with_input():
    from ledgerflow.session import cluster_conf

    small = cluster_conf(10 * 1024**3, 8, 10)
    big = cluster_conf(100 * 1024**4, 8, 1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 160
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
