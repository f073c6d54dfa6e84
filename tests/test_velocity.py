"""Payment velocity against a self-join, and the published table."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.scan import CHUNK, chunk_keys
from ledgerflow.plans import velocity
from ledgerflow.sources import tables
from ledgerflow.sources.sinks import publish_table
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("chunk_rows", [velocity.CHUNK_ROWS, 25])
def test_velocity_matches_sql(spark, request, which, chunk_rows):
    d = request.getfixturevalue(which)
    assert_matches_sql(velocity.payment_velocity(tables.transactions(spark, d), chunk_rows=chunk_rows), d,
                       velocity.PAYMENT_VELOCITY_SQL, ["seq"])


def test_published_table_is_replaced_in_one_step_and_needs_no_shuffle(spark, sf0001, odd_dir, capsys):
    first = velocity.payment_velocity_features(spark, sf0001, "velocity_test")
    count = first.count()
    second = velocity.payment_velocity_features(spark, odd_dir, "velocity_test")
    assert second.count() != count and first.count() == count
    assert spark.table("velocity_test").count() == second.count()
    spark.table("velocity_test").groupBy("account_id").agg(F.max("n_1h")).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_ties_and_span_ends(spark):
    # Made-up payments: two at one instant, one exactly an hour later, and one without a usable amount.
    rows = [(1, 1, 5, 10.0, 0), (2, 2, 5, -4.0, 0), (3, 3, 5, 1.0, 3600), (4, 4, 5, None, 3600), (5, 5, 5, 2.0, 3601), (6, 6, 6, 2.0, 0)]
    txns = spark.createDataFrame(rows, "txn_id long, seq long, account_id long, amount double, s long")
    got = velocity.payment_velocity(txns.withColumn("arrival_ts", F.timestamp_seconds("s")))
    assert {r.seq: (r.n_1h, r.total_1h, r.n_24h, r.total_24h) for r in got.collect()} == {
        1: (0, 0, 0, 0), 2: (1, 10, 1, 10), 3: (0, 0, 2, 6), 4: (1, 1, 3, 7), 5: (2, 1, 4, 7), 6: (0, 0, 0, 0)}


def _with(spark, settings):
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return before


def test_a_busy_account_is_spread_over_tasks(spark):
    rows = spark.range(2000).select((F.col("id") % 1).alias("account_id"), F.timestamp_seconds("id").alias("at"))
    before = _with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                           "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    try:
        chunks = chunk_keys(rows, ["account_id"], "at", 100)
        scanned = chunks.withColumn("n", F.row_number().over(Window.partitionBy("account_id", CHUNK).orderBy("at")))
        tasks = scanned.select("n", F.spark_partition_id().alias("task")).groupBy("task").agg(F.max("n")).collect()
        assert len(tasks) > 1
    finally:
        _with(spark, before)


def test_several_tasks_publish_a_busy_account(spark, capsys):
    rows = spark.range(0, 40_000, 1, 8).select(F.lit(1).alias("account_id"), F.xxhash64("id").alias("v"))
    before = _with(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    try:
        table = publish_table(rows, "busy_account_test", "account_id")
    finally:
        _with(spark, before)
    assert table.select(F.input_file_name()).distinct().count() > 1
    assert table.agg(F.count("v"), F.sum(F.col("v") % 1000)).first() == rows.agg(F.count("v"), F.sum(F.col("v") % 1000)).first()
    table.groupBy("account_id").count().explain()
    assert "Exchange" not in capsys.readouterr().out
