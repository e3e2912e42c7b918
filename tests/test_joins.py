"""The broadcast guard: a side is broadcast only within its row and byte bounds."""

from __future__ import annotations

from gridpulse.operators.joins import broadcast_if_small, has_at_most


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_and_byte_bounds(spark):
    df = spark.range(100).selectExpr("id", "repeat('x', 50) AS pad")
    assert has_at_most(df, 100)
    assert not has_at_most(df, 99)
    assert has_at_most(df, 100, max_bytes=100 * 100)
    assert not has_at_most(df, 100, max_bytes=100 * 50)
    assert has_at_most(df.filter("id < 0"), 0, max_bytes=0)


def test_join_broadcasts_only_a_checked_side(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(side), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(side, max_rows=5), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(side, max_bytes=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
