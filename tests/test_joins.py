"""The broadcast of a dimension table happens only under its checked size."""

from __future__ import annotations

from tickwise.operators import signals as S


def _explain(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_small_side_is_broadcast_and_large_side_is_not(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 5000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        hinted = big.join(S.broadcast_if_small(small, max_rows=100), "k", "left_semi")
        assert "BroadcastHashJoin" in _explain(hinted, capsys)
        unhinted = big.join(S.broadcast_if_small(small, max_rows=5), "k", "left_semi")
        assert "BroadcastHashJoin" not in _explain(unhinted, capsys)
        assert hinted.count() == unhinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
