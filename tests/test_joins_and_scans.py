"""Checked broadcasts and spreading of single-split scans."""

from aistrail.operators.joins import join_small
from aistrail.sources.tables import spread_input


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_only_under_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(join_small(big, small, "k", max_rows=10))
        assert "BroadcastHashJoin" not in _plan(join_small(big, small, "k", max_rows=9))
        assert join_small(big, small, "k", max_rows=9).count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_spread_only_when_splits_are_fewer_than_cores(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(100).coalesce(1).write.parquet(path)
    one = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    assert spread_input(one).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, cores * 2)
    assert spread_input(many) is many
