"""The broadcast size check: rows and estimated bytes, and the fallback."""

from __future__ import annotations

from pyspark.sql import functions as F

from precis.operators.joins import bounded, broadcast_size


def test_size_of_a_small_table(spark):
    df = spark.createDataFrame([("a", 1), ("bb", 2), (None, 3)], "k STRING, v INT")
    n, size = broadcast_size(df)
    assert n == 3
    assert size == len('{"k":"a","v":1}') + len('{"k":"bb","v":2}') + len('{"v":3}')


def test_row_bound_skips_the_byte_estimate(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert broadcast_size(df, max_rows=10) == (11, None)


def test_fallback_keeps_the_frame(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert bounded(df, max_rows=10) is df
    assert bounded(df, max_bytes=10) is df
    hinted = bounded(df)
    assert hinted is not df
    joined = spark.range(1000).join(hinted, F.col("id") == F.col("k"))
    assert "broadcast" in joined._jdf.queryExecution().analyzed().toString().lower()
