"""Pooling jobs over stored per-token hidden vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.models import pooling_power
from precis.operators.pooling import pool
from precis.plans.common import Inputs
from precis.session import run_path
from precis.sources.sinks import write_parquet


def pool_mean(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise mean of real-token vectors per sequence."""
    return pool(Inputs(spark, root).table("token_states"), "mean")


def pool_max(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise maximum of real-token vectors per sequence."""
    return pool(Inputs(spark, root).table("token_states"), "max")


def pool_meanmax(spark: SparkSession, root: str) -> DataFrame:
    """Mean vector followed by max vector per sequence."""
    return pool(Inputs(spark, root).table("token_states"), "meanmax")


def pool_gem(spark: SparkSession, root: str) -> DataFrame:
    """Generalised mean (power 3, values clamped at 1e-6) of real-token vectors per sequence."""
    return pool(Inputs(spark, root).table("token_states"), "gem")


def gem_power_fit(spark: SparkSession, root: str) -> DataFrame:
    """Generalised means with the power whose vectors predict the scores best.

    The losses of all powers tried, the usual 3 among them, are written beside the result.
    """
    inp = Inputs(spark, root)
    states = inp.table("token_states")
    sequences = write_parquet(pooling_power.scored_sequences(states, inp.scored), run_path(spark, root, "pooling_sequences"))
    power, tried = pooling_power.learn_power(sequences)
    write_parquet(spark.createDataFrame(sorted(tried.items()), "power double, loss double"), run_path(spark, root, "pooling_power_losses"))
    pooled = pool(pooling_power.without_nan(states), "gem", power)
    return pooled.select("student_id", F.lit(power).alias("power"), "pooled")


def _pool_sql(per_elem: str, assemble: str) -> str:
    return f"""
WITH ts AS (SELECT DISTINCT ON (student_id, pos) * FROM token_states),
el AS (SELECT student_id, unnest(hidden)::DOUBLE AS v, generate_subscripts(hidden, 1) AS i FROM ts WHERE attention = 1),
per AS (SELECT student_id, i, {per_elem} FROM el GROUP BY ALL),
pooled AS (SELECT student_id, {assemble} AS pooled FROM per GROUP BY student_id)
SELECT s.student_id, p.pooled FROM (SELECT DISTINCT student_id FROM ts) s LEFT JOIN pooled p USING (student_id)"""


POOL_MEAN_SQL = _pool_sql("avg(v) AS m", "list(m ORDER BY i)")
POOL_MAX_SQL = _pool_sql("max(v) AS m", "list(m ORDER BY i)")
POOL_MEANMAX_SQL = _pool_sql("avg(v) AS m, max(v) AS x", "list(m ORDER BY i) || list(x ORDER BY i)")
POOL_GEM_SQL = _pool_sql("pow(avg(pow(greatest(v, 1e-6), 3)), 1.0 / 3) AS m", "list(m ORDER BY i)")
