"""Pooling of per-token hidden vectors into one vector per sequence.

Copies of a (student_id, pos) row are collapsed first with map-side
combining; the rows are then hash-partitioned once by student_id, so the
element-wise aggregation and the re-assembly of the vector run in place.
A sequence holds at most its padded length of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GEM_P = 3.0
GEM_EPS = 1e-6


def _elements(token_states: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = token_states.dropDuplicates(["student_id", "pos"]).repartition("student_id")
    students = rows.select("student_id").distinct()
    real = rows.where(F.col("attention") == 1)
    elems = real.select("student_id", F.posexplode("hidden").alias("i", "v")) \
                .withColumn("v", F.col("v").cast("double"))
    return students, elems


def _field(name: str):
    return lambda x: x[name]


def _assemble(students: DataFrame, per_elem: DataFrame, columns: list[str]) -> DataFrame:
    gathered = per_elem.groupBy("student_id").agg(
        F.array_sort(F.collect_list(F.struct("i", *columns))).alias("_e"))
    parts = [F.transform("_e", _field(c)) for c in columns]
    pooled = parts[0] if len(parts) == 1 else F.concat(*parts)
    return students.join(gathered.select("student_id", pooled.alias("pooled")), "student_id", "left")


def pool(token_states: DataFrame, how: str = "mean", p: float = GEM_P, eps: float = GEM_EPS) -> DataFrame:
    """``student_id, pooled`` over real tokens; ``how`` is mean, max, meanmax or gem."""
    students, elems = _elements(token_states)
    v = F.col("v")
    g = elems.groupBy("student_id", "i")
    if how == "mean":
        per = g.agg(F.avg(v).alias("m"))
        cols = ["m"]
    elif how == "max":
        per = g.agg(F.max(v).alias("x"))
        cols = ["x"]
    elif how == "meanmax":
        per = g.agg(F.avg(v).alias("m"), F.max(v).alias("x"))
        cols = ["m", "x"]
    elif how == "gem":
        clamped = F.when(v.isNotNull(), F.greatest(v, F.lit(eps)))
        per = g.agg(F.pow(F.avg(F.pow(clamped, p)), 1.0 / p).alias("m"))
        cols = ["m"]
    else:
        raise ValueError(f"unknown pooling {how!r}; use mean, max, meanmax or gem")
    return _assemble(students, per, cols)
