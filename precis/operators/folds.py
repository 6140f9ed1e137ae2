"""Fold assignment: grouped (greedy, balanced), stratified and binned-stratified.

The grouped split never gathers rows or groups: see :func:`group_fold_map`.
Rows get their fold by an equi-join on the group key.
Stratified folds are positions in a seeded hash order, taken modulo k.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precis.functions.shipping import ship_by_value
from precis.operators.joins import bounded
from precis.operators.ordering import with_group_positions, with_positions
from precis.session import work_dir

ship_by_value(__name__)


def _count_at_most(loads: np.ndarray, size: int, value: np.ndarray) -> np.ndarray:
    """Per ``value``: how many (load + j*size, j >= 0) terms over all folds are <= value."""
    v = value[:, None]
    return np.where(v >= loads[None, :], (v - loads[None, :]) // size + 1, 0).sum(axis=1)


def fold_of_position(loads: np.ndarray, size: int, index: np.ndarray) -> np.ndarray:
    """Fold of the ``index``-th (0-based) group of a run of equal-sized groups.

    Greedy placement of equal sizes takes, at every step, the smallest
    (load, fold) among the folds; fold f's successive loads are
    load_f + j*size, so the picks are the k-way merge of these arithmetic
    sequences in (value, fold) order.  The value of the index-th term is
    found by binary search; ties at that value go to folds in index order.
    """
    index = index.astype(np.int64)
    lo = np.full(index.shape, loads.min(), dtype=np.int64)
    hi = lo + (index + 1) * size
    while True:
        open_ = lo < hi
        if not open_.any():
            break
        mid = lo + (hi - lo) // 2
        enough = _count_at_most(loads, size, mid) > index
        hi = np.where(open_ & enough, mid, hi)
        lo = np.where(open_ & ~enough, mid + 1, lo)
    value = lo
    before = _count_at_most(loads, size, value - 1)
    at_value = (value[:, None] >= loads[None, :]) & ((value[:, None] - loads[None, :]) % size == 0)
    rank_at_value = np.cumsum(at_value, axis=1) - 1
    wanted = (index - before)[:, None]
    return np.argmax(at_value & (rank_at_value == wanted), axis=1).astype(np.int32)


def run_start_loads(runs: list[tuple[int, int]], k: int) -> dict[int, list[int]]:
    """Fold loads at the start of every run of equal-sized groups.

    ``runs`` holds (size, groups of that size); runs are placed in size
    order, largest first.  The work is per run, never per group.
    """
    loads = np.zeros(k, dtype=np.int64)
    out = {}
    for size, count in sorted(runs, key=lambda r: -r[0]):
        out[size] = loads.tolist()
        last = np.array([count - 1], dtype=np.int64)
        f_last = int(fold_of_position(loads, size, last)[0])
        lo = np.array([loads.min()], dtype=np.int64)
        hi = lo + count * size
        while lo[0] < hi[0]:
            mid = lo + (hi - lo) // 2
            if _count_at_most(loads, size, mid)[0] > last[0]:
                hi = mid
            else:
                lo = mid + 1
        value = int(lo[0])
        folds_idx = np.arange(k)
        cap = np.where(folds_idx <= f_last, value, value - 1)
        taken = np.where(cap >= loads, (cap - loads) // size + 1, 0)
        loads = loads + taken * size
    return out


def group_fold_map(rows: DataFrame, group: str, k: int = 4) -> DataFrame:
    """``group, fold`` for every group of ``rows``; fails with fewer than ``k`` groups.

    Groups are placed whole, in (rows desc, key asc) order, each on the fold
    with fewest rows so far (lowest fold on ties).  The placement is exact
    but never gathers the groups: rows are counted per group (partial, then
    final aggregation), groups per distinct size; only the table of distinct
    sizes, at most sqrt(2 x rows) entries, comes to the driver, which derives
    the fold loads at the start of each run of equal-sized groups.  A group's
    fold then follows from its size and its position among groups of that
    size (distributed positions, so a size shared by most groups is still
    spread over many tasks).
    """
    work_dir(rows.sparkSession)
    counts = (rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.count("*").alias("n"))
              .checkpoint())
    runs = [(int(r["n"]), int(r["groups"])) for r in
            counts.groupBy("n").agg(F.count("*").alias("groups")).collect()]
    found = sum(c for _, c in runs)
    if found < k:
        raise ValueError(f"{k}-fold grouped split needs at least {k} groups of {group!r}, found {found}")
    starts = run_start_loads(runs, k)
    spark = rows.sparkSession
    start_table = spark.createDataFrame([(size, loads) for size, loads in starts.items()],
                                        "n LONG, start_loads ARRAY<LONG>")
    placed = with_group_positions(counts, ["n"], [F.col(group)], "_i").join(F.broadcast(start_table), "n")

    def assign(batches):
        for pdf in batches:
            folds_out = np.empty(len(pdf), dtype=np.int32)
            for (size, loads), idx in pdf.groupby(["n", pdf["start_loads"].map(tuple)]).groups.items():
                folds_out[pdf.index.get_indexer(idx)] = fold_of_position(np.array(loads, dtype=np.int64), int(size),
                                                              pdf.loc[idx, "_i"].to_numpy())
            yield pd.DataFrame({group: pdf[group], "fold": folds_out})

    schema = T.StructType([T.StructField(group, rows.schema[group].dataType), T.StructField("fold", T.IntegerType())])
    return placed.select(group, "n", "_i", "start_loads").mapInPandas(assign, schema)


def group_kfold(rows: DataFrame, group: str, k: int = 4) -> DataFrame:
    """``rows`` with ``fold``: all rows of a group share one fold, fold sizes balanced."""
    return rows.join(bounded(group_fold_map(rows, group, k)), group)


def seeded_key(key: str, seed: int) -> F.Column:
    """Seeded 64-bit hash of ``key``: a random-looking order that reruns repeat."""
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_kfold(rows: DataFrame, stratum: str, key: str, k: int, seed: int) -> DataFrame:
    """``rows`` with ``fold`` in 0..k-1, stratified by ``stratum``.

    Rows are placed in the order (stratum, seeded hash of key, key); the fold
    is the global position modulo k.  Each stratum is a run of consecutive
    positions, so its fold counts differ by at most one, as do the totals.
    """
    ranked = with_positions(rows, [F.col(stratum), seeded_key(key, seed), F.col(key)], "_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")


def equal_width_bin(rows: DataFrame, value: str, bins: int, name: str) -> DataFrame:
    """Equal-width bins closed on the right, the first also holding the minimum.

    bin = ceil((x - min) / (max - min) * bins) - 1, at least 0; all 0 when max = min.
    The two extremes come from one global aggregate (partial per task, then
    final) and enter the row expression as literals.
    """
    lo, hi = rows.agg(F.min(value), F.max(value)).first()
    if lo is None or hi is None or lo == hi:
        return rows.withColumn(name, F.lit(0).cast("int"))
    raw = F.ceil((F.col(value) - F.lit(lo)) / (F.lit(hi) - F.lit(lo)) * bins) - 1
    return rows.withColumn(name, F.greatest(raw, F.lit(0)).cast("int"))
