"""Fold assignment laws on rows built here: one group holds a third of all
rows, groups tie in size, keys are NULL."""

from __future__ import annotations

import numpy as np
import pytest

from precis.operators import folds


def skewed_rows(spark, partitions=8):
    rows = []
    sizes = {"hot": 300, "a": 100, "b": 100, "c": 100, "d": 60, "e": 60, "f": 40, "g": 40, "h": 40, "i": 20,
             "j": 20, "k": 10, "l": 10}
    n = 0
    for g, size in sizes.items():
        for _ in range(size):
            rows.append((f"s{n:05d}", g, float(n % 7)))
            n += 1
    rows.append(("nullgroup", None, 1.0))
    return spark.createDataFrame(rows, "student_id STRING, g STRING, y DOUBLE").repartition(partitions), sizes


def brute_force_greedy(sizes: dict[str, int], k: int) -> dict[str, int]:
    loads = [0] * k
    out = {}
    for g, n in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        f = int(np.argmin(loads))
        out[g] = f
        loads[f] += n
    return out


def test_group_kfold_matches_brute_force_and_keeps_groups_whole(spark):
    df, sizes = skewed_rows(spark)
    got = folds.group_kfold(df, "g", 4).select("g", "fold").distinct().collect()
    mapping = {r["g"]: r["fold"] for r in got}
    assert len(mapping) == len(got), "a group spans two folds"
    assert mapping == brute_force_greedy(sizes, 4)


def test_group_kfold_independent_of_partitioning(spark):
    one, _ = skewed_rows(spark, 1)
    many, _ = skewed_rows(spark, 8)
    a = sorted(folds.group_kfold(one, "g", 4).select("student_id", "fold").collect())
    b = sorted(folds.group_kfold(many, "g", 4).select("student_id", "fold").collect())
    assert a == b


def test_group_kfold_needs_k_groups(spark):
    df = spark.createDataFrame([("x", "a"), ("y", "b")], "student_id STRING, g STRING")
    with pytest.raises(ValueError):
        folds.group_kfold(df, "g", 4).collect()


def test_stratified_folds_balanced_per_stratum(spark):
    df, _ = skewed_rows(spark)
    out = folds.stratified_kfold(df.where("g IS NOT NULL"), "g", "student_id", 5, 42)
    per = out.groupBy("g", "fold").count().collect()
    by_g: dict[str, list[int]] = {}
    for r in per:
        by_g.setdefault(r["g"], []).append(r["count"])
    for g, counts in by_g.items():
        counts += [0] * (5 - len(counts))
        assert max(counts) - min(counts) <= 1, g
    totals = [r["count"] for r in out.groupBy("fold").count().collect()]
    assert max(totals) - min(totals) <= 1


def test_stratified_folds_repeat_with_seed_and_partitioning(spark):
    one, _ = skewed_rows(spark, 1)
    many, _ = skewed_rows(spark, 8)
    a = sorted(folds.stratified_kfold(one.where("g IS NOT NULL"), "g", "student_id", 4, 7).collect())
    b = sorted(folds.stratified_kfold(many.where("g IS NOT NULL"), "g", "student_id", 4, 7).collect())
    c = sorted(folds.stratified_kfold(many.where("g IS NOT NULL"), "g", "student_id", 4, 8).collect())
    assert a == b
    assert a != c


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (10.0,), (9.99,)], "v DOUBLE")
    got = sorted((r["v"], r["b"]) for r in folds.equal_width_bin(df, "v", 10, "b").collect())
    assert got == [(0.0, 0), (0.5, 0), (1.0, 0), (9.99, 9), (10.0, 9)]
    same = spark.createDataFrame([(2.0,), (2.0,)], "v DOUBLE")
    assert {r["b"] for r in folds.equal_width_bin(same, "v", 10, "b").collect()} == {0}


def test_closed_form_placement_matches_greedy_walk():
    rng = np.random.default_rng(7)
    for _ in range(200):
        k = int(rng.integers(2, 7))
        n_groups = int(rng.integers(k, 80))
        sizes = rng.integers(1, 9, size=n_groups)
        if rng.random() < 0.5:
            sizes[0] = int(sizes.sum())  # one group holding about half of all rows
        named = {f"g{i:03d}": int(n) for i, n in enumerate(sizes)}
        want = brute_force_greedy(named, k)
        runs: dict[int, list[str]] = {}
        for g, n in named.items():
            runs.setdefault(n, []).append(g)
        starts = folds.run_start_loads([(n, len(gs)) for n, gs in runs.items()], k)
        got = {}
        for n, gs in runs.items():
            placed = folds.fold_of_position(np.array(starts[n], dtype=np.int64), n, np.arange(len(gs)))
            got.update(zip(sorted(gs), placed.tolist()))
        assert got == want
