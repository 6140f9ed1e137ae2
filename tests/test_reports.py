"""Padded lengths, proposals for trials and feature drift, on made-up rows and against brute-force versions."""

from __future__ import annotations

import itertools
import random

import pytest

from precis.operators.buckets import least_padding
from precis.operators.trials import next_settings
from precis.plans import encoding


def test_least_padding_equals_brute_force():
    draw = random.Random(2)
    for _ in range(200):
        rows = {16 * length: draw.randint(1, 3) for length in draw.sample(range(1, 12), draw.randint(1, 7))}
        choices = [c for k in (1, 2, 3) for c in itertools.combinations(sorted(rows), k) if c[-1] == max(rows)]
        cost = lambda c: sum(n * min(b for b in c if b >= length) for length, n in rows.items())
        assert least_padding(rows, 3) == min(choices, key=lambda c: (cost(c), c))
    assert least_padding({}, 3) == ()


def test_padded_lengths_fit_every_summary(spark, root):
    rows = encoding.padding_buckets(spark, root).collect()
    assert all(r["length"] <= r["padded_len"] and r["padded_len"] % 16 == 0 for r in rows)
    assert 1 < len({r["padded_len"] for r in rows}) <= 8


TRIALS = ("study_id string, trial_no int, state string, learning_rate double, max_depth int, lambda_l1 double, lambda_l2 double, "
          "num_leaves int, value double")


def drawn(draw: random.Random) -> tuple:
    depth = draw.randint(2, 10)
    return draw.uniform(0.01, 0.1), depth, 10 ** draw.uniform(-8, 1), 10 ** draw.uniform(-8, 1), draw.randint(2, 2 ** depth - 1)


def test_proposals_beat_random_draws_in_a_bowl(spark):
    bowl = lambda rate, depth: ((rate - 0.07) / 0.09) ** 2 + ((depth - 4) / 8) ** 2
    draw, rows = random.Random(4), []
    for study in range(12):
        for trial in range(100):
            setting = drawn(draw)
            rows.append((f"s{study}", trial, "COMPLETE", *setting, bowl(*setting[:2]) + draw.gauss(0, 0.01)))
    rows += [("untaught", 7, "FAIL", *drawn(draw), None), ("untaught", 8, "COMPLETE", *drawn(draw), float("nan"))]
    trials = spark.createDataFrame(rows, TRIALS)
    got = next_settings(trials).collect()
    assert len(got) == 130 and len({tuple(r)[:1] + tuple(r)[2:] for r in got}) == 130
    assert sorted(r["trial_no"] for r in got if r["study_id"] == "untaught") == list(range(9, 19))
    for r in got:
        assert 0.01 <= r["learning_rate"] <= 0.1 and 2 <= r["max_depth"] <= 10 and 2 <= r["num_leaves"] <= 2 ** r["max_depth"] - 1
        assert 1e-8 <= r["lambda_l1"] <= 10 and 1e-8 <= r["lambda_l2"] <= 10
    mean = lambda values: sum(values) / len(values)
    even = mean([bowl(*drawn(draw)[:2]) for _ in range(5000)])
    for study in range(12):
        assert mean([bowl(r["learning_rate"], r["max_depth"]) for r in got if r["study_id"] == f"s{study}"]) < even / 2
    alone = next_settings(trials.where("study_id = 's3'")).collect()
    assert sorted(alone) == sorted(r for r in got if r["study_id"] == "s3")
