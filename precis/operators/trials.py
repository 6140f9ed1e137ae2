"""Proposals for the next trials of a parameter search, by tree-structured Parzen estimation.

The best trials of a study are its good ones.  For each parameter, the density of
the good trials and that of the others are estimated from counts in bins;
candidates are drawn from the first, and those with the highest ratio of both are proposed.
Counting happens before anything of a study comes together, so a study may have any number of trials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value

ship_by_value(__name__)

BINS, GOOD_SHARE, CANDIDATES = 12, 0.2, 400
PARAMETERS = ("learning_rate", "max_depth", "lambda_l1", "lambda_l2", "num_leaves")
PROPOSALS = "study_id string, trial_no int, learning_rate double, max_depth int, lambda_l1 double, lambda_l2 double, num_leaves int"


def places() -> list[Column]:
    """Each parameter's place in its range, from 0 to 1.  Penalties count by their logarithm, leaves by what the depth allows."""
    penalty = lambda c: (F.log10(F.greatest(F.col(c), F.lit(1e-8))) + 8) / 9
    return [(F.col("learning_rate") - 0.01) / 0.09, (F.col("max_depth") - 2) / 8.0, penalty("lambda_l1"), penalty("lambda_l2"),
            (F.col("num_leaves") - 2) / F.greatest(F.pow(F.lit(2.0), F.col("max_depth")) - 3, F.lit(1.0))]


def settings(places: np.ndarray) -> list[tuple]:
    """Parameters at ``places``, one row each."""
    out = []
    for rate, depth, l1, l2, leaves in places.clip(0, 1).tolist():
        depth = 2 + min(8, int(depth * 9))
        out.append((0.01 + 0.09 * rate, depth, min(10.0, max(1e-8, 10 ** (9 * l1 - 8))), min(10.0, max(1e-8, 10 ** (9 * l2 - 8))),
                    2 + round(leaves * (2 ** depth - 3))))
    return out


def densities(counts: np.ndarray) -> np.ndarray:
    """Shares of the bins of each parameter; a trial also counts a little for the bins beside its own."""
    padded = np.pad(counts, ((0, 0), (1, 1)))
    smooth = padded[:, 1:-1] + 0.5 * (padded[:, :-2] + padded[:, 2:]) + 0.2
    return smooth / smooth.sum(axis=1, keepdims=True)


def proposals(good: np.ndarray, other: np.ndarray, n: int, seed: int) -> list[tuple]:
    """``n`` different settings, the most promising first."""
    draw = np.random.default_rng(seed)
    likely, unlikely = densities(good), densities(other)
    bins = np.stack([draw.choice(BINS, CANDIDATES, p=p) for p in likely], axis=1)
    rows = np.arange(len(PARAMETERS))
    ratio = np.log(likely[rows, bins] / unlikely[rows, bins]).sum(axis=1)
    found = settings((bins + draw.random(bins.shape)) / BINS)
    ranked = [found[i] for i in np.argsort(-ratio, kind="stable")]
    return list(dict.fromkeys(ranked))[:n]


def next_settings(trials: DataFrame, n: int = 10) -> DataFrame:
    """The next ``n`` settings of each study, numbered on from its last trial.

    Only completed trials with a value teach.  A study without any gets settings drawn at random.
    """
    trials = trials.dropDuplicates(["study_id", "trial_no"])
    taught = trials.where("state = 'COMPLETE' and value is not null and not isnan(value)")
    limits = taught.groupBy("study_id").agg(F.percentile_approx("value", GOOD_SHARE, 10_000).alias("limit"))
    cell = [F.struct(F.lit(i).alias("parameter"), F.least(F.greatest(F.floor(p * BINS), F.lit(0)), F.lit(BINS - 1)).cast("int").alias("bin"))
            for i, p in enumerate(places())]
    counts = (taught.join(limits, "study_id").select("study_id", (F.col("value") <= F.col("limit")).alias("good"), F.explode(F.array(*cell)).alias("c"))
              .groupBy("study_id", "c").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("other"))
              .groupBy("study_id").agg(F.collect_list(F.struct("c.parameter", "c.bin", "good", "other")).alias("counts")))
    studies = trials.groupBy("study_id").agg(F.max("trial_no").alias("last")).join(counts, "study_id", "left")
    studies = studies.select("study_id", "last", F.crc32("study_id").alias("seed"),
                             *[F.coalesce(F.col("counts")[c], F.array()).cast("array<long>").alias(c) for c in ("parameter", "bin", "good", "other")])

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for study, last, seed, parameter, cell, *seen in batch.itertuples(index=False):
                tables = np.zeros((2, len(PARAMETERS), BINS))
                for table, values in zip(tables, seen):
                    table[np.asarray(parameter, int), np.asarray(cell, int)] = values
                rows += [(study, last + 1 + i, *s) for i, s in enumerate(proposals(*tables, n, seed + last))]
            yield pd.DataFrame(rows, columns=["study_id", "trial_no", *PARAMETERS])

    return studies.mapInPandas(propose, PROPOSALS)
