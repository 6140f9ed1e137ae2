"""The power of generalised-mean pooling, learned from the scores.

A power is good when the vectors it pools predict the scores well.  Its loss
is that of the best linear predictor, which follows from sums of products, so
one pass over the sequences gives the losses of many powers at once.  A first
pass covers the whole range; each later one looks more closely around the
lowest loss.  Only the sums, a few numbers for each power, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.operators.pooling import GEM_EPS, GEM_P

ship_by_value(__name__)

TARGETS = ("content", "wording")
LEAST, MOST, STEP = 1.0, 10.0, 0.25
PASSES = 3


def without_nan(token_states: DataFrame) -> DataFrame:
    """``token_states`` whose hidden values that are not numbers are NULL, so that pooling skips them."""
    return token_states.withColumn("hidden", F.transform("hidden", lambda v: F.when(~F.isnan(v), v)))


def scored_sequences(token_states: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per scored student: both scores and the vectors of the real tokens, all of one length.

    A sequence is no longer than the text model's input, so it fits in a row.
    """
    real = without_nan(token_states).where("attention = 1").dropDuplicates(["student_id", "pos"])
    width = real.agg(F.max(F.size("hidden"))).first()[0] or 1
    even = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.get("hidden", i))
    return (real.groupBy("student_id").agg(F.collect_list(even.cast("array<double>")).alias("vectors"))
            .join(scored.select("student_id", *TARGETS), "student_id"))


def pooled_vectors(vectors: np.ndarray, starts: np.ndarray, power: float) -> np.ndarray:
    """Generalised means of the runs of rows that begin at ``starts``; NaN where a run has no value."""
    known = ~np.isnan(vectors)
    raised = np.where(known, np.maximum(vectors, GEM_EPS, where=known, out=np.ones_like(vectors)) ** power, 0.0)
    counts = np.add.reduceat(known, starts, axis=0, dtype=np.int64)
    with np.errstate(invalid="ignore"):
        return (np.add.reduceat(raised, starts, axis=0) / counts) ** (1 / power)


def products(powers: Sequence[float]):
    """Task code: for each power, the sums of products of a constant, the pooled values and the scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = batch.column("vectors")
            starts = tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()
            rows = tokens.flatten()
            vectors = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            scores = np.column_stack([batch.column(t).to_numpy(zero_copy_only=False) for t in TARGETS])
            here = []
            for power in powers:
                pooled = pooled_vectors(vectors, starts, power)
                table = np.column_stack([np.ones(len(pooled)), pooled, scores])[~np.isnan(pooled).any(axis=1)]
                here.append(table.T @ table)
            sums = np.array(here) if sums is None else sums + np.array(here)
        if sums is not None:
            yield pa.record_batch([pa.array(list(range(len(powers))), pa.int32()),
                                   pa.array(sums.reshape(len(powers), -1).tolist(), pa.list_(pa.float64()))], ["at", "sums"])
    return run


def linear_loss(sums: np.ndarray) -> float:
    """Mean RMSE of the best linear predictors of the scores, from the sums of products."""
    n, k = sums[0, 0], len(sums) - len(TARGETS)
    centred = (sums - np.outer(sums[0], sums[0]) / n) / n
    weights = np.linalg.lstsq(centred[1:k, 1:k], centred[1:k, k:], rcond=None)[0]
    errors = np.diag(centred[k:, k:]) - (weights * centred[1:k, k:]).sum(axis=0)
    return float(np.sqrt(np.maximum(errors, 0)).mean())


def losses(sequences: DataFrame, powers: Sequence[float]) -> dict[float, float]:
    """The loss of each power, from one pass over ``sequences``; empty without complete sequences."""
    parts = sequences.select("vectors", *TARGETS).mapInArrow(products(powers), "at int, sums array<double>")
    cells = parts.select("at", F.posexplode("sums").alias("i", "s")).groupBy("at", "i").agg(F.sum("s").alias("s"))
    found: dict[int, dict[int, float]] = {}
    for at, i, s in cells.collect():
        found.setdefault(at, {})[i] = s
    out = {}
    for at, values in sorted(found.items()):
        size = int(len(values) ** 0.5)
        sums = np.array([values[i] for i in range(size * size)]).reshape(size, size)
        if sums[0, 0] > 0:
            out[powers[at]] = linear_loss(sums)
    return out


def learn_power(sequences: DataFrame) -> tuple[float, dict[float, float]]:
    """The power between LEAST and MOST with the lowest loss, and the losses of all powers tried.

    Without complete sequences nothing can be learned, and the usual power stays.
    """
    tried: dict[float, float] = {}
    best, step = GEM_P, STEP
    powers = np.arange(LEAST, MOST + STEP / 2, STEP)
    for _ in range(PASSES):
        tried |= losses(sequences, [float(p) for p in powers])
        if not tried:
            return best, tried
        best = min(tried, key=lambda p: (tried[p], p))
        powers = np.clip(np.linspace(best - step, best + step, 11), LEAST, MOST)
        step /= 5
    return best, tried
