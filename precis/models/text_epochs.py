"""The first-stage text regressor, trained epoch by epoch.

A small neural network reads the text statistics.  In an epoch, every partition
takes the network through its own rows in mini-batches; the networks that come
out are averaged by rows, and the next epoch starts from that average.  One job
trains the networks of all folds, and only their sums travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.models.text_regressor import FEATURES, TARGETS

ship_by_value(__name__)

EPOCHS, HIDDEN, BATCH, RATE = 5, 12, 16, 0.03
#: Where a network's parts end in its list of weights: hidden weights and offsets, output weights and offsets.
SIZES = np.cumsum([len(FEATURES) * HIDDEN, HIDDEN, HIDDEN * len(TARGETS), len(TARGETS)])


def parts(weights: np.ndarray) -> tuple[np.ndarray, ...]:
    inner, shift, outer, base = np.split(weights, SIZES[:-1])
    return inner.reshape(len(FEATURES), HIDDEN), shift, outer.reshape(HIDDEN, len(TARGETS)), base


def scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    inner, shift, outer, base = parts(weights)
    return np.tanh(x @ inner + shift) @ outer + base


def one_pass(x: np.ndarray, y: np.ndarray, weights: np.ndarray, rate: float, seed: int) -> np.ndarray:
    """``weights`` after gradient steps over all rows in mini-batches."""
    weights, order = weights.copy(), np.random.default_rng(seed).permutation(len(x))
    inner, shift, outer, base = parts(weights)  # views
    for at in range(0, len(x), BATCH):
        rows = order[at:at + BATCH]
        hidden = np.tanh(x[rows] @ inner + shift)
        error = (hidden @ outer + base - y[rows]) / len(rows)
        back = (error @ outer.T) * (1 - hidden ** 2)
        outer -= rate * hidden.T @ error
        base -= rate * error.sum(axis=0)
        inner -= rate * x[rows].T @ back
        shift -= rate * back.sum(axis=0)
    return weights


def inputs(frame: pd.DataFrame, fold: int, scale: np.ndarray) -> np.ndarray:
    """The statistics as the model without ``fold`` sees them, centred and scaled by its own training rows."""
    x = frame[[f"common_share_{fold}" if c == "common_share" else c for c in FEATURES]].to_numpy(float)
    return (x - scale[0]) / scale[1]


def fold_scales(rows: DataFrame, folds: list[int]) -> dict[int, np.ndarray]:
    """Means and deviations of the statistics, and the mean scores, over the rows outside each fold."""
    out = {}
    for k in folds:
        names = [f"common_share_{k}" if c == "common_share" else c for c in FEATURES]
        row = rows.where(F.col("fold") != k).agg(*[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names], *[F.avg(t) for t in TARGETS]).first()
        means, spread = (np.array(row[i * len(names):(i + 1) * len(names)], float) for i in (0, 1))
        out[k] = np.array([means, np.where(spread > 0, spread, 1.0)]), np.array(row[2 * len(names):], float)
    return out


def train(rows: DataFrame, folds: list[int], epochs: int = EPOCHS, seed: int = 42) -> tuple[dict[int, np.ndarray], dict[int, list[np.ndarray]]]:
    """For each fold, the scale of its inputs and the network after each epoch, learned from the other folds.

    ``rows`` has fold, both scores and the statistics, with a ``common_share_<k>`` for each fold.
    """
    known = fold_scales(rows, folds)
    scale = {k: s for k, (s, _) in known.items()}
    start = np.random.default_rng(seed).normal(0, 0.4, SIZES[-1])
    start[SIZES[0]:] = 0
    networks = {k: [np.concatenate([start[:SIZES[2]], mean])] for k, (_, mean) in known.items()}
    for epoch in range(epochs):
        latest, rate = {k: n[-1] for k, n in networks.items()}, RATE / (1 + epoch)

        def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frame = pd.concat([pd.DataFrame(), *batches])
            for k, weights in latest.items() if len(frame) else ():
                mine = frame[frame["fold"] != k].sort_values("student_id")
                if len(mine):
                    new = one_pass(inputs(mine, k, scale[k]), mine[list(TARGETS)].to_numpy(float), weights, rate, seed + epoch)
                    yield pd.DataFrame({"fold": k, "place": np.arange(len(new)), "weight": new * len(mine), "n": len(mine)})

        summed = (rows.mapInPandas(learned, "fold int, place int, weight double, n long").groupBy("fold", "place")
                  .agg((F.sum("weight") / F.sum("n")).alias("weight")).toPandas())
        for k, mine in summed.groupby("fold"):
            networks[k].append(mine.sort_values("place")["weight"].to_numpy())
    return scale, {k: n[1:] for k, n in networks.items()}


def epoch_predictions(rows: DataFrame, scale: dict[int, np.ndarray], networks: dict[int, list[np.ndarray]]) -> DataFrame:
    """(student_id, fold, epoch, scores, predictions): every row by the networks that did not see its fold."""
    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for k, mine in frame.groupby("fold"):
                x = inputs(mine, k, scale[k])
                for epoch, weights in enumerate(networks[k]):
                    found = scores(x, weights)
                    yield mine[["student_id", "fold", *TARGETS]].assign(epoch=epoch, **{f"pred_{t}": found[:, i] for i, t in enumerate(TARGETS)})

    return rows.mapInPandas(predicted, "student_id string, fold int, content double, wording double, epoch int, pred_content double, pred_wording double")
