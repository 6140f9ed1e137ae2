"""Score the quality of documents with a kernel model over text statistics.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear model.  Each partition of the training rows sums its part of the normal
equations; the sums give ridge weights.  Isotonic regression on labelled rows
that the weights have not seen turns raw scores into probabilities.

Training takes at most SAMPLE labelled rows, chosen by a hash of their id, so
what reaches the driver has a fixed size; statistics and scores cover every
document.  Scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import ids_and_text, once_per_process, read_rows, slices, stored
from precis.llm.words import distinct_in_each, text_bytes, word_hashes

ship_by_value(__name__)

SAMPLE = 60_000
PARTS = 16
FREQUENCIES = 256
RIDGE = 1e-3
THRESHOLD = 0.7
CLASSES = ("upper", "lower", "digit", "line", "stop", "shout", "symbol", "bar", "other")
STATISTICS = ["log_bytes", "word_bytes", "line_words", "distinct_words", "repeats_last", *CLASSES]


def _byte_classes() -> np.ndarray:
    """Index of each byte's class in CLASSES; blanks have none."""
    kinds = np.full(256, len(CLASSES), dtype=np.uint8)
    for name, chars in (("upper", range(65, 91)), ("lower", range(97, 123)), ("digit", range(48, 58)), ("line", b"\n"),
                        ("stop", b".,;:"), ("shout", b"!?"), ("symbol", b"#*$%&<>@^~=+\\/_{}[]"), ("bar", b"|"),
                        ("other", range(128, 256))):
        kinds[list(chars)] = CLASSES.index(name)
    return kinds


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; zeros for an empty one."""
    data, at = text_bytes(texts)
    words, first = word_hashes(texts)
    size, n_words = np.diff(at), np.diff(first)
    out = np.zeros((len(size), len(STATISTICS)))
    full = np.flatnonzero(size)
    if not len(full):
        return out
    kinds = once_per_process("byte classes", _byte_classes)[data]
    for k in range(len(CLASSES)):
        out[full, 5 + k] = np.add.reduceat(kinds == k, at[:-1][full], dtype=np.int64) / size[full]
    lines = out[:, 5 + CLASSES.index("line")] * size + 1
    some = np.maximum(n_words, 1)
    same = np.zeros(len(words) + 1, dtype=np.int64)
    same[2:] = np.cumsum(words[1:] == words[:-1])
    out[:, 0] = np.log1p(size)
    out[:, 1] = np.log1p(size / some)
    out[:, 2] = np.log1p(n_words / lines)
    out[:, 3] = np.diff(distinct_in_each(words, first)[1]) / some
    out[:, 4] = (same[first[1:]] - same[np.minimum(first[:-1] + 1, len(words))]).clip(0) / some
    return out


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = text_statistics(batch.column("text"))
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c) for c in rows.T)], ["doc_id", *STATISTICS])


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in STATISTICS])


class KernelModel:
    """Ridge regression on random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.frequencies = draw.normal(scale=1 / np.sqrt(len(mean)), size=(len(mean), FREQUENCIES))
        self.phases = draw.uniform(0, 2 * np.pi, FREQUENCIES)
        self.weights = np.zeros(FREQUENCIES + 1)
        self.raw = self.level = np.array([0.0])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean).clip(-8 * self.spread, 8 * self.spread) / self.spread
                       @ self.frequencies + self.phases)
        return np.column_stack([waves * np.sqrt(2 / FREQUENCIES), np.ones(len(statistics))])

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The normal equations' part of one partition, as one row."""
        total = np.zeros((FREQUENCIES + 1, FREQUENCIES + 2))
        for batch in batches:
            z = self.features(matrix(batch))
            total += z.T @ np.column_stack([z, batch.column("quality").to_numpy(zero_copy_only=False)])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def solve(self, total: np.ndarray, n: int) -> None:
        self.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(n, 1) / FREQUENCIES * np.eye(len(total)), total[:, -1])

    def calibrate(self, raw: np.ndarray, labels: np.ndarray) -> None:
        self.raw, self.level = isotonic(raw, labels)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores; a small share of the raw score keeps the order inside flat steps."""
        raw = self.features(statistics) @ self.weights
        return 0.99 * np.interp(raw, self.raw, self.level) + 0.01 * raw.clip(0, 1)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and levels of the non-decreasing step function closest to ``y`` over ``x``."""
    steps: list[list[float]] = []  # sum of x, sum of y, rows
    values, at = np.unique(x, return_inverse=True)
    for value, total, n in zip(values, np.bincount(at, y), np.bincount(at)):
        steps.append([value * n, total, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    sums = np.array(steps)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(labelled: DataFrame) -> KernelModel | None:
    """Model of ``labelled`` (the statistics, quality 0 or 1, part 0 to 3); None without a label of each kind.

    Rows of part 3 calibrate, the others give the weights; where either side
    lacks a label of one kind, all rows do both.
    """
    found = labelled.groupBy("quality").agg(F.count("*").alias("n"), F.sum((F.col("part") == 3).cast("int")).alias("last")).collect()
    if {r["quality"] for r in found} != {0, 1}:
        return None
    apart = all(0 < r["last"] < r["n"] for r in found)
    training = labelled.where("part <> 3") if apart else labelled
    calls = [f(c) for c in STATISTICS for f in (F.avg, F.stddev_pop)]
    moments = np.array(training.agg(*[c.alias(str(i)) for i, c in enumerate(calls)]).first(), dtype=float)
    model = KernelModel(moments[::2], moments[1::2])
    parts = training.repartition(PARTS).mapInArrow(model.sums, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]).reshape(FREQUENCIES + 1, FREQUENCIES + 2) for r in parts)
    model.solve(total, sum(r["n"] for r in found))
    held = (labelled.where("part = 3") if apart else labelled).select(*STATISTICS, "quality").toPandas()
    raw = model.features(held[STATISTICS].to_numpy(float)) @ model.weights
    model.calibrate(raw, held["quality"].to_numpy(float))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (0 or 1) for each row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality.  Rows whose crc32(doc_id) leaves 2 when
    divided by 4 are held out: their labels are never read.  Null texts score
    as empty ones.  Without a usable label of each kind every score is 0.5.
    Other columns are not read, and repeated rows score alike.
    """
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    measured = stored(ids_and_text(docs).mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS)),
                      "text-statistics")
    usable = (labels.select("doc_id", "quality", part.alias("part")).where("quality in (0, 1) and part <> 2"))
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = fit(stored(measured.join(chosen, "doc_id"), "labelled"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(matrix(batch)) if model else np.full(batch.num_rows, 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores.clip(0, 1))], ["doc_id", "score"])

    return (measured.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document below ``root``, learned from its labels."""
    return quality_scores(read_rows(spark, root, "documents"), read_rows(spark, root, "labels"))
