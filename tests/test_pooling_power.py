"""The learned pooling power against a plain search on small made-up sequences."""

import numpy as np

from precis.models import pooling_power as pp
from precis.plans.pooling import gem_power_fit


def plain_loss(rows, power):
    """Loss by pooling and solving directly."""
    x = np.array([[1.0, *(np.maximum(v, 1e-6) ** power).mean(axis=0) ** (1 / power)] for v, _ in rows])
    y = np.array([s for _, s in rows])
    return np.sqrt(((x @ np.linalg.lstsq(x, y, rcond=None)[0] - y) ** 2).mean(axis=0)).mean()


def test_power_behind_the_scores_is_found(spark):
    rng = np.random.default_rng(5)
    rows, states = [], []
    for s in range(80):
        v = rng.uniform(-0.2, 2, (int(rng.integers(2, 9)), 3)).astype(np.float32).astype(float)
        pooled = (np.maximum(v, 1e-6) ** 5.3).mean(axis=0) ** (1 / 5.3)
        rows.append((v, pooled @ [[1.0, 0.5], [-2.0, 1.0], [0.3, 0.0]] + rng.normal(0, 0.01, 2)))
        states += [(f"s{s}", i, 1, t.tolist()) for i, t in enumerate(v)] + [(f"s{s}", len(v), 0, [9.0] * 3)]
    states += states[:5] + [("gap", 0, 1, [1.0, float("nan"), None]), ("unscored", 0, 1, [1.0, 1.0, 1.0])]
    scored = [(f"s{s}", *map(float, y)) for s, (_, y) in enumerate(rows)] + [("gap", 50.0, -50.0)]
    sequences = pp.scored_sequences(spark.createDataFrame(states, "student_id string, pos int, attention int, hidden array<float>"),
                                    spark.createDataFrame(scored, "student_id string, content double, wording double"))
    power, tried = pp.learn_power(sequences)
    assert abs(power - 5.3) < 0.1
    assert all(abs(loss - plain_loss(rows, p)) < 1e-6 for p, loss in tried.items())
    assert tried[power] <= min(plain_loss(rows, p) for p in np.arange(1, 10.01, 0.05)) * 1.0001
    assert pp.learn_power(sequences.limit(0)) == (3.0, {})


def test_every_sequence_is_pooled_with_one_power(spark, odd_root):
    found = gem_power_fit(spark, odd_root).toPandas()
    assert found["student_id"].is_unique and found["power"].nunique() == 1
    assert found["power"].between(1, 10).all()
