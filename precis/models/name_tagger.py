"""A tagger that finds names in texts, also those that no list holds.

It is an averaged structured perceptron: every token has a few features (its
shape, ending and neighbours), each tag a weight for each feature, and the best
sequence of tags is searched for with the Viterbi algorithm.  The phrases of a
name list teach it.  A capitalised word inside a sentence that the list does
not know may be a name or not, so nothing is learned from it.

In an epoch every partition takes the taggers through its own texts; the
weights that come out are averaged, and the next epoch starts from the mean.
One job trains all taggers, and only their weights travel: FEATURES rows for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value

ship_by_value(__name__)

EPOCHS, FEATURES = 5, 1 << 14
SENTENCE_ENDS = frozenset(".!?")


def shape(token: str) -> str:
    return "A" if token[:1].isupper() else "a" if token[:1].isalpha() else "0" if token[:1].isdigit() else token


def sentences(tokens: list[str]) -> list[tuple[int, int]]:
    """(first token, token after the last) of each sentence."""
    ends = [i + 1 for i, t in enumerate(tokens) if t in SENTENCE_ENDS]
    cuts = sorted({0, *ends, len(tokens)})
    return list(zip(cuts, cuts[1:]))


def token_features(tokens: list[str]) -> np.ndarray:
    """Numbers of the features of each token of a sentence, one row for each token."""
    around = ["<", "<", *tokens, ">", ">"]
    rows = []
    for i, token in enumerate(tokens, 2):
        first, low = i == 2, token.lower()
        shapes = [shape(t) for t in around[i - 2:i + 3]]
        found = ["always", f"word {low}", f"end {low[-3:]}", f"shape {shapes[2]} {first}", f"size {shapes[2]} {first} {min(len(token), 9)}",
                 f"left {shapes[1]} {shapes[2]} {i == 3}", f"right {shapes[2]} {shapes[3]} {first}", f"both {shapes[1:4]}",
                 f"far {shapes}", f"before {around[i - 1].lower()}", f"after {around[i + 1].lower()}", f"next {around[i + 2].lower()} {shapes[2]}"]
        rows.append([crc32(f.encode()) % FEATURES for f in found])
    return np.array(rows)


class Tags:
    """Numbers of the tags: 0 is outside names; each label has a tag for its first and one for its further tokens."""

    def __init__(self, labels: list[str]):
        self.labels, self.count = labels, 2 * len(labels) + 1
        self.allowed = np.zeros((self.count, self.count))
        for k in range(len(labels)):
            inside = 2 * k + 2
            self.allowed[:, inside] = -np.inf
            self.allowed[[inside - 1, inside], inside] = 0

    def of_names(self, size: int, names: list[tuple[int, int, str]]) -> np.ndarray:
        """Tags of ``size`` tokens that hold ``names`` (first token, tokens, label); of overlapping names the longest counts."""
        tags = np.zeros(size, dtype=int)
        for at, n, label in sorted(names, key=lambda x: (-x[1], x[0], x[2])):
            if not tags[at:at + n].any():
                tags[at:at + n] = 2 * self.labels.index(label) + 2
                tags[at] -= 1
        return tags

    def names(self, tags: np.ndarray) -> list[tuple[int, int, str]]:
        found = []
        for i, tag in enumerate(tags.tolist()):
            if tag % 2:
                found.append([i, 1, self.labels[tag // 2]])
            elif tag:
                found[-1][1] += 1
        return [tuple(f) for f in found]


def best_tags(features: np.ndarray, weights: np.ndarray, tags: Tags) -> np.ndarray:
    """The sequence of tags with the highest sum of weights.  The last rows of ``weights`` are those of neighbouring tags.

    With the weights of several taggers, one after the other, there is a sequence for each of them.
    """
    each = weights.reshape(-1, *weights.shape[-2:])
    scores = each[:, features].sum(axis=2).swapaxes(0, 1)
    steps = np.ascontiguousarray((each[:, FEATURES:] + tags.allowed).swapaxes(1, 2))
    every, taggers = np.arange(tags.count), np.arange(len(each))
    rows = (taggers[:, None] * tags.count + every) * tags.count  # where the ways to each tag start
    total = np.where(every % 2 + (every == 0) > 0, scores[0], -np.inf)
    back = np.zeros((len(scores), len(each), tags.count), dtype=int)
    for i in range(1, len(scores)):
        ways = total[:, None, :] + steps
        ways.argmax(axis=2, out=back[i])
        total = ways.ravel().take(rows + back[i]) + scores[i]
    path = [total.argmax(axis=1)]
    for i in range(len(scores) - 1, 0, -1):
        path.append(back[i, taggers, path[-1]])
    return np.stack(path[::-1], axis=1).reshape(*weights.shape[:-2], len(scores))


def one_pass(examples: list[tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]], weights: np.ndarray, tags: Tags) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each tagger's weights during a pass over ``examples``, and of how many it learned.

    An example has the features of a sentence and, for each tagger that sees it, (number, tags, whether each tag is certain).
    """
    weights, late, steps = weights.copy(), np.zeros_like(weights), np.zeros(len(weights), dtype=int)
    for features, told in examples:
        paths = best_tags(features, weights, tags)
        for k, truth, certain in told:
            found = paths[k]
            truth = np.where(certain, truth, found)
            if (found != truth).any():
                for path, sign in ((truth, 1.0), (found, -1.0)):
                    for table, change in ((weights[k], sign), (late[k], sign * steps[k])):
                        np.add.at(table, (features, path[:, None]), change)
                        np.add.at(table, (FEATURES + path[:-1], path[1:]), change)
            steps[k] += 1
    return weights - late / np.maximum(1, steps)[:, None, None], steps


def examples_of(tokens: list[str], told: dict[int, list[tuple[int, int, str]]], tags: Tags) -> list[tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """An example for each sentence of a text.  ``told``: the names that each tagger is told, by its number."""
    truths = {k: tags.of_names(len(tokens), names) for k, names in told.items()}
    out = []
    for a, b in sentences(tokens):
        inner_capital = np.array([i > a and tokens[i][:1].isupper() for i in range(a, b)])
        out.append((token_features(tokens[a:b]), [(k, truth[a:b], (truth[a:b] > 0) | ~inner_capital) for k, truth in truths.items()]))
    return out


def train(texts: DataFrame, taggers: list[int], labels: list[str], epochs: int = EPOCHS) -> dict[int, np.ndarray]:
    """Weights of each tagger.

    ``texts`` has ``tokens``, ``names``, an array of (at, n, label, fold), and
    ``only_told``.  A tagger is not told the names of the fold that has its own
    number, and does not see texts whose ``only_told`` is that fold.
    """
    tags = Tags(labels)
    latest = {k: np.zeros((FEATURES + tags.count, tags.count)) for k in taggers}
    columns = [f"w{i}" for i in range(tags.count)]
    for _ in range(epochs):
        def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            examples = [e for frame in batches for t, names, only in zip(frame["tokens"], frame["names"], frame["only_told"])
                        for e in examples_of(list(t), {i: [(n["at"], n["n"], n["label"]) for n in names if n["fold"] != k]
                                                       for i, k in enumerate(taggers) if only != k}, tags)]
            for k, new, n in zip(taggers, *one_pass(examples, np.stack([latest[k] for k in taggers]), tags)):
                if n:
                    new = new * n
                    used = np.flatnonzero(new.any(axis=1))
                    yield pd.DataFrame(new[used], columns=columns).assign(tagger=k, feature=used, n=0)
                    yield pd.DataFrame([[0.0] * tags.count], columns=columns).assign(tagger=k, feature=-1, n=n)

        schema = ", ".join(f"{c} double" for c in columns) + ", tagger int, feature int, n long"
        summed = (texts.mapInPandas(learned, schema).groupBy("tagger", "feature")
                  .agg(*[F.sum(c).alias(c) for c in columns], F.sum("n").alias("n")).toPandas())
        for k, mine in summed.groupby("tagger"):
            rows = mine[mine["feature"] >= 0]
            latest[k] = np.zeros_like(latest[k])
            latest[k][rows["feature"]] = rows[columns].to_numpy() / mine["n"].sum()
    return latest


def find_names(texts: DataFrame, key: str, weights: dict[int, np.ndarray], labels: list[str]) -> DataFrame:
    """(tagger, key, start, phrase, label): the names that each tagger finds in ``text``; start counts characters."""
    tags, together = Tags(labels), np.stack(list(weights.values()))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            out = []
            for name, text, tokens in zip(frame[key], frame["text"], frame["tokens"]):
                starts, at, tokens = [], 0, list(tokens)
                for token in tokens:
                    starts.append(text.index(token, at))
                    at = starts[-1] + len(token)
                for a, b in sentences(tokens):
                    for k, path in zip(weights, best_tags(token_features(tokens[a:b]), together, tags)):
                        for i, n, label in tags.names(path):
                            start, last = starts[a + i], a + i + n - 1
                            out.append((k, name, start, text[start:starts[last] + len(tokens[last])], label))
            yield pd.DataFrame(out, columns=["tagger", key, "start", "phrase", "label"])

    return (texts.select(key, "text", "tokens")
            .mapInPandas(found, f"tagger int, {key} {dict(texts.dtypes)[key]}, start int, phrase string, label string"))
