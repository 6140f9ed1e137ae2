"""Encode texts into vocabulary pieces, with the best N segmentations, and decode them.

Blanks become U+2581, one is put in front, and the pieces that match at each
place form a lattice.  A forward Viterbi pass gives every place the best score
of the text up to it.  These scores are exact estimates for an A* search from
the end back to the start, so the search meets segmentations best first.

No piece of the vocabulary continues from another character into a blank, or
holds a line break, so a text falls into units that are solved by themselves
and repeat often; so does a word before a stop that no piece joins to a letter.  The best N segmentations of the text then follow from those
of a few units: a unit with a smaller loss is changed before any other.

A character without a piece is written as its UTF-8 bytes.
"""

from __future__ import annotations

import gc
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from precis.functions.shipping import ship_by_value
from precis.llm.frames import in_small_batches, once_per_process, read_rows, slices

ship_by_value(__name__)

BEST = 3
#: Solved units that a worker keeps: so many of late, and as many from before.
KEPT_UNITS = 75_000
BLANK = "▁"
STOPS = ",.;:!?"
#: What a character without a piece costs beyond the worst piece.
UNKNOWN = 10.0
#: Pieces at the head of a ranking that are about equally frequent.
COMMON = 100
#: Instead of an id: no piece ends here, and a character is written as its bytes.
NO_PIECE, SPELLED = -1, -2
#: Steps of a score in 1.
STEPS = 1 << 20


@dataclass
class Vocabulary:
    """Normal pieces with id and score, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]

    def __post_init__(self) -> None:
        if any(re.search(f"[^{BLANK}]{BLANK}|\n", p) for p in self.pieces):
            raise ValueError("a piece continues across a blank or a line break")
        joined = {b for p in self.pieces for a, b in zip(p, p[1:]) if a.isalpha()}
        stops = re.escape("".join(c for c in STOPS if c not in joined))
        word = f"{BLANK}*[^\\W\\d_]+(?=[{stops}])|" if stops else ""
        self.unit = re.compile(f"\n|{word}{BLANK}*[^{BLANK}\n]+|{BLANK}+")
        #: For each first character: the id and score of the piece that ends there (or NO_PIECE), and what can follow.
        self.starts: dict[str, list] = {}
        for piece, (i, score) in self.pieces.items():
            follow = self.starts
            for c in piece[:-1]:
                node = follow.setdefault(c, [NO_PIECE, 0.0, None])
                follow = node[2] = node[2] or {}
            follow.setdefault(piece[-1], [NO_PIECE, 0.0, None])[:2] = i, score
        self.unknown = min((s for _, s in self.pieces.values()), default=0.0) - UNKNOWN
        for node in self.starts.values():
            if node[0] == NO_PIECE:
                node[:2] = SPELLED, self.unknown
        spelled = {i: p.replace(BLANK, " ").encode() for p, (i, _) in self.pieces.items()}
        spelled |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelling = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.spelled_to = np.cumsum([len(b) for b in table])
        self.answers = Answers(self)
        self.choices: dict[str, list[tuple[float, list[int]]]] = {}


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model file with byte pieces.

    A byte-pair model has merge ranks for scores.  Pieces are then taken to be
    as frequent as their rank says by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(score <= 0 and score == int(score) for score in scores.values()):  # merge ranks, which cannot be added up
        scores = {i: -log(COMMON - rank) for i, rank in scores.items()}
    # Steps of a power of two add up without rounding, so equally good segmentations have equal scores.
    pieces = {model.id_to_piece(i): (i, round(score * STEPS) / STEPS) for i, score in scores.items()}
    return Vocabulary(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def segmentations(unit: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The best ``n`` segmentations of ``unit`` as (score, ids), best first."""
    starts, size = vocabulary.starts.get, len(unit)
    best = [0.0] + [-np.inf] * size
    edges: list[list[tuple[int, float, int]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        before, end = best[start], start + 1
        piece = starts(unit[start])
        if piece is None or piece[0] < 0:  # no piece of its own
            edges[end].append((start, vocabulary.unknown, -1))
            best[end] = max(best[end], before + vocabulary.unknown)
        while piece is not None:
            number, score, follow = piece
            if number >= 0:
                edges[end].append((start, score, number))
                if before + score > best[end]:
                    best[end] = before + score
            if follow is None or end == size:
                break
            piece = follow.get(unit[end])
            end += 1
    found: list[tuple[float, list[int]]] = []
    order, heap = 0, [(-best[size], 0, size, 0.0, None)]
    while heap and len(found) < n:
        estimate, _, at, behind, tail = heapq.heappop(heap)
        if not at:
            ids, node = [], tail
            while node:
                place, number, node = node
                ids += [number] if number >= 0 else [vocabulary.byte_ids[b] for b in unit[place].encode()]
            found.append((-estimate, ids))
            continue
        for start, score, number in edges[at]:
            order -= 1  # of equal ones the newest, so that runs of one character end soon
            heapq.heappush(heap, (-(best[start] + score + behind), order, start, score + behind, (start, number, tail)))
    return found


def best_and_loss(unit: str, vocabulary: Vocabulary) -> tuple[list[int], float, float]:
    """Ids and score of the best segmentation of ``unit``, and what the next one loses.

    The same as from :func:`segmentations`, without its lattice and search: each place keeps the two
    best scores of the text up to it, and the last piece of the best.
    """
    starts, size, stray = vocabulary.starts.get, len(unit), [SPELLED, vocabulary.unknown, None]
    best, second = [-np.inf] * (size + 1), [-np.inf] * (size + 1)
    origin, last = [0] * (size + 1), [SPELLED] * (size + 1)
    best[0] = 0.0
    for start, c in enumerate(unit):
        before, end = best[start], start + 1
        number, score, follow = starts(c, stray)
        while True:
            if number != NO_PIECE:
                total, other = before + score, best[end]
                if total >= other:  # of equal ones that with the shorter last piece
                    behind = second[start] + score
                    second[end] = other if other > behind else behind
                    best[end], origin[end], last[end] = total, start, number
                elif total > second[end]:
                    second[end] = total
            if follow is None or end == size or (piece := follow.get(unit[end])) is None:
                break
            number, score, follow = piece
            end += 1
    ids, at = [], size
    while at:
        start, number = origin[at], last[at]
        if number >= 0:
            ids.append(number)
        else:
            ids += [vocabulary.byte_ids[b] for b in reversed(unit[start].encode())]
        at = start
    ids.reverse()
    return ids, best[size], best[size] - second[size]


class Answers(dict):
    """For each unit, solved when first asked for: the ids (as bytes of 32-bit numbers) and the score of the best
    segmentation, and what the next one loses."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.before: dict[str, tuple[bytes, float, float]] = {}

    def forget_rare(self) -> None:
        """Once KEPT_UNITS are full, drop those not asked for since the last time."""
        if len(self) >= KEPT_UNITS:
            self.before = dict(self)
            self.clear()

    def __missing__(self, unit: str) -> tuple[bytes, float, float]:
        if unit in self.before:
            answer = self[unit] = self.before[unit]
            return answer
        ids, score, loss = best_and_loss(unit, self.vocabulary)
        answer = self[unit] = (array("i", ids).tobytes(), score, loss)
        return answer


def choices_of(unit: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The best ``n`` segmentations; units that lose little are asked for again and again."""
    kept = vocabulary.choices
    if len(kept) >= KEPT_UNITS // 5:
        kept.clear()
    if len(kept.get(unit, ())) < n:
        kept[unit] = segmentations(unit, vocabulary, n)
    return kept[unit][:n]


def units_of(text: str, vocabulary: Vocabulary) -> list[str]:
    return vocabulary.unit.findall(BLANK + text.replace(" ", BLANK)) if text else []


def encode(text: str, vocabulary: Vocabulary, n: int = BEST) -> tuple[bytes, list[float], list[list[tuple[int, int]]]]:
    """Ids of the best segmentation, and for the best ``n`` their scores and which units differ.

    A difference is (unit, k): the unit takes its own k-th segmentation, from 0.
    """
    return encode_units(units_of(text, vocabulary), vocabulary, n)[:3]


def encode_units(units: list[str], vocabulary: Vocabulary, n: int) -> tuple[bytes, list[float], list[list[tuple[int, int]]], list[bytes]]:
    """As :func:`encode`, and the ids of each unit."""
    if not units:
        return b"", [], [], []
    vocabulary.answers.forget_rare()
    answers = list(map(vocabulary.answers.__getitem__, units))
    top, losses = sum([a[1] for a in answers]), [a[2] for a in answers]
    # Only the n - 1 units that lose least can differ: each alone already gives one of the best n.
    plans: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])]
    for _ in range(n - 1):
        if (least := min(losses)) == np.inf:
            break
        at = losses.index(least)
        losses[at] = np.inf
        choices = choices_of(units[at], vocabulary, n)
        plans = heapq.nsmallest(n, ((loss + choices[0][0] - score, [*plan, (at, k)] if k else plan)
                                    for loss, plan in plans for k, (score, _) in enumerate(choices)))
    parts = [a[0] for a in answers]
    return b"".join(parts), [top - loss for loss, _ in plans], [sorted(plan) for _, plan in plans], parts


def encode_with_changes(text: str, vocabulary: Vocabulary, n: int) -> tuple[bytes, list[float], list[list[tuple[int, int, list[int]]]]]:
    """Ids of the best segmentation, the scores of the best ``n``, and what each but the first changes in the ids.

    A change is (start, length, ids): so many ids from ``start`` on give way to others.
    """
    units = units_of(text, vocabulary)
    ids, scores, plans, parts = encode_units(units, vocabulary, n)
    starts = {at: sum(map(len, parts[:at])) // 4 for at in {at for plan in plans for at, _ in plan}}
    return ids, scores, [[(starts[at], len(parts[at]) // 4, choices_of(units[at], vocabulary, n)[k][1]) for at, k in plan]
                         for plan in plans[1:]]


def changed_ids(ids: list[int], changes: list[tuple[int, int, list[int]]]) -> list[int]:
    """``ids`` after the changes of one of the ``alternatives``."""
    out = list(ids)
    for start, length, new in sorted(changes, reverse=True):
        out[start:start + length] = new
    return out


def chosen_ids(text: str, plan: list[tuple[int, int]], vocabulary: Vocabulary) -> list[int]:
    """Ids of the segmentation of ``text`` in which the units of ``plan`` differ from the best."""
    changed = dict(plan)
    return [i for at, unit in enumerate(units_of(text, vocabulary))
            for i in segmentations(unit, vocabulary, changed.get(at, 0) + 1)[-1][1]]


def spelled(ids: np.ndarray, vocabulary: Vocabulary) -> tuple[bytes, np.ndarray]:
    """The bytes that ``ids`` stand for, all in a row, and where those of each end."""
    size = np.diff(vocabulary.spelled_to, prepend=0)[ids]
    ends = np.cumsum(size)
    at = np.repeat(vocabulary.spelled_to[ids] - ends, size) + np.arange(size.sum())
    return vocabulary.spelling[at].tobytes(), ends


def decode(ids: list[int] | np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of ``ids``, without the blank put in front."""
    return spelled(np.asarray(ids, dtype=np.int64), vocabulary)[0].decode(errors="replace").removeprefix(" ")


ALTERNATIVES = pa.list_(pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())})))
PIECES = ("doc_id long, ids array<int>, n_tokens int, best_scores array<double>, "
          "alternatives array<array<struct<start: int, length: int, ids: array<int>>>>, round_trip boolean")


def encode_rows(shared, key: int, n: int):
    """Task code: (row columns..., text) to ids, scores, alternatives and whether the ids decode to the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = once_per_process(("pieces", key), lambda: Vocabulary(*shared.value))
        gc.disable()  # encoding makes no cycles, but many small objects to look through
        try:
            for batch in slices(batches, "text"):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                rows = [encode_with_changes(t, vocabulary, n) for t in texts]
                numbers = [np.frombuffer(ids, dtype=np.int32) for ids, _, _ in rows]
                ends = np.cumsum([0, *map(len, numbers)], dtype=np.int32)
                same = [decode(ids, vocabulary) == text.replace(BLANK, " ") for ids, text in zip(numbers, texts)]
                yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(numbers))),
                                       pa.array(np.diff(ends)), pa.array([s for _, s, _ in rows], pa.list_(pa.float64())),
                                       pa.array([a for _, _, a in rows], ALTERNATIVES), pa.array(same)],
                                      ["doc_id", "ids", "n_tokens", "best_scores", "alternatives", "round_trip"])
        finally:
            gc.enable()
    return run


def encoded(docs: DataFrame, model: str, n: int = BEST) -> DataFrame:
    """doc_id, ids, n_tokens, best_scores, alternatives and round_trip for each row of ``docs`` (doc_id, text).

    ``model`` is the path of the model file, read once on the driver.
    ``best_scores`` has the scores of the best ``n`` segmentations, or of all
    if there are fewer.  ``alternatives`` has the second and later ones, each
    as changes of ``ids``: from ``start`` (from 0) on, ``length`` of them give
    way to other ``ids``; :func:`changed_ids` makes them.  ``round_trip`` tells whether decoding gives the text
    back; U+2581 itself reads as a blank.  Null and empty texts have no ids.
    Other columns are not read, and repeated rows are encoded alike.
    """
    vocabulary = read_vocabulary(model)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.pieces, vocabulary.byte_ids))
    key = crc32("\n".join(vocabulary.pieces).encode())
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        encode_rows(shared, key, n), PIECES)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document below ``root`` in pieces; the model defaults to that in TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded(read_rows(spark, root, "documents"), model)
