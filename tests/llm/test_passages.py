"""Removal of word sequences that stand earlier, against a brute-force version.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from precis.llm import passage_dedup
from precis.llm.passage_dedup import ANCHOR, COVER, PERIOD, WINDOW, without_repeated_passages

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute(rows: list[tuple[int, str | None]]) -> dict[tuple, list[str]]:
    seen, out = set(), {}
    for doc, text in sorted({(d, t or "") for d, t in rows if d is not None}):
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        out[doc, text] = [w for i, w in enumerate(words) if i not in gone]
    return out


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD)) and PERIOD - 1 + ANCHOR <= WINDOW


@pytest.mark.parametrize("slice_bytes", [1_000_000, 50])
def test_removed_words_match_brute_force(spark, documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(passage_dedup, "SLICE_BYTES", slice_bytes)
    draw = random.Random(11)
    prose = lambda n: ["".join(draw.choices("abAé", k=draw.randint(1, 4))) for _ in range(n)]
    passages = [prose(n) for n in (19, 20, 21, 33, 60)]
    texts = [None, "", " \n", "one", "x " * 70, " ".join(passages[4]), " ".join(passages[4]), "a\tb\n" * 30]
    for _ in range(60):
        words = prose(draw.randint(0, 15))
        for _ in range(draw.randint(0, 3)):
            words += draw.choice(passages)[draw.randint(0, 2):] + prose(draw.randint(0, 9))
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    docs = documents(texts)
    docs = docs.unionByName(documents(texts[5:20], 5)).unionByName(documents(["y " * 50, *texts[30:32]], 40))  # repeated doc_ids
    docs = docs.unionByName(documents(["y " * 50]).selectExpr("null as doc_id", *docs.columns[1:]))
    want = brute([(r["doc_id"], r["text"]) for r in docs.collect()])
    got = without_repeated_passages(docs).collect()
    assert len(got) == docs.count()
    known = sorted((r["doc_id"], WORD.findall(r["text"] or "")) for r in got if r["doc_id"] is not None)
    assert known == sorted((r["doc_id"], want[r["doc_id"], r["text"] or ""]) for r in docs.collect() if r["doc_id"] is not None)
    assert [r["text"] for r in got if r["doc_id"] is None] == ["y " * 50]
    assert sum(r["n_removed"] for r in got) > 1000


def test_blanks_and_other_columns_stay(spark, documents):
    words = [f"w{i}" for i in range(25)]
    docs = documents(["Before\n" + "\n".join(words) + " after", "Now  " + "\n".join(words) + "\tend\n"])
    got = without_repeated_passages(docs, "cut").orderBy("doc_id").collect()
    assert [(r["text"], r["cut"]) for r in got] == [(docs.first()["text"], 0), ("Now  end\n", 25)]
    assert without_repeated_passages(docs, "cut").columns == [*docs.columns, "cut"]
    assert without_repeated_passages(docs.limit(0)).count() == 0
